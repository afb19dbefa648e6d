"""Catalog entries that seem to describe one product under different codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.words import words
from revlens.sources.tables import written


#: Words up to which a title is looked up by three of its rare words together; longer ones have too many threes.
SHORT = 31


def _rarest(more: int) -> Column:
    """The rarest words of a title among which are the ``more`` rarest that it shares with one like it."""
    n = F.size("ranked")
    return F.slice("ranked", F.lit(1), n - F.ceil(n * 4 / 5).cast("int") + more)


def _threes(rare: str) -> Column:
    """A number for every three of some words, in their order."""
    after = lambda place: F.slice(rare, place + 2, F.size(rare))
    return F.flatten(F.transform(rare, lambda x, i: F.flatten(F.transform(
        after(i), lambda y, j: F.transform(after(i + j + 1), lambda z: F.xxhash64(x["word"], y["word"], z["word"]))
    ))))


def meeting_titles(ranked: DataFrame) -> DataFrame:
    """``id, other_id``: sets of words that may be alike; ``ranked`` has each ``id`` and its words from the rarest on."""
    n = F.size("ranked")
    ranked = ranked.where(n >= 4)  # shorter ones are like no other set
    threes = ranked.where(n * 4 <= SHORT * 5).select("id", n.alias("n"), _rarest(3).alias("rare")).select("id", "n", F.explode(_threes("rare")).alias("key"))
    ones = ranked.where(n > SHORT).select("id", n.alias("n"), F.explode(_rarest(1)).alias("rare")).select("id", "n", F.xxhash64("rare.word").alias("key"))
    keys = threes.unionByName(ones)
    other = keys.select(F.col("id").alias("other_id"), F.col("n").alias("other_n"), "key")
    near = F.least("n", "other_n") * 5 >= F.greatest("n", "other_n") * 4
    return keys.join(other, "key").where((F.col("id") < F.col("other_id")) & near).select("id", "other_id").distinct()


def catalog_matches(products: DataFrame) -> DataFrame:
    """``asin, other_asin, similarity``: codes whose titles share at least four fifths of their words.

    The similarity is the number of shared words over that of all words in either
    title, each counted once; a pair of codes has the highest of its titles. Titles
    with the same words are compared as one. Two different sets that are alike enough
    share four words or more, the rarest three of which are among the rarest fifth
    and three more of each. So sets meet by three such words together, and words that
    many titles hold bring few together.
    """
    titles = products.where(F.col("asin").isNotNull()).select("asin", F.array_sort(F.array_distinct(words("title"))).alias("words"))
    titles = titles.where(F.size("words") > 0).distinct()
    sets = written(titles.select("words").distinct().withColumn("id", F.monotonically_increasing_id()), "title-words")

    held = sets.select("id", F.explode("words").alias("word"))
    uses = held.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    ranked = held.join(uses, "word").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("ranked"))  # one title's words
    met = meeting_titles(written(ranked, "ranked-words"))

    other_sets = sets.select(F.col("id").alias("other_id"), F.col("words").alias("other_words"))
    both = met.join(sets, "id").join(other_sets, "other_id").withColumn("shared", F.size(F.array_intersect("words", "other_words")))
    either = F.size("words") + F.size("other_words") - F.col("shared")
    alike = both.where(F.col("shared") * 5 >= either * 4).select("id", "other_id", (F.col("shared") / either).alias("similarity"))
    alike = alike.unionByName(sets.select("id", F.col("id").alias("other_id"), F.lit(1.0).alias("similarity")))

    several = F.count(F.lit(1)).over(Window.partitionBy("asin")) > 1
    codes = written(titles.join(sets, "words").select("id", "asin").withColumn("several", several), "title-codes")
    alike = written(alike, "alike-titles")

    def between(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.select(F.col("id").alias("other_id"), F.col("asin").alias("other_asin"))
        pairs = alike.join(left.select("id", "asin"), "id").join(right, "other_id")
        # Codes of one set of words meet in both orders, so one of them is left out.
        pairs = pairs.where((F.col("asin") < F.col("other_asin")) | ((F.col("id") != F.col("other_id")) & (F.col("asin") > F.col("other_asin"))))
        return pairs.select(F.least("asin", "other_asin").alias("asin"), F.greatest("asin", "other_asin").alias("other_asin"), "similarity")

    # Only codes with several titles can meet twice, so all other pairs are returned as they are found.
    one, more = codes.where("not several"), codes.where("several")
    repeated = between(more, codes).unionByName(between(one, more))
    return between(one, one).unionByName(repeated.groupBy("asin", "other_asin").agg(F.max("similarity").alias("similarity")))
