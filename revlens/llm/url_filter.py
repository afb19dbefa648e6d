"""Judging web pages by their address: rules for sites first, boosted trees for the rest.

Rules name a host and the beginning of a path. What they decide also teaches the
trees, which look at the form of an address only, to judge addresses without a rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import stored

#: Labelled addresses of each verdict that trees are fitted on, at most about.
PER_VERDICT = 50_000
#: Addresses' worth of the overall share of blocks that is added to every suffix.
DAMPING = 20

FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "suffix_blocked", "domain_blocked", "domain_size"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A to Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, without parameters and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _last_labels(host: Column, n: int) -> Column:
    """The last ``n`` dot-separated labels of a host, or all of it."""
    return F.substring_index(host, ".", -n)


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` for each row of ``pages``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains
    where the path starts with the rule's; of several the longest wins (then the
    one with the longer host), and of the same rule given twice a ``block``. Without
    a fitting rule ``rule`` and ``verdict`` are null. Each address meets the rules by
    equality, once for every number of labels and length of path that rules have,
    so rules may be many and one host may hold most addresses. Repeated rows stay
    repeated; a null url has an empty host and path, which no rule fits.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct()
    shapes = [(r.labels, r.chars) for r in shapes.collect()]  # bounded by the longest host times the longest path
    located = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    dots = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit("")))
    tried = [
        F.when((dots >= labels - 1) & (F.length(path) >= chars), F.struct(_last_labels(host, labels).alias("host"), F.substr(path, F.lit(1), F.lit(chars)).alias("path")))
        for labels, chars in shapes
    ]
    none = F.lit(None).cast("struct<host: string, path: string>")
    keys = located.select("page_id", "url", F.posexplode(F.array(none, *tried)).alias("n", "key")).where("n = 0 or key is not null")
    fits = keys.join(rules.select(F.struct("host", "path").alias("key"), "verdict"), "key", "left")
    order = F.struct(F.length("key.host") + F.length("key.path"), F.length("key.host"))
    best = F.max(F.when(F.col("verdict").isNotNull(), F.struct(order.alias("order"), F.concat("key.host", "key.path").alias("rule"), "verdict")))
    # The first key of a row counts the row itself, so that repeated rows come back as often.
    judged = fits.groupBy("page_id", "url").agg(best.alias("best"), F.count_if(F.col("n") == 0).cast("int").alias("rows"))
    return judged.select(
        "page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        "best.rule", "best.verdict", F.explode(F.array_repeat(F.lit(1), F.col("rows"))).alias("_copy"),
    ).drop("_copy")


def _entropy(text: Column) -> Column:
    """Bits per character of a text; characters beyond ASCII count as one."""
    plain = F.regexp_replace(text, r"[^\x20-\x7e]", "\u00bf")
    n = F.length(plain)
    shares = F.transform(F.array_distinct(F.split(plain, "")), lambda c: (n - F.length(F.replace(plain, c, F.lit("")))) / n)
    return F.when(n > 0, -F.aggregate(shares, F.lit(0.0), lambda total, p: total + F.when(p > 0, p * F.log2(p)).otherwise(0.0))).otherwise(0.0)


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _lexical(urls: DataFrame) -> DataFrame:
    """``urls`` with what the form of each address tells, and the suffixes of its host."""
    url = F.coalesce("url", F.lit(""))
    host = url_host(url)
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "depth": _count(url_path(url), "/").cast("double"),
        "digit_ratio": F.coalesce(F.try_divide(_count(url, "[0-9]"), F.length(url)), F.lit(0.0)),
        "entropy": _entropy(url),
        "parameters": F.when(query == "", 0.0).otherwise(1.0 + _count(query, "&")),
        "suffix": _last_labels(host, 1),
        "domain": _last_labels(host, 2),
        "half": F.pmod(F.xxhash64(url), F.lit(2)),
    })


@dataclass
class UrlFilter:
    """Trees that tell addresses to block, and the share of blocks among labelled addresses by suffix."""

    share: float
    suffixes: DataFrame
    trees: GBTClassificationModel | None = None

    def features(self, urls: DataFrame, other_half: bool = False) -> DataFrame:
        """``urls`` with a vector ``features``; for training, suffixes are judged by the other half of labels only."""
        rows = _lexical(urls)
        for name in ("suffix", "domain"):
            part = (lambda what: F.when(F.col("half") == 0, F.col(f"{what}1")).otherwise(F.col(f"{what}0"))) if other_half else (lambda what: F.col(f"{what}0") + F.col(f"{what}1"))
            n, blocked = (F.coalesce(part(what), F.lit(0)) for what in ("n", "blocked"))
            rows = rows.join(self.suffixes.withColumnRenamed("suffix", name), name, "left").withColumns({
                f"{name}_blocked": (blocked + self.share * DAMPING) / (n + DAMPING), f"{name}_size": F.log1p(n.cast("double")),
            }).drop("n0", "n1", "blocked0", "blocked1")
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    def blocked(self, urls: DataFrame) -> DataFrame:
        """``urls`` with a boolean ``blocked``."""
        columns = [F.col(c) for c in urls.columns]
        if self.trees is None:
            return urls.select(*columns, F.lit(self.share > 0.5).alias("blocked"))
        return self.trees.transform(self.features(urls)).select(*columns, (F.col("prediction") == 1.0).alias("blocked"))


def train_url_filter(labelled: DataFrame, per_verdict: int = PER_VERDICT) -> UrlFilter:
    """Learn from a table of ``url, block`` (boolean) to tell addresses to block.

    Gradient-boosted trees look at length, depth, share of digits, entropy and number
    of parameters, and at how often labelled addresses with the same top-level domain
    and the same domain are blocked. Those shares come from all labelled addresses, the
    trees from about ``per_verdict`` different ones of each verdict. If only one
    verdict was ever given, all addresses get it; without labels, none is blocked.
    """
    labelled = labelled.select("url", F.col("block").cast("int").alias("label")).dropna().distinct()
    rows = _lexical(labelled)
    totals = {r.label: r.n for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}  # two rows
    sums = [
        aggregate.alias(f"{name}{half}")
        for half in (0, 1)
        for name, aggregate in (("n", F.count_if(F.col("half") == half)), ("blocked", F.sum(F.when(F.col("half") == half, F.col("label")).otherwise(0))))
    ]
    suffixes = rows.select("half", "label", F.explode(F.array_distinct(F.array("suffix", "domain"))).alias("suffix")).groupBy("suffix").agg(*sums)
    model = UrlFilter(totals.get(1, 0) / max(1, sum(totals.values())), stored(suffixes, "url-suffixes"))
    if len(totals) == 2:
        drawn = F.lit(False)
        for label, n in totals.items():
            drawn |= (F.col("label") == label) & (F.pmod(F.xxhash64("url", F.lit(1)), F.lit(1 << 20)) < per_verdict / n * (1 << 20))
        sample = model.features(labelled.where(drawn), other_half=True).select("features", "label")
        model.trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=1).fit(stored(sample, "url-sample"))
    return model


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` for each row of ``pages``, by rule or by trees.

    An address that a rule of :func:`match_rules` fits gets its verdict. The others
    get that of a :func:`train_url_filter` taught by the addresses which rules decide.
    """
    matched = stored(match_rules(pages, rules), "url-rules")
    decided = matched.where(F.col("verdict").isNotNull()).select("url", (F.col("verdict") == "block").alias("block"))
    judged = train_url_filter(decided).blocked(matched)
    learned = F.when(F.col("blocked"), "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("verdict", learned)).drop("blocked")
