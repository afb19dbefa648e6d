"""Rings of reviewers who again and again review the same products within the same days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.shared_pairs import numbered, shared_pairs
from revlens.sources.tables import written

#: Seconds that two reviews of a product may lie apart to count as made together.
WEEK = 604_800


def review_partners(reviews: DataFrame, reviewers: DataFrame, products: int = 3, seconds: int = WEEK) -> DataFrame:
    """``reviewer, partner``: the numbers of those who reviewed at least ``products`` products together, in both directions.

    ``reviewers`` numbers the reviewers' codes. All pairs are counted over all their
    products, however popular; who reviewed fewer than ``products`` has no partner.
    """
    reviewed = reviews.select("reviewerID", "asin", F.col("unixReviewTime").alias("time")).dropna().distinct()
    busy = reviewed.groupBy("reviewerID").agg(F.count_distinct("asin").alias("n")).where(F.col("n") >= products)
    codes = numbered(reviewed, "asin", "held")
    held = reviewed.join(busy, "reviewerID", "left_semi").join(reviewers, "reviewerID").join(codes, "asin")
    held = written(held.select(F.col("reviewer").alias("thing"), "held", "time"), "dated-reviews")
    return shared_pairs(held, within=seconds, at_least=products).select(F.col("thing").alias("reviewer"), F.col("other").alias("partner"))


def review_rings(reviews: DataFrame, products: int = 3, seconds: int = WEEK) -> DataFrame:
    """``reviewerID, ring, ring_size, partner_count``: everyone with a partner, and the ring they belong to.

    A ring is named by its smallest reviewer code, whose number is the smallest too. Each round gives a reviewer the
    smallest name among their partners' rings, then the name which that ring's own
    reviewer has by now, so that names travel ever further along a chain.
    """
    reviewers = numbered(reviews.select("reviewerID").dropna(), "reviewerID", "reviewer")
    links = written(review_partners(reviews, reviewers, products, seconds), "partners")
    named = written(
        links.groupBy("reviewer").agg(F.count(F.lit(1)).alias("partner_count"), F.min("partner").alias("least"))
        .select("reviewer", "partner_count", F.least("reviewer", "least").alias("ring")), "rings",
    )
    changed = True
    while changed:
        near = links.join(named.select(F.col("reviewer").alias("partner"), "ring"), "partner").groupBy("reviewer").agg(F.min("ring").alias("near"))
        closer = named.join(near, "reviewer").withColumn("next", F.least("ring", "near"))
        heads = named.select(F.col("reviewer").alias("next"), F.col("ring").alias("of_head"))
        following = closer.join(heads, "next").select(
            "reviewer", "partner_count", F.least("next", "of_head").alias("ring"), F.col("ring").alias("before")
        )
        following = written(following, "rings")
        changed = not following.where("ring != before").isEmpty()
        named = following.drop("before")
    sizes = named.groupBy("ring").agg(F.count(F.lit(1)).alias("ring_size"))
    heads = reviewers.select(F.col("reviewer").alias("ring"), F.col("reviewerID").alias("head"))
    return named.join(sizes, "ring").join(heads, "ring").join(reviewers, "reviewer").select("reviewerID", F.col("head").alias("ring"), "ring_size", "partner_count")
