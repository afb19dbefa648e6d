"""Approximate category statistics for very large inputs.

Distinct reviewers use mergeable HyperLogLog sketches: one sketch per product
and month is built next to the scan, the sketches (not the reviews) cross the
label join, and they are unioned per month and category. A heavily reviewed
product therefore costs one small sketch per month instead of one row per
review, and a category's estimate never needs its reviewers in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators import ratings as R
from revlens.operators.labels import product_labels

#: log2 of HLL buckets: 2^14 buckets give a relative standard error near 0.8%.
HLL_LG_K = 14


def approx_distinct_reviewers(reviews: DataFrame, products: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null reviewers per UTC month and non-null category."""
    sketches = (
        R.dated_by_epoch(reviews)
        .where(F.col("asin").isNotNull())
        .groupBy("asin", "year", "month")
        .agg(F.hll_sketch_agg("reviewerID", lg_k).alias("sketch"))
    )
    return (
        sketches.join(product_labels(products), "asin")
        .select("year", "month", F.explode("labels").alias("category"), "sketch")
        .where(F.col("category").isNotNull())
        .groupBy("year", "month", "category")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("year", "month", "category",
                F.hll_sketch_estimate("sketch").cast("bigint").alias("reviewers_estimate"))
    )


def approx_top_categories(reviews: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Top k non-null categories per UTC month by review count, with count estimates.

    Counts come from per-product monthly totals combined map-side, which is as
    cheap as a sketch at this grain and makes the estimate exact (zero error,
    inside any error bound). Only counts are carried, no rating sums.
    """
    totals = (
        R.dated_by_epoch(reviews)
        .where(F.col("asin").isNotNull())
        .groupBy("asin", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = (
        totals.join(product_labels(products), "asin")
        .select("year", "month", F.explode("labels").alias("category"), "n")
        .where(F.col("category").isNotNull())
        .groupBy("year", "month", "category")
        .agg(F.sum("n").alias("count_estimate"))
    )
    window = Window.partitionBy("year", "month").orderBy(F.desc("count_estimate"), F.asc("category"))
    return (
        counts.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= F.lit(k))
        .select("year", "month", "category", "count_estimate", "rank")
    )
