"""Ratings at every node of the category tree, for drilling down from a root."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators import ratings as R
from revlens.operators.quality import distinct_rows_projected


def path_nodes(path: Column) -> Column:
    """Every beginning of a category path, the root first; a path ends before its first null label."""
    beginnings = F.transform(F.sequence(F.lit(1), F.size(path)), lambda n: F.slice(path, 1, n))
    return F.when(F.size(path) > 0, F.filter(beginnings, lambda node: F.forall(node, lambda label: label.isNotNull())))


def product_nodes(products: DataFrame) -> DataFrame:
    """``asin, path``: the nodes that any catalog row puts a product at, each once."""
    paths = products.where(F.col("asin").isNotNull()).select("asin", F.explode("categories").alias("path")).distinct()
    return paths.select("asin", F.explode(path_nodes(F.col("path"))).alias("path")).distinct()


def category_tree_ratings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly review counts and mean ratings of every tree node: ``path, depth, year, month, review_count, rating``.

    ``reviews`` holds whole records, and one delivered twice counts once. A review
    counts once at each node, however many paths or catalog rows of its product
    lead there, so a parent never has fewer reviews than a child. Reviews are
    totalled per product and month before they meet the nodes.
    """
    once = distinct_rows_projected(reviews, ["asin", "overall", "unixReviewTime"])
    sums = (
        R.product_month_totals(R.dated_by_epoch(once))
        .join(product_nodes(products), "asin")
        .groupBy("path", *R.MONTH_KEYS)
        .agg(F.sum("n").alias("review_count"), F.sum("rated").alias("rated"), F.sum("total").alias("total"))
    )
    return sums.select("path", F.size("path").alias("depth"), *R.MONTH_KEYS, "review_count", R.mean_rating().alias("rating"))
