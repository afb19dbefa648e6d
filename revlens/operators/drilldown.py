"""The review rows and products behind each month's top categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators import ratings as R
from revlens.operators.labels import product_labels, review_category_rows

GROUP_KEYS = R.GROUP_KEYS


def selected_group_reviews(reviews: DataFrame, products: DataFrame, top: DataFrame) -> DataFrame:
    """Review-label rows whose UTC month and category are among ``top``'s groups."""
    rows = review_category_rows(reviews, products).where(F.col("unixReviewTime").isNotNull())
    dated = rows.withColumns(
        {"year": R.utc_year("unixReviewTime"), "month": R.utc_month("unixReviewTime")}
    )
    return dated.join(top.select(*GROUP_KEYS), GROUP_KEYS, "left_semi").select(
        "reviewerID", "asin", "overall", "unixReviewTime", "year", "month", "category"
    )


def top_category_products(reviews: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Per month's top k groups, each product's review count and mean rating.

    Reviews are totalled per product and month once; the ranking and the
    per-product rows are both derived from those totals, so the reviews are
    scanned and shuffled once and a heavily reviewed product is one row per
    month.
    """
    totals = R.product_month_totals(R.dated_by_epoch(reviews))
    per_label = totals.join(product_labels(products), "asin").select(
        "asin", "year", "month", F.explode("labels").alias("category"), "n", "rated", "total"
    )
    stats = (
        per_label.groupBy(*GROUP_KEYS)
        .agg(F.sum("n").alias("review_count"), F.sum("rated").alias("rated"), F.sum("total").alias("total"))
        .select(*GROUP_KEYS, "review_count", R.mean_rating().alias("rating"))
    )
    top = R.top_categories(stats, k)
    per_product = (
        per_label.join(top.select(*GROUP_KEYS), GROUP_KEYS, "left_semi")
        .groupBy(*GROUP_KEYS, "asin")
        .agg(F.sum("n").alias("review_count"), F.sum("rated").alias("rated"), F.sum("total").alias("total"))
    )
    return per_product.select(*GROUP_KEYS, "asin", "review_count", R.mean_rating().alias("rating"))
