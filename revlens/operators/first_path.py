"""The exploratory report over each product's first category path.

Rows are reviews joined to products with one row per label of the product's
first path; months come from the review date text, not the epoch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import text_month
from revlens.operators.labels import first_path_product_labels
from revlens.operators.ratings import category_totals, mean_rating, product_month_totals


def _month_totals(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Rows and ratings per first-path category and month of the date text.

    Reviews are totalled per product and month before they meet the catalog, so
    each date is parsed once and a heavily reviewed product is a few rows.
    """
    dated = reviews.withColumn("review_month", text_month("reviewTime"))
    totals = category_totals(
        product_month_totals(dated, ["review_month"]), first_path_product_labels(products), ["review_month"]
    )
    return totals.where(F.col("category").isNotNull()).withColumnRenamed("review_count", "month_rows")


def category_frequency(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Row count per non-null category: the numbers behind a category bar chart."""
    totals = category_totals(product_month_totals(reviews, []), first_path_product_labels(products), [])
    return totals.where(F.col("category").isNotNull()).select("category", F.col("review_count").alias("row_count"))


def category_month_mean(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Mean rating per category and review month; rows lacking either are dropped."""
    return (
        _month_totals(reviews, products)
        .where(F.col("review_month").isNotNull())
        .select("category", "review_month", mean_rating().alias("rating"))
    )


def first_path_report(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and review month: rows, mean rating and the category's total rows.

    The category total counts rows whose month is unknown too, so it is taken
    over all month groups of the category before those are dropped. The window
    runs over one row per month, not per review.
    """
    per_category = Window.partitionBy("category")
    return (
        _month_totals(reviews, products)
        .withColumn("category_rows", F.sum("month_rows").over(per_category))
        .where(F.col("review_month").isNotNull())
        .select(
            "category", "review_month", "month_rows",
            mean_rating().alias("rating"), "category_rows",
        )
    )
