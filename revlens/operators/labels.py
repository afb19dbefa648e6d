"""Flattening catalog rows into category labels, and joining reviews to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.categories import all_labels, first_path_labels

REVIEW_COLUMNS = ["reviewerID", "asin", "overall", "unixReviewTime", "reviewTime"]


def product_labels(products: DataFrame, labels: Column | None = None) -> DataFrame:
    """One compact row per catalog row that has labels: ``asin, labels``.

    Keeping the labels as an array until after a join shuffles one row per
    product instead of one row per label occurrence.
    """
    labels = all_labels("categories") if labels is None else labels
    return (
        products.where(F.col("asin").isNotNull())
        .select("asin", labels.alias("labels"))
        .where(F.size("labels") > 0)
    )


def first_path_product_labels(products: DataFrame) -> DataFrame:
    """``asin, labels`` with only the first path's elements as labels."""
    return product_labels(products, first_path_labels("categories"))


def product_category_labels(products: DataFrame) -> DataFrame:
    """One row per label occurrence: ``asin, category``; depth is discarded."""
    return products.select("asin", F.explode(all_labels("categories")).alias("category"))


def review_category_rows(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Many-to-many join of reviews with every label of their product.

    Repeated reviews, repeated catalog rows and repeated labels all multiply.
    Null and unknown product codes find no partner.
    """
    return (
        reviews.where(F.col("asin").isNotNull())
        .select("reviewerID", "asin", "overall", "unixReviewTime")
        .join(product_labels(products), "asin")
        .select(
            "reviewerID", "asin", "overall", "unixReviewTime",
            F.explode("labels").alias("category"),
        )
    )


def enriched_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews with their product's title, price and category paths attached."""
    catalog = products.where(F.col("asin").isNotNull()).select("asin", "title", "price", "categories")
    return (
        reviews.select(*REVIEW_COLUMNS)
        .where(F.col("asin").isNotNull())
        .join(catalog, "asin")
        .select(*REVIEW_COLUMNS, "title", "price", "categories")
    )


def first_path_rows(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews joined to products, one row per label of the first category path.

    A product without any category list yields one row with a null category;
    a list whose first path is missing or empty yields none.
    """
    catalog = products.where(F.col("asin").isNotNull()).select(
        "asin",
        "price",
        "title",
        F.when(F.col("categories").isNull(), F.array(F.lit(None).cast("string")))
        .otherwise(first_path_labels("categories"))
        .alias("labels"),
    )
    return (
        reviews.where(F.col("asin").isNotNull())
        .select("asin", "reviewTime", "overall", "reviewerID")
        .join(catalog, "asin")
        .select(
            "asin",
            F.explode("labels").alias("category"),
            "reviewTime", "overall", "reviewerID", "price", "title",
        )
    )
