"""Jobs over the catalog and its history in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import catalog_matches as matches
from revlens.operators import catalog_versions as V
from revlens.operators import co_purchases
from revlens.operators import messages as M
from revlens.operators.category_tree import category_tree_ratings as tree_ratings
from revlens.sources.locations import new_work_dir
from revlens.sources.store import Store
from revlens.sources.tables import read_messages, read_products, read_raw_products, read_raw_reviews, written

CATEGORY_TREE_RATINGS_SQL = """
WITH paths AS (SELECT asin, unnest(categories) AS path FROM products WHERE asin IS NOT NULL),
starts AS (SELECT asin, path, unnest(range(1, len(path) + 1)) AS n FROM paths),
nodes AS (
  SELECT DISTINCT asin, path[1:n] AS path FROM starts WHERE len(list_filter(path[1:n], lambda x: x IS NULL)) = 0
),
dated AS (
  SELECT asin, overall,
         CAST(year(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS "year",
         CAST(month(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS "month"
  FROM (SELECT DISTINCT * FROM reviews) WHERE unixReviewTime IS NOT NULL
)
SELECT path, CAST(len(path) AS INTEGER) AS depth, "year", "month", count(*) AS review_count, avg(overall) AS rating
FROM dated JOIN nodes USING (asin) GROUP BY ALL
"""


def category_tree_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review counts and mean ratings at every node of the category tree."""
    return tree_ratings(read_raw_reviews(spark, data_dir), read_products(spark, data_dir))


def _sent_products(decoded: DataFrame) -> DataFrame:
    return written(M.message_products(decoded, keep=("timestamp",)), "sent-products")


def _accepted(sent: DataFrame) -> DataFrame:
    return sent.where(F.col("asin").isNotNull() & ~F.col("categories_bad"))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each product, with the time from and until which it was in force.

    Malformed messages and rejected product rows are set aside beside the history table.
    """
    root = new_work_dir(spark, "catalog-history")
    decoded = M.decode_envelopes(read_messages(spark, data_dir))
    M.malformed_messages(decoded).write.parquet(f"{root}/malformed")
    sent = _sent_products(decoded)
    sent.where(F.col("asin").isNull() | F.col("categories_bad")).write.parquet(f"{root}/rejected")
    products = read_products(spark, data_dir)
    later = written(V.later_versions(products, _accepted(sent)), "later-versions")
    history = V.catalog_history(products, later)
    results = Store(f"{root}/history", schema=history.schema)
    results.replace(spark, history)
    return results.read(spark)


def reviews_with_catalog_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message reviews with their product as it stood when the review arrived."""
    decoded = M.decode_envelopes(read_messages(spark, data_dir))
    products = read_products(spark, data_dir)
    later = written(V.later_versions(products, _accepted(_sent_products(decoded))), "later-versions")
    times = read_messages(spark, data_dir).select(*V.PLACE).distinct()
    reviews = written(M.message_reviews(decoded).join(times, M.MESSAGE_ID), "sent-reviews")
    return V.reviews_at_their_time(reviews, products, later).select(
        *M.MESSAGE_ID, "row_index", "reviewerID", "asin", "overall", "unixReviewTime", "reviewTime", *V.VALUES, "valid_from"
    )


def catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entries that seem to describe one product under different codes."""
    return matches.catalog_matches(read_products(spark, data_dir))


def co_purchase_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products stand at the centre of what customers buy together."""
    return co_purchases.co_purchase_importance(read_raw_products(spark, data_dir))
