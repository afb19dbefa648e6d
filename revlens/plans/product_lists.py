"""Product lists for shop pages over a data folder, stated in SQL where the result is exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import product_lists as P
from revlens.sources.tables import read_raw_products, read_reviews

BEST_SELLER_RATINGS_SQL = """
WITH ranked AS (
  SELECT salesRank.category AS category, asin, min(salesRank.rank) AS sales_rank
  FROM products WHERE salesRank.category IS NOT NULL AND salesRank.rank IS NOT NULL GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY sales_rank, asin) AS position FROM ranked)
SELECT category, CAST(position AS INTEGER) AS position, asin, sales_rank,
       (SELECT count(*) FROM reviews r WHERE r.asin = n.asin) AS review_count,
       (SELECT avg(overall) FROM reviews r WHERE r.asin = n.asin) AS rating
FROM numbered n WHERE position <= 5
"""

ALSO_REVIEWED_PRODUCTS_SQL = """
WITH reviewed AS (SELECT DISTINCT reviewerID, asin FROM reviews WHERE asin IS NOT NULL),
shared AS (
  SELECT a.asin, b.asin AS other_asin, count(*) AS shared_reviewers
  FROM reviewed a JOIN reviewed b ON a.reviewerID = b.reviewerID AND a.asin <> b.asin GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY asin ORDER BY shared_reviewers DESC, other_asin) AS INTEGER) AS "rank"
FROM shared QUALIFY "rank" <= 5
"""


def best_seller_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling products of each sales category, with what reviewers think of them."""
    return P.best_seller_ratings(read_raw_products(spark, data_dir), read_reviews(spark, data_dir))


def also_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five others that most of its reviewers also reviewed."""
    return P.also_reviewed(read_reviews(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that each reviewer may like and has not reviewed yet."""
    return P.recommend_products(read_reviews(spark, data_dir))
