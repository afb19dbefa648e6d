"""Monthly category rating reports over a data folder.

Each function takes a session and a folder holding ``reviews`` and ``products``
and returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over tables of the same names; the tests run them as an independent
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import approx as A
from revlens.operators import labels as L
from revlens.operators import quantiles, rating_levels
from revlens.operators import ratings as R
from revlens.sources.tables import read_products, read_raw_reviews, read_reviews

# Shared SQL building blocks: labels of every path, UTC months of epoch times.
_LABELS_SQL = """
labels AS (
  SELECT asin, unnest(path) AS category
  FROM (SELECT asin, unnest(categories) AS path FROM products WHERE asin IS NOT NULL)
),
dated AS (
  SELECT asin, overall,
         CAST(year(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS "year",
         CAST(month(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS "month"
  FROM reviews WHERE unixReviewTime IS NOT NULL AND asin IS NOT NULL
),
stats AS (
  SELECT "year", "month", category, count(*) AS review_count, avg(overall) AS rating
  FROM dated JOIN labels USING (asin) GROUP BY ALL
)"""


def _top_sql(direction: str) -> str:
    return f"""
WITH {_LABELS_SQL},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY "year", "month"
         ORDER BY review_count {direction}, category ASC NULLS LAST) AS INTEGER) AS "rank"
  FROM stats)
SELECT "year", "month", category, review_count, rating, "rank"
FROM ranked WHERE "rank" <= 5 AND category IS NOT NULL
"""


TOP_CATEGORY_RATINGS_SQL = _top_sql("DESC")
BOTTOM_CATEGORY_RATINGS_SQL = _top_sql("ASC")

MONTHLY_CATEGORY_COUNTS_SQL = f"""
WITH {_LABELS_SQL}
SELECT "year", "month", category, review_count FROM stats
"""

MONTHLY_CATEGORY_RATINGS_SQL = f"""
WITH {_LABELS_SQL}
SELECT "year", "month", category, review_count, rating FROM stats
"""

MONTHLY_CATEGORY_RANKS_SQL = f"""
WITH {_LABELS_SQL}
SELECT "year", "month", category, review_count,
  CAST(row_number() OVER (PARTITION BY "year", "month"
       ORDER BY review_count DESC, category ASC NULLS LAST) AS INTEGER) AS rank_most,
  CAST(row_number() OVER (PARTITION BY "year", "month"
       ORDER BY review_count ASC, category ASC NULLS LAST) AS INTEGER) AS rank_least
FROM stats
"""


CATEGORY_RATING_TREND_SQL = f"""
WITH {_LABELS_SQL},
t AS (
  SELECT *, lag("year") OVER w AS prev_year, lag("month") OVER w AS prev_month,
         lag(review_count) OVER w AS prev_count, lag(rating) OVER w AS prev_rating
  FROM stats WHERE category IS NOT NULL
  WINDOW w AS (PARTITION BY category ORDER BY "year", "month"))
SELECT "year", "month", category, review_count, rating, prev_year, prev_month,
       review_count - prev_count AS review_count_change, rating - prev_rating AS rating_change
FROM t
"""


def top_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each UTC month, the five most-reviewed categories with counts and mean ratings."""
    return R.sorted_by_month(R.top_category_ratings(read_reviews(spark, data_dir), read_products(spark, data_dir)))


def bottom_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each UTC month, the five least-reviewed categories, numbered upward from the least."""
    return R.sorted_by_month(R.top_category_ratings(
        read_reviews(spark, data_dir), read_products(spark, data_dir), order="least"
    ))


def monthly_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating for every UTC month and category, null label included."""
    reviews = R.dated_by_epoch(read_reviews(spark, data_dir))
    return R.monthly_category_ratings(reviews, L.product_labels(read_products(spark, data_dir)))


def monthly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count per UTC month and category, largest first within each month."""
    return (
        monthly_category_ratings(spark, data_dir)
        .select("year", "month", "category", "review_count")
        .orderBy(F.desc("year"), F.desc("month"), F.desc("review_count"))
    )


def monthly_category_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every group numbered within its month by review count in both directions."""
    stats = monthly_category_ratings(spark, data_dir).drop("rating")
    most = R.number_categories(stats, "most", "rank_most")
    return R.number_categories(most, "least", "rank_least").select(
        "year", "month", "category", "review_count", "rank_most", "rank_least"
    )


def approx_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly top five categories by review count with bounded count error."""
    return A.approx_top_categories(read_reviews(spark, data_dir), read_products(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reviewers per UTC month and category."""
    return A.approx_distinct_reviewers(read_reviews(spark, data_dir), read_products(spark, data_dir))


def category_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and UTC month: counts and mean rating against the previous reviewed month."""
    return R.category_rating_trend(monthly_category_ratings(spark, data_dir))


def rating_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's months divided into the periods of steady rating that fit them best."""
    return rating_levels.rating_level_changes(read_reviews(spark, data_dir), read_products(spark, data_dir))


def price_and_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How product prices and review lengths spread in each category."""
    return quantiles.price_and_length_quantiles(read_raw_reviews(spark, data_dir), read_products(spark, data_dir))
