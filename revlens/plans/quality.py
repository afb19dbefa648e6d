"""Validation reports and de-duplicated inputs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import labels as L
from revlens.operators import quality as Q
from revlens.operators import ratings as R
from revlens.plans.reports import text_month_sql
from revlens.sources.locations import new_work_dir
from revlens.sources.tables import (
    read_products,
    read_raw_products,
    read_raw_reviews,
    read_reviews,
    read_stored_ratings,
)

ORPHAN_REVIEWS_SQL = """
SELECT reviewerID, asin, overall, unixReviewTime, reviewTime,
       CASE WHEN asin IS NULL THEN 'null_asin' ELSE 'unknown_asin' END AS reason
FROM reviews r
WHERE asin IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = r.asin)
"""

UNLABELED_PRODUCTS_SQL = """
SELECT asin, CASE WHEN categories IS NULL THEN 'null_categories'
                  WHEN len(categories) = 0 THEN 'no_paths' ELSE 'no_labels' END AS reason
FROM products
WHERE categories IS NULL
   OR len(list_filter(flatten(list_filter(categories, lambda p: p IS NOT NULL)), lambda x: x IS NOT NULL)) = 0
"""

DUPLICATE_PRODUCT_CODES_SQL = """
WITH v AS (SELECT asin, count(*) AS copies FROM products
           GROUP BY asin, title, price, brand, categories, description, salesRank, related)
SELECT asin, sum(copies)::BIGINT AS row_count, count(*) AS versions FROM v
GROUP BY asin HAVING sum(copies) >= 2
"""

DEDUPLICATE_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"

STORED_RATINGS_CONFLICTS_SQL = """
SELECT "year", "month", category, count(*) AS row_count, min(rating) AS min_rating, max(rating) AS max_rating
FROM stored_ratings GROUP BY ALL HAVING count(*) >= 2
"""

CATEGORY_PRODUCT_COUNTS_SQL = """
WITH labels AS (SELECT asin, unnest(path) AS category
                FROM (SELECT asin, unnest(categories) AS path FROM products))
SELECT category, count(DISTINCT asin) AS product_count, count(*) AS occurrence_count
FROM labels WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_LABEL_VARIANTS_SQL = """
WITH labels AS (SELECT asin, unnest(path) AS category
                FROM (SELECT asin, unnest(categories) AS path FROM products)),
c AS (SELECT category, count(*) AS occurrence_count,
             lower(regexp_replace(regexp_replace(category, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS normalized
      FROM labels WHERE category IS NOT NULL GROUP BY category)
SELECT category, normalized, occurrence_count FROM c
WHERE normalized IN (SELECT normalized FROM c GROUP BY normalized HAVING count(*) >= 2)
"""

REVIEW_DATE_MISMATCH_SQL = f"""
WITH d AS (
  SELECT reviewerID, asin, unixReviewTime, reviewTime,
         DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS utc_date,
         CASE WHEN {text_month_sql('reviewTime')} IS NOT NULL THEN
           coalesce(try_strptime(regexp_replace(reviewTime, '^\\s+|\\s+$', '', 'g'), '%m %d, %Y'),
                    try_strptime(regexp_replace(reviewTime, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d'))::DATE
         END AS text_date
  FROM reviews)
SELECT * FROM d WHERE utc_date IS NOT NULL AND text_date IS NOT NULL AND utc_date <> text_date
"""

REVIEW_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT reviewerID, asin, overall, unixReviewTime, reviewTime,
    CASE WHEN asin IS NULL OR regexp_replace(asin, '\\s', '', 'g') = '' THEN 'missing_asin'
         WHEN unixReviewTime IS NULL THEN 'missing_time'
         WHEN overall IS NULL THEN 'missing_rating'
         WHEN overall NOT IN (1, 2, 3, 4, 5) THEN 'rating_out_of_range'
         WHEN {text_month_sql('reviewTime')} IS NULL THEN 'bad_review_time' END AS reason
  FROM reviews)
SELECT * FROM r WHERE reason IS NOT NULL
"""

CLEAN_REVIEWS_SQL = REVIEW_QUARANTINE_SQL.replace(
    "SELECT * FROM r WHERE reason IS NOT NULL",
    "SELECT reviewerID, asin, overall, unixReviewTime, reviewTime FROM r WHERE reason IS NULL",
)

DEDUP_TOP_CATEGORY_RATINGS_SQL = """
WITH p AS (SELECT DISTINCT * FROM products), r AS (SELECT DISTINCT * FROM reviews),
labels AS (SELECT asin, unnest(path) AS category FROM (SELECT asin, unnest(categories) AS path FROM p)),
dated AS (
  SELECT asin, overall,
         CAST(year(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS "year",
         CAST(month(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS "month"
  FROM r WHERE unixReviewTime IS NOT NULL),
stats AS (SELECT "year", "month", category, count(*) AS review_count, avg(overall) AS rating
          FROM dated JOIN labels USING (asin) GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY "year", "month"
           ORDER BY review_count DESC, category ASC NULLS LAST) AS INTEGER) AS "rank" FROM stats)
SELECT * FROM ranked WHERE "rank" <= 5 AND category IS NOT NULL
"""


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that no catalog row matches, which every category result loses."""
    return Q.orphan_reviews(read_reviews(spark, data_dir), read_products(spark, data_dir))


def unlabeled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows carrying no category label."""
    return Q.unlabeled_products(read_products(spark, data_dir))


def duplicate_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes held by several catalog rows, with their number of distinct versions."""
    return Q.duplicate_product_codes(read_raw_products(spark, data_dir))


def deduplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole review records with exact repeated deliveries removed."""
    return Q.deduplicate_rows(read_raw_reviews(spark, data_dir))


def deduplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalog row per product code."""
    return Q.one_row_per_code(read_products(spark, data_dir))


def stored_ratings_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys the ratings store holds more than once."""
    return Q.stored_rating_conflicts(read_stored_ratings(spark, data_dir))


def category_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that differ only in case or white space."""
    return Q.category_label_variants(L.product_category_labels(read_products(spark, data_dir)))


def category_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and occurrences per category label across the catalog."""
    return Q.category_product_counts(L.product_category_labels(read_products(spark, data_dir)))


def review_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose date text disagrees with the UTC date of their epoch time."""
    return Q.review_date_mismatch(read_reviews(spark, data_dir))


def dedup_top_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly top five categories after exact repeated records are removed."""
    reviews = Q.distinct_rows_projected(read_raw_reviews(spark, data_dir), ["asin", "overall", "unixReviewTime"])
    products = Q.distinct_rows_projected(read_raw_products(spark, data_dir), ["asin", "categories"])
    return R.top_category_ratings(reviews, products)


def quarantine_reviews(spark: SparkSession, reviews: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write clean and failing reviews in one pass; return (clean, quarantine) read back.

    The validated rows are written once, partitioned by outcome, so the input
    is scanned a single time; each outcome folder is a table of its own.
    """
    checked = Q.validate_reviews(reviews)
    sorted_out = checked.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    sorted_out.write.mode("overwrite").partitionBy("outcome").parquet(root)
    stored = spark.read.schema(sorted_out.schema).parquet(root)
    clean = stored.where(F.col("outcome") == "clean").select(*L.REVIEW_COLUMNS)
    quarantine = stored.where(F.col("outcome") == "quarantine").select(*L.REVIEW_COLUMNS, "reason")
    return clean, quarantine


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route reviews to a clean table or a quarantine with the first failed rule."""
    _, quarantine = quarantine_reviews(
        spark, read_reviews(spark, data_dir), new_work_dir(spark, "review-validation")
    )
    return quarantine
