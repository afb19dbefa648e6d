"""Row-level reports, the first-path exploratory report and date-text variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.dates import text_month
from revlens.operators import first_path as FP
from revlens.operators import labels as L
from revlens.operators import ratings as R
from revlens.sources.tables import read_products, read_reviews

_FIRST_PATH_ROWS_CTE = """
fp AS (
  SELECT r.asin, unnest(CASE WHEN p.categories IS NULL THEN [NULL::VARCHAR]
                             ELSE p.categories[1] END) AS category,
         r.reviewTime, r.overall, r.reviewerID, p.price, p.title
  FROM reviews r JOIN products p ON r.asin = p.asin
)"""

# Month of review date text: "M d, yyyy" or "yyyy-MM-dd" after trimming; impossible dates give null.
_TEXT_MONTH_SQL = """strftime(coalesce(
    CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[0-9]{{1,2}} [0-9]{{1,2}}, [0-9]{{4}}')
              AND CAST(regexp_extract(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '([0-9]{{4}})$', 1) AS INTEGER) >= 1
         THEN try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%m %d, %Y') END,
    CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND CAST(left(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), 4) AS INTEGER) >= 1
         THEN try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d') END), '%Y-%m')"""


def text_month_sql(column: str) -> str:
    return _TEXT_MONTH_SQL.format(c=column)


PRODUCT_CATEGORY_LABELS_SQL = """
SELECT asin, unnest(path) AS category
FROM (SELECT asin, unnest(categories) AS path FROM products)
"""

REVIEW_CATEGORY_ROWS_SQL = """
WITH labels AS (SELECT asin, unnest(path) AS category
                FROM (SELECT asin, unnest(categories) AS path FROM products))
SELECT r.reviewerID, r.asin, r.overall, r.unixReviewTime, l.category
FROM reviews r JOIN labels l ON r.asin = l.asin
"""

ENRICHED_REVIEWS_SQL = """
SELECT r.reviewerID, r.asin, r.overall, r.unixReviewTime, r.reviewTime, p.title, p.price, p.categories
FROM reviews r JOIN products p ON r.asin = p.asin
"""

FIRST_PATH_ROWS_SQL = f"WITH {_FIRST_PATH_ROWS_CTE} SELECT * FROM fp"

FIRST_PATH_CATEGORY_FREQUENCY_SQL = f"""
WITH {_FIRST_PATH_ROWS_CTE}
SELECT category, count(*) AS row_count FROM fp WHERE category IS NOT NULL GROUP BY category
"""

FIRST_PATH_MONTHLY_MEAN_SQL = f"""
WITH {_FIRST_PATH_ROWS_CTE},
m AS (SELECT category, {text_month_sql('reviewTime')} AS review_month, overall FROM fp)
SELECT category, review_month, avg(overall) AS rating FROM m
WHERE category IS NOT NULL AND review_month IS NOT NULL GROUP BY ALL
"""

FIRST_PATH_REPORT_SQL = f"""
WITH {_FIRST_PATH_ROWS_CTE},
m AS (SELECT category, {text_month_sql('reviewTime')} AS review_month, overall FROM fp
      WHERE category IS NOT NULL),
totals AS (SELECT category, count(*) AS category_rows FROM m GROUP BY category)
SELECT category, review_month, count(*) AS month_rows, avg(overall) AS rating, any_value(category_rows) AS category_rows
FROM m JOIN totals USING (category)
WHERE review_month IS NOT NULL GROUP BY category, review_month
"""

REVIEW_TEXT_MONTHS_SQL = f"""
SELECT reviewerID, asin, reviewTime, {text_month_sql('reviewTime')} AS text_month FROM reviews
"""

_TEXT_DATED_STATS = f"""
labels AS (SELECT asin, unnest(path) AS category
           FROM (SELECT asin, unnest(categories) AS path FROM products)),
dated AS (SELECT asin, overall, {text_month_sql('reviewTime')} AS ym FROM reviews),
stats AS (
  SELECT CAST(left(ym, 4) AS INTEGER) AS "year", CAST(right(ym, 2) AS INTEGER) AS "month",
         category, count(*) AS review_count, avg(overall) AS rating
  FROM dated JOIN labels USING (asin) WHERE ym IS NOT NULL GROUP BY ALL)"""

TOP_CATEGORY_RATINGS_TEXT_DATES_SQL = f"""
WITH {_TEXT_DATED_STATS},
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY "year", "month"
           ORDER BY review_count DESC, category ASC NULLS LAST) AS INTEGER) AS "rank" FROM stats)
SELECT * FROM ranked WHERE "rank" <= 5 AND category IS NOT NULL
"""

FIRST_PATH_TOP_CATEGORY_RATINGS_SQL = """
WITH labels AS (SELECT asin, unnest(categories[1]) AS category FROM products),
dated AS (
  SELECT asin, overall,
         CAST(year(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS "year",
         CAST(month(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS "month"
  FROM reviews WHERE unixReviewTime IS NOT NULL),
stats AS (SELECT "year", "month", category, count(*) AS review_count, avg(overall) AS rating
          FROM dated JOIN labels USING (asin) GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY "year", "month"
           ORDER BY review_count DESC, category ASC NULLS LAST) AS INTEGER) AS "rank" FROM stats)
SELECT * FROM ranked WHERE "rank" <= 5 AND category IS NOT NULL
"""

TYPED_REVIEWS_SQL = "SELECT reviewerID, asin, overall, unixReviewTime, reviewTime FROM reviews"
TYPED_PRODUCTS_SQL = "SELECT asin, title, price, categories FROM products"

REVIEW_EXTRACT_SQL = """
SELECT reviewerID, asin, overall, unixReviewTime, reviewTime FROM reviews
ORDER BY reviewerID ASC NULLS FIRST, asin ASC NULLS FIRST, unixReviewTime ASC NULLS FIRST,
         overall ASC NULLS FIRST, reviewTime ASC NULLS FIRST
LIMIT 100
"""


def typed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review records read with an explicit schema into the five typed columns."""
    return read_reviews(spark, data_dir)


def typed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records read with an explicit schema into the four typed columns."""
    return read_products(spark, data_dir)


def product_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per label occurrence in every path of every catalog row."""
    return L.product_category_labels(read_products(spark, data_dir))


def review_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review paired with every label of its product."""
    return L.review_category_rows(read_reviews(spark, data_dir), read_products(spark, data_dir))


def enriched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with their product's title, price and category paths."""
    return L.enriched_reviews(read_reviews(spark, data_dir), read_products(spark, data_dir))


def first_path_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews joined to products, flattened over the first category path."""
    return L.first_path_rows(read_reviews(spark, data_dir), read_products(spark, data_dir))


def first_path_category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per first-path category."""
    return FP.category_frequency(read_reviews(spark, data_dir), read_products(spark, data_dir))


def first_path_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per first-path category and month of the review date text."""
    return FP.category_month_mean(read_reviews(spark, data_dir), read_products(spark, data_dir))


def first_path_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means per first-path category, with each category's total rows."""
    return FP.first_path_report(read_reviews(spark, data_dir), read_products(spark, data_dir))


def review_text_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's date text truncated to its month as ``yyyy-MM``."""
    return read_reviews(spark, data_dir).select(
        "reviewerID", "asin", "reviewTime", text_month("reviewTime").alias("text_month")
    )


def top_category_ratings_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly top five categories, with months taken from the review date text."""
    return R.top_category_ratings(
        read_reviews(spark, data_dir), read_products(spark, data_dir), month_source="text"
    )


def first_path_top_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly top five categories using only each product's first path."""
    return R.top_category_ratings(
        read_reviews(spark, data_dir), read_products(spark, data_dir), first_path_only=True
    )


def review_extract(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first n reviews in a total order over all five columns, nulls first.

    Sorting on every column makes the extract repeatable on any partitioning;
    Spark plans it as a per-task top-n followed by a merge of n rows per task.
    """
    order = [F.col(c).asc_nulls_first() for c in
             ["reviewerID", "asin", "unixReviewTime", "overall", "reviewTime"]]
    return read_reviews(spark, data_dir).orderBy(*order).limit(n)
