"""Jobs that merge ratings into the ratings store or publish them as files.

The store snapshot kept beside the input tables (``stored_ratings``) is the
store as it stands before a run. Jobs never write into the input folder: a run
copies the snapshot into a fresh working store under the session's checkpoint
folder, merges into that copy and returns the store read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import drilldown as D
from revlens.operators import ratings as R
from revlens.operators import upsert as U
from revlens.plans.ratings import TOP_CATEGORY_RATINGS_SQL
from revlens.sources import schemas
from revlens.sources.locations import new_work_dir
from revlens.sources.store import Store, seed_store
from revlens.sources.tables import read_products, read_reviews, read_stored_ratings, scan, table_path

_TOP_CTE = f"top AS ({TOP_CATEGORY_RATINGS_SQL})"

KEYED_UPSERT_SQL = f"""
WITH {_TOP_CTE}
SELECT s."year", s."month", s.category, s.rating FROM stored_ratings s
WHERE NOT EXISTS (SELECT 1 FROM top t WHERE t."year" = s."year" AND t."month" = s."month"
                  AND t.category = s.category)
UNION ALL SELECT "year", "month", category, rating FROM top
"""

STALE_STORED_RATINGS_SQL = f"""
WITH {_TOP_CTE}
SELECT s."year", s."month", s.category, s.rating FROM stored_ratings s
WHERE NOT EXISTS (SELECT 1 FROM top t WHERE t."year" = s."year" AND t."month" = s."month"
                  AND t.category = s.category)
"""

UPSERT_CHANGES_SQL = f"""
WITH {_TOP_CTE},
old AS (SELECT "year", "month", category, count(*) AS n, min(rating) AS r FROM stored_ratings GROUP BY ALL),
k AS (SELECT "year", "month", category FROM old UNION SELECT "year", "month", category FROM top)
SELECT k."year", k."month", k.category,
       CASE WHEN old.n = 1 THEN old.r END AS old_rating, top.rating AS new_rating,
       CASE WHEN old.n IS NULL THEN 'insert'
            WHEN top."year" IS NULL THEN 'keep'
            WHEN old.n = 1 AND old.r IS NOT DISTINCT FROM top.rating THEN 'same'
            ELSE 'update' END AS action
FROM k
LEFT JOIN old ON old."year" = k."year" AND old."month" = k."month" AND old.category IS NOT DISTINCT FROM k.category
LEFT JOIN top ON top."year" = k."year" AND top."month" = k."month" AND top.category IS NOT DISTINCT FROM k.category
"""

SELECTED_GROUP_REVIEWS_SQL = f"""
WITH {_TOP_CTE},
labels AS (SELECT asin, unnest(path) AS category FROM (SELECT asin, unnest(categories) AS path FROM products)),
rows AS (
  SELECT r.reviewerID, r.asin, r.overall, r.unixReviewTime,
         CAST(year(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS "year",
         CAST(month(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS "month",
         l.category
  FROM reviews r JOIN labels l ON r.asin = l.asin WHERE r.unixReviewTime IS NOT NULL)
SELECT rows.* FROM rows SEMI JOIN top USING ("year", "month", category)
"""

TOP_CATEGORY_PRODUCTS_SQL = f"""
WITH sel AS ({SELECTED_GROUP_REVIEWS_SQL})
SELECT "year", "month", category, asin, count(*) AS review_count, avg(overall) AS rating
FROM sel GROUP BY ALL
"""


def _top(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_category_ratings(read_reviews(spark, data_dir), read_products(spark, data_dir))


def _new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top(spark, data_dir).select(*U.RATING_COLUMNS)


def selected_group_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review-label rows behind each month's top five categories."""
    reviews, products = read_reviews(spark, data_dir), read_products(spark, data_dir)
    return D.selected_group_reviews(reviews, products, R.top_category_ratings(reviews, products))


def top_category_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products behind each month's top five categories, with counts and means."""
    return D.top_category_products(read_reviews(spark, data_dir), read_products(spark, data_dir))


def stale_stored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings the new top five no longer contain."""
    return U.stale_rows(read_stored_ratings(spark, data_dir), _new_rows(spark, data_dir))


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of upserting the new top five into the store, key by key."""
    return U.upsert_changes(read_stored_ratings(spark, data_dir), _new_rows(spark, data_dir))


def upsert_into_store(spark: SparkSession, store: Store, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` ratings into ``store`` and replace it; return the new store.

    Reading the store raises on failure; a store that does not exist yet is
    empty, so the new rows are stored as they are.
    """
    merged = U.keyed_upsert(store.read(spark), incoming)
    store.replace(spark, merged)
    return store.read(spark)


def working_store(spark: SparkSession, data_dir: str, partition_by: tuple[str, ...] = ()) -> Store:
    """A fresh copy of the folder's store snapshot that a job may replace."""
    return seed_store(
        spark, read_stored_ratings(spark, data_dir), new_work_dir(spark, "ratings-store"), partition_by
    )


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new top-five ratings into a working copy of the store."""
    return upsert_into_store(spark, working_store(spark, data_dir), _new_rows(spark, data_dir))


def run_batch_ratings_job(spark: SparkSession, reviews_path: str, products_path: str,
                          store: Store, fmt: str = "json") -> DataFrame:
    """Files to ratings to store.

    Reads review and product files with explicit schemas (unknown fields are
    ignored), computes each month's top five category ratings and upserts them
    into ``store``. A rerun on the same input leaves the store unchanged.
    """
    reviews = scan(spark, reviews_path, schemas.REVIEW_SCHEMA, fmt)
    products = scan(spark, products_path, schemas.PRODUCT_SCHEMA, fmt)
    incoming = R.top_category_ratings(reviews, products).select(*U.RATING_COLUMNS)
    return upsert_into_store(spark, store, incoming)


def batch_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job over the folder's tables and a working copy of its store."""
    return run_batch_ratings_job(
        spark,
        table_path(data_dir, "reviews"),
        table_path(data_dir, "products"),
        working_store(spark, data_dir),
        fmt="parquet",
    )


def export_ratings_folder(spark: SparkSession, ratings: DataFrame, path: str) -> DataFrame:
    """Write ratings partitioned by year and month, replacing the folder; read it back.

    Rows are clustered by month first so each month is one file, not one file
    per task; the result holds at most a few rows per month, so the shuffle is
    small at any scale.
    """
    writer = ratings.repartition("year", "month").write.mode("overwrite").partitionBy("year", "month")
    # Months of an earlier export go too, whatever the session's overwrite mode.
    writer.option("partitionOverwriteMode", "static").parquet(path)
    return spark.read.schema(ratings.schema).parquet(path).select(*ratings.columns)


def ratings_folder_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly top five written to a year/month-partitioned folder and read back."""
    return export_ratings_folder(spark, _top(spark, data_dir), new_work_dir(spark, "ratings-folder"))
