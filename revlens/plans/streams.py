"""Stream jobs run over a data folder until everything in it is consumed.

Each job runs with an ``availableNow`` trigger against the folder's tables,
treated as arriving files (``reviews``) or as a captured message topic
(``messages``), writes under a fresh folder below the session's checkpoint
folder, and returns its result table read back. In production the same jobs
run on an interval trigger against a live folder or broker topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import messages as M
from revlens.operators import ratings as R
from revlens.operators.labels import REVIEW_COLUMNS
from revlens.plans.store_jobs import working_store
from revlens.sources.locations import new_work_dir, path_exists
from revlens.sources.schemas import MESSAGE_SCHEMA
from revlens.sources.store import Store
from revlens.sources.tables import read_messages, read_products, read_reviews, table_path
from revlens.sources.topic import Topic
from revlens.streaming import review_files as RF
from revlens.streaming.catalog import CatalogRefresh, seed_catalog
from revlens.streaming.category_view import CategoryView
from revlens.streaming.common import AVAILABLE_NOW, run_to_end
from revlens.streaming.message_ingest import MessageLanding
from revlens.streaming.message_ratings import MessageRatingsJob
from revlens.streaming.sessions import SESSION_SCHEMA, ReviewerSessions

PRODUCT_RATINGS_SQL = """
SELECT asin, count(*) AS review_count, avg(overall) AS rating, max(unixReviewTime) AS last_review_time
FROM (SELECT DISTINCT * FROM reviews) WHERE asin IS NOT NULL GROUP BY asin
"""

REVIEWER_SESSIONS_SQL = """
WITH dated AS (
  SELECT *, lag(unixReviewTime) OVER (PARTITION BY reviewerID ORDER BY unixReviewTime) AS before
  FROM (SELECT DISTINCT * FROM reviews) WHERE unixReviewTime IS NOT NULL
),
numbered AS (
  SELECT *, sum(CASE WHEN unixReviewTime - before <= 604800 THEN 0 ELSE 1 END)
    OVER (PARTITION BY reviewerID ORDER BY unixReviewTime) AS session FROM dated
)
SELECT reviewerID, min(unixReviewTime) AS session_start, max(unixReviewTime) AS session_end,
       count(*) AS review_count, avg(overall) AS rating
FROM numbered GROUP BY reviewerID, session
"""


def _either_way(path: str) -> str:
    """A pattern for this path alone: file streams take a single file only by pattern, a folder either way."""
    return f"{path[:-1]}[{path[-1]}]"


def _topic(data_dir: str) -> Topic:
    return Topic.captured(_either_way(table_path(data_dir, "messages")))


def _review_files(data_dir: str) -> RF.ReviewFiles:
    return RF.ReviewFiles(_either_way(table_path(data_dir, "reviews")))


def _message_ratings(spark: SparkSession, data_dir: str, policy: str) -> DataFrame:
    store = working_store(spark, data_dir)
    work = new_work_dir(spark, f"message-ratings-{policy}")
    job = MessageRatingsJob(store, f"{work}/state", f"{work}/checkpoint", policy)
    run_to_end(job.start(spark, _topic(data_dir), AVAILABLE_NOW))
    return store.read(spark)


def stream_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages to per-message top-five ratings to the store; the latest message wins."""
    return _message_ratings(spark, data_dir, "all")


def stream_ratings_job_last_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only each 20-second window's last message counts; later windows win."""
    return _message_ratings(spark, data_dir, "last")


def _refresh(spark: SparkSession, data_dir: str, ranked: bool) -> DataFrame:
    work = new_work_dir(spark, "category-refresh")
    schema = RF.TOP_SCHEMA if ranked else RF.MONTHLY_SCHEMA
    results = Store(f"{work}/results", schema=schema)
    query = RF.start_category_refresh(
        spark, _review_files(data_dir), read_products(spark, data_dir), results,
        f"{work}/checkpoint", ranked=ranked, trigger=AVAILABLE_NOW,
    )
    run_to_end(query)
    return results.read(spark)


def incremental_category_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly top five categories kept current from a stream of review files."""
    return _refresh(spark, data_dir, ranked=True)


def stream_monthly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts and mean ratings for every month and category from review files."""
    return _refresh(spark, data_dir, ranked=False)


def stream_review_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving review files landed as a validated table with a quarantine."""
    work = new_work_dir(spark, "review-ingest")
    run_to_end(RF.start_review_ingest(
        spark, _review_files(data_dir), f"{work}/table", f"{work}/checkpoint", AVAILABLE_NOW
    ))
    clean, _ = RF.read_ingested(spark, f"{work}/table")
    return clean


def stream_deduplicated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole review records from a stream of files, each distinct record once."""
    work = new_work_dir(spark, "review-dedup")
    run_to_end(RF.start_review_dedup(
        spark, _review_files(data_dir), f"{work}/table", f"{work}/checkpoint", AVAILABLE_NOW
    ))
    return spark.read.parquet(f"{work}/table")


def landing_schemas(spark: SparkSession):
    """Schemas of the review, product and quarantine landing tables."""
    decoded = M.decode_envelopes(spark.createDataFrame([], MESSAGE_SCHEMA))
    return (
        M.message_reviews(decoded).schema,
        M.message_products(decoded).schema,
        M.malformed_messages(decoded).schema,
    )


def stream_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded review rows landed from the message topic, each message exactly once."""
    work = new_work_dir(spark, "message-landing")
    landing = MessageLanding(f"{work}/tables", f"{work}/checkpoint")
    run_to_end(landing.start(spark, _topic(data_dir), AVAILABLE_NOW))
    reviews_schema = landing_schemas(spark)[0]
    if not path_exists(spark, landing.reviews):
        return spark.createDataFrame([], reviews_schema)
    return spark.read.schema(reviews_schema).parquet(landing.reviews).select(*reviews_schema.fieldNames())


def stream_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's review count and star rating, kept current from a stream of review files."""
    work = new_work_dir(spark, "product-ratings")
    results = Store(f"{work}/results", schema=RF.PRODUCT_RATINGS_SCHEMA)
    run_to_end(RF.start_product_ratings(spark, _review_files(data_dir), results, f"{work}/checkpoint", AVAILABLE_NOW))
    return results.read(spark)


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's sessions, at most a week between one review and the next, from a stream of review files."""
    work = new_work_dir(spark, "reviewer-sessions")
    job = ReviewerSessions(Store(f"{work}/results", schema=SESSION_SCHEMA), f"{work}/state", f"{work}/checkpoint")
    run_to_end(job.start(spark, _review_files(data_dir), AVAILABLE_NOW))
    return job.results.read(spark)


def stream_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog brought up to date with the products that messages carry."""
    work = new_work_dir(spark, "catalog-refresh")
    catalog = seed_catalog(spark, read_products(spark, data_dir), f"{work}/catalog")
    job = CatalogRefresh(catalog, f"{work}/quarantine", f"{work}/checkpoint")
    run_to_end(job.start(spark, _topic(data_dir), AVAILABLE_NOW))
    return job.read(spark)


def catalog_aware_category_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly category counts and ratings kept current as reviews arrive and messages change the catalog."""
    work = new_work_dir(spark, "category-view")
    results = Store(f"{work}/results", schema=RF.MONTHLY_SCHEMA)
    view = CategoryView(read_products(spark, data_dir), results, f"{work}/state", f"{work}/checkpoint")
    run_to_end(view.start(spark, _review_files(data_dir), _topic(data_dir), AVAILABLE_NOW))
    return results.read(spark)


def combined_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly top five categories over the reviews of files and messages together.

    A review counts once, whether it is repeated in a file, sent again or
    received both ways. The catalog is the one that messages keep current; that
    job also sets malformed messages aside.
    """
    decoded = M.decode_envelopes(read_messages(spark, data_dir))
    sent = M.message_reviews(decoded).select(*REVIEW_COLUMNS)
    reviews = read_reviews(spark, data_dir).select(*REVIEW_COLUMNS).unionByName(sent).distinct()
    results = Store(f"{new_work_dir(spark, 'combined-ratings')}/results", schema=RF.TOP_SCHEMA)
    results.replace(spark, R.top_category_ratings(reviews, stream_catalog_refresh(spark, data_dir)))
    return results.read(spark)
