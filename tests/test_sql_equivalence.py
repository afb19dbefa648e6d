"""Each report equals its plain-SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from revlens.plans import messages, quality, ratings, reports, store_jobs, streams
from tests.conftest import duck
from tests.helpers import assert_same

CASES = [
    (ratings.top_category_ratings, ratings.TOP_CATEGORY_RATINGS_SQL),
    (ratings.bottom_category_ratings, ratings.BOTTOM_CATEGORY_RATINGS_SQL),
    (ratings.monthly_category_counts, ratings.MONTHLY_CATEGORY_COUNTS_SQL),
    (ratings.monthly_category_ratings, ratings.MONTHLY_CATEGORY_RATINGS_SQL),
    (ratings.monthly_category_ranks, ratings.MONTHLY_CATEGORY_RANKS_SQL),
    (ratings.category_rating_trend, ratings.CATEGORY_RATING_TREND_SQL),
    (reports.typed_reviews, reports.TYPED_REVIEWS_SQL),
    (reports.typed_products, reports.TYPED_PRODUCTS_SQL),
    (reports.product_category_labels, reports.PRODUCT_CATEGORY_LABELS_SQL),
    (reports.review_category_rows, reports.REVIEW_CATEGORY_ROWS_SQL),
    (reports.enriched_reviews, reports.ENRICHED_REVIEWS_SQL),
    (reports.first_path_rows, reports.FIRST_PATH_ROWS_SQL),
    (reports.first_path_category_frequency, reports.FIRST_PATH_CATEGORY_FREQUENCY_SQL),
    (reports.first_path_monthly_mean, reports.FIRST_PATH_MONTHLY_MEAN_SQL),
    (reports.first_path_report, reports.FIRST_PATH_REPORT_SQL),
    (reports.review_text_months, reports.REVIEW_TEXT_MONTHS_SQL),
    (reports.top_category_ratings_text_dates, reports.TOP_CATEGORY_RATINGS_TEXT_DATES_SQL),
    (reports.first_path_top_category_ratings, reports.FIRST_PATH_TOP_CATEGORY_RATINGS_SQL),
    (reports.review_extract, reports.REVIEW_EXTRACT_SQL),
    (quality.orphan_reviews, quality.ORPHAN_REVIEWS_SQL),
    (quality.unlabeled_products, quality.UNLABELED_PRODUCTS_SQL),
    (quality.duplicate_product_codes, quality.DUPLICATE_PRODUCT_CODES_SQL),
    (quality.deduplicate_reviews, quality.DEDUPLICATE_REVIEWS_SQL),
    (quality.stored_ratings_conflicts, quality.STORED_RATINGS_CONFLICTS_SQL),
    (quality.category_label_variants, quality.CATEGORY_LABEL_VARIANTS_SQL),
    (quality.category_product_counts, quality.CATEGORY_PRODUCT_COUNTS_SQL),
    (quality.review_date_mismatch, quality.REVIEW_DATE_MISMATCH_SQL),
    (quality.dedup_top_category_ratings, quality.DEDUP_TOP_CATEGORY_RATINGS_SQL),
    (quality.review_quarantine, quality.REVIEW_QUARANTINE_SQL),
    (store_jobs.selected_group_reviews, store_jobs.SELECTED_GROUP_REVIEWS_SQL),
    (store_jobs.top_category_products, store_jobs.TOP_CATEGORY_PRODUCTS_SQL),
    (store_jobs.stale_stored_ratings, store_jobs.STALE_STORED_RATINGS_SQL),
    (store_jobs.upsert_changes, store_jobs.UPSERT_CHANGES_SQL),
    (store_jobs.keyed_upsert, store_jobs.KEYED_UPSERT_SQL),
    (store_jobs.batch_ratings_job, store_jobs.KEYED_UPSERT_SQL),
    (store_jobs.ratings_folder_export, ratings.TOP_CATEGORY_RATINGS_SQL),
    (messages.last_message_per_batch, messages.LAST_MESSAGE_PER_BATCH_SQL),
    (messages.malformed_messages, messages.MALFORMED_MESSAGES_SQL),
    (messages.decode_message_reviews, messages.DECODE_MESSAGE_REVIEWS_SQL),
    (streams.stream_message_ingest, messages.DECODE_MESSAGE_REVIEWS_SQL),
    (messages.envelope_round_trip, reports.TYPED_REVIEWS_SQL),
    (messages.product_csv_export, reports.TYPED_PRODUCTS_SQL),
    (streams.incremental_category_refresh, ratings.TOP_CATEGORY_RATINGS_SQL),
    (streams.stream_monthly_category_counts, ratings.MONTHLY_CATEGORY_RATINGS_SQL),
    (streams.stream_deduplicated_reviews, quality.DEDUPLICATE_REVIEWS_SQL),
    (streams.stream_review_file_ingest, quality.CLEAN_REVIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.parametrize(
    "job,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]]
)
def test_ratings_match_sql_at_small_scale(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql)
