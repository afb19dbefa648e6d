"""Reviewer activity, helpful votes, and tables kept as folders of part files."""

from __future__ import annotations

import pytest

from revlens.functions.dates import utc_date
from revlens.plans import ratings, streams
from revlens.sources.tables import read_messages, read_raw_products, read_raw_reviews, read_stored_ratings
from tests.helpers import rows_of


def test_times_beyond_the_calendar_have_no_date(spark):
    times = spark.createDataFrame([(0,), (1_404_950_400_000_000,), (-(1 << 62),), (None,)], "t long")
    assert [r.d is None for r in times.select(utc_date("t").alias("d")).collect()] == [False, True, True, True]


def test_streams_read_tables_kept_as_folders(spark, odd_dir, scratch_dir):
    tables = {"reviews": read_raw_reviews, "products": read_raw_products, "messages": read_messages, "stored_ratings": read_stored_ratings}
    for name, read in tables.items():
        read(spark, odd_dir).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (streams.stream_monthly_category_counts, streams.stream_message_ingest, streams.stream_deduplicated_reviews):
        whole = rows_of(job(spark, odd_dir))
        assert whole and rows_of(job(spark, scratch_dir)) == whole
    assert rows_of(streams.incremental_category_refresh(spark, scratch_dir)) == rows_of(ratings.top_category_ratings(spark, odd_dir))
