"""The two-stream category view against one batch computation over everything."""

from __future__ import annotations

import pytest

from revlens.operators import messages as M
from revlens.operators import ratings as R
from revlens.operators.labels import REVIEW_COLUMNS, product_labels
from revlens.plans.streams import catalog_aware_category_refresh, stream_catalog_refresh
from revlens.sources.store import Store
from revlens.sources.tables import read_messages, read_products, read_reviews
from revlens.sources.topic import Topic
from revlens.streaming.category_view import CategoryView, new_events
from revlens.streaming.common import AVAILABLE_NOW, run_to_end
from revlens.streaming.review_files import MONTHLY_SCHEMA, ReviewFiles
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def expected(spark, odd_dir):
    sent = M.message_reviews(M.decode_envelopes(read_messages(spark, odd_dir))).select(*REVIEW_COLUMNS)
    reviews = read_reviews(spark, odd_dir).select(*REVIEW_COLUMNS).unionByName(sent).distinct()
    return rows_of(R.monthly_category_ratings(R.dated_by_epoch(reviews), product_labels(stream_catalog_refresh(spark, odd_dir))))


def test_view_equals_batch(spark, odd_dir, expected):
    assert rows_of(catalog_aware_category_refresh(spark, odd_dir)) == expected


def test_view_in_small_batches_with_a_restart(spark, odd_dir, scratch_dir, expected):
    """Messages come newest first, some reviews before their product, and the job stops halfway."""
    results = Store(f"{scratch_dir}/results", schema=MONTHLY_SCHEMA)
    reviews = read_reviews(spark, odd_dir).repartition(4).persist()
    messages = read_messages(spark, odd_dir).orderBy("timestamp", ascending=False).persist()
    half = messages.count() // 2
    for part in (0, 1):
        reviews.where(f"pmod(xxhash64(*), 2) = {part}").coalesce(2).write.mode("append").parquet(f"{scratch_dir}/reviews")
        chosen = messages.limit(half) if part == 0 else messages.exceptAll(messages.limit(half))
        chosen.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/messages")
        view = CategoryView(read_products(spark, odd_dir), results, f"{scratch_dir}/state", f"{scratch_dir}/checkpoint")
        files = ReviewFiles(f"{scratch_dir}/reviews", max_files_per_trigger=1)
        run_to_end(view.start(spark, files, Topic.captured(f"{scratch_dir}/messages"), AVAILABLE_NOW, max_per_trigger=1))
    assert rows_of(results.read(spark)) == expected


def test_a_batch_that_runs_again_changes_nothing(spark, odd_dir, scratch_dir, expected):
    results = Store(f"{scratch_dir}/results", schema=MONTHLY_SCHEMA)
    view = CategoryView(read_products(spark, odd_dir), results, f"{scratch_dir}/state", f"{scratch_dir}/checkpoint")
    events = new_events(read_reviews(spark, odd_dir), read_messages(spark, odd_dir))
    for _ in range(2):
        view.apply_batch(events, 0)
    assert rows_of(results.read(spark)) == expected
