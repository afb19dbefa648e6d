"""The batch job over JSON-lines files, and the store's failure behaviour."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.operators import ratings as R
from revlens.operators import upsert as U
from revlens.plans.store_jobs import export_ratings_folder, run_batch_ratings_job
from revlens.sources.schemas import RATING_SCHEMA
from revlens.sources import store as store_module
from revlens.sources.store import Store
from revlens.sources.tables import read_raw_products, read_raw_reviews, read_stored_ratings
from tests.helpers import norm


def _as_json_files(df, path):
    df.withColumn("unknownField", F.lit("ignored")).write.option("compression", "gzip").json(path)


def test_batch_job_reads_gzipped_json_lines(spark, odd_dir, scratch_dir):
    reviews, products = read_raw_reviews(spark, odd_dir), read_raw_products(spark, odd_dir)
    _as_json_files(reviews, f"{scratch_dir}/reviews")
    _as_json_files(products, f"{scratch_dir}/products")
    store = Store(f"{scratch_dir}/store")
    stored = read_stored_ratings(spark, odd_dir)
    store.replace(spark, stored)
    first = run_batch_ratings_job(spark, f"{scratch_dir}/reviews", f"{scratch_dir}/products", store)
    once = Counter(norm(tuple(r)) for r in first.collect())
    expected = U.keyed_upsert(stored, R.top_category_ratings(reviews, products).select(*U.RATING_COLUMNS))
    assert once == Counter(norm(tuple(r)) for r in expected.collect())
    again = run_batch_ratings_job(spark, f"{scratch_dir}/reviews", f"{scratch_dir}/products", store)
    assert Counter(norm(tuple(r)) for r in again.collect()) == once


def test_store_in_another_format(spark, scratch_dir):
    store = Store(f"{scratch_dir}/store", fmt="json")
    rows = spark.createDataFrame([(2014, 1, "Books", 3.5), (2014, 1, None, None)], RATING_SCHEMA)
    store.replace(spark, rows)
    assert Counter(tuple(r) for r in store.read(spark).collect()) == Counter(tuple(r) for r in rows.collect())


def test_unreadable_store_raises(spark, scratch_dir):
    path = f"{scratch_dir}/store"
    spark.createDataFrame([("not a store",)], "x string").write.text(path)
    with pytest.raises(Exception):
        Store(path).read(spark).collect()


def test_failed_replacement_leaves_store(spark, scratch_dir):
    store = Store(f"{scratch_dir}/store")
    rows = spark.createDataFrame([(2014, 1, "Books", 3.5)], RATING_SCHEMA)
    store.replace(spark, rows)
    failing = rows.withColumn("rating", F.raise_error(F.lit("made-up failure for the test")).cast("double"))
    with pytest.raises(Exception):
        store.replace(spark, failing)
    assert [tuple(r) for r in store.read(spark).collect()] == [(2014, 1, "Books", 3.5)]


def test_interrupted_replacement_is_undone(spark, scratch_dir, monkeypatch):
    store = Store(f"{scratch_dir}/store", partition_by=("year", "month"))
    old = [(2014, 1, "Books", 3.5), (2014, 2, "Toys", 2.0)]
    store.replace(spark, spark.createDataFrame(old, RATING_SCHEMA))
    new = spark.createDataFrame([(2014, 2, "Toys", 4.0)], RATING_SCHEMA)
    moves = store_module.move

    def stop_halfway(session, source, target):
        if "-next/" in source:
            raise OSError("made-up failure for the test")
        moves(session, source, target)

    for replace in (store.replace, store.replace_partitions):
        monkeypatch.setattr(store_module, "move", stop_halfway)
        with pytest.raises(OSError):
            replace(spark, new)
        monkeypatch.setattr(store_module, "move", moves)
        assert sorted(tuple(r) for r in store.read(spark).collect()) == old
    store.replace_partitions(spark, new, touched=spark.createDataFrame(old, RATING_SCHEMA))
    assert [tuple(r) for r in store.read(spark).collect()] == [(2014, 2, "Toys", 4.0)]


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_export_leaves_only_its_own_rows(spark, scratch_dir, mode):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        for rows in ([(2014, 1, "Books", 3.5)], [(2014, 2, "Toys", 2.0)], []):
            back = export_ratings_folder(spark, spark.createDataFrame(rows, RATING_SCHEMA), f"{scratch_dir}/export")
            assert [tuple(r) for r in back.collect()] == rows
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
