"""Golden results on hand-made tables, and properties of the ratings and upsert."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from revlens.operators import first_path as FP
from revlens.operators import labels as L
from revlens.operators import ratings as R
from revlens.operators import upsert as U
from revlens.sources.store import Store
from revlens.plans.store_jobs import upsert_into_store
from tests import fixtures
from tests.helpers import norm


def _set(df):
    return {tuple(norm(x) for x in r) for r in df.collect()}


def test_top_five_most_and_least(spark):
    reviews, products, _ = fixtures.frames(spark)
    assert _set(R.top_category_ratings(reviews, products)) == fixtures.TOP_MOST
    assert _set(R.top_category_ratings(reviews, products, order="least")) == fixtures.TOP_LEAST


def test_null_label_takes_a_number_then_is_dropped(spark):
    reviews, products, _ = fixtures.frames(spark)
    march = R.top_category_ratings(reviews, products).where("month = 3").collect()
    assert [(r.category, r.rank) for r in march] == [("Pets", 2)]


def test_ties_never_extend_the_five(spark):
    rows = [(f"R{i}", f"P{i}", 4.0, 1389744000, "01 15, 2014") for i in range(7)]
    products = [(f"P{i}", "t", 1.0, [[f"C{i}"]]) for i in range(7)]
    reviews = spark.createDataFrame(rows, fixtures.REVIEW_SCHEMA)
    catalog = spark.createDataFrame(products, fixtures.PRODUCT_SCHEMA)
    top = R.top_category_ratings(reviews, catalog).collect()
    assert sorted(r.category for r in top) == ["C0", "C1", "C2", "C3", "C4"]


def test_month_is_utc_whatever_the_session_zone(spark):
    reviews, products, _ = fixtures.frames(spark)
    tools = R.top_category_ratings(reviews, products).where("category = 'Tools'").collect()
    assert {(r.month, r.rating) for r in tools} == {(2, 4.0)}


def test_ratings_do_not_depend_on_partitioning(spark):
    reviews, products, _ = fixtures.frames(spark)
    spread = R.top_category_ratings(reviews.repartition(7), products.repartition(3))
    assert _set(spread) == fixtures.TOP_MOST


def test_fused_aggregate_equals_join_back_form(spark):
    reviews, products, _ = fixtures.frames(spark)
    rows = R.dated_by_epoch(L.review_category_rows(reviews, products))
    counts = rows.groupBy(*R.GROUP_KEYS).agg(F.count(F.lit(1)).alias("review_count"))
    ranked = R.number_categories(counts).where("rank <= 5").where(F.col("category").isNotNull())
    join_back = (
        rows.join(ranked, R.GROUP_KEYS)
        .groupBy(*R.GROUP_KEYS, "review_count", "rank")
        .agg(F.avg("overall").alias("rating"))
        .select(*R.TOP_COLUMNS)
    )
    assert _set(join_back) == fixtures.TOP_MOST


def test_first_path_report(spark):
    reviews, products, _ = fixtures.frames(spark)
    rows = L.first_path_rows(reviews, products)
    assert rows.count() == 15
    assert rows.where(F.col("category").isNull()).count() == 1
    freq = {r.category: r.row_count for r in FP.category_frequency(reviews, products).collect()}
    assert freq == {"Audio": 1, "Books": 3, "Electronics": 1, "Pets": 1, "Tools": 2, "Toys": 4, "Travel": 2}
    means = {(r.category, r.review_month): r.rating for r in FP.category_month_mean(reviews, products).collect()}
    assert means[("Tools", "2014-01")] == 2.0 and means[("Tools", "2014-02")] == 4.0
    report = {(r.category, r.review_month): (r.month_rows, r.category_rows)
              for r in FP.first_path_report(reviews, products).collect()}
    # Toys has a review without a date: it counts in the category total only.
    assert report[("Toys", "2014-01")] == (3, 4)


def test_upsert_replaces_keeps_and_is_idempotent(spark, scratch_dir):
    reviews, products, stored = fixtures.frames(spark)
    new = R.top_category_ratings(reviews, products).select(*U.RATING_COLUMNS)
    store = Store(f"{scratch_dir}/store")
    store.replace(spark, stored)
    once = _set(upsert_into_store(spark, store, new))
    assert len(once) == 9
    assert (2014, 1, "Books", 3.4) in once and (2014, 1, "Books", 2.0) not in once
    assert (2013, 12, "Toys", 3.5) in once and (2014, 1, "Garden", 4.5) in once
    assert _set(upsert_into_store(spark, store, new)) == once


def test_upsert_into_missing_store_takes_new_rows(spark, scratch_dir):
    reviews, products, _ = fixtures.frames(spark)
    new = R.top_category_ratings(reviews, products).select(*U.RATING_COLUMNS)
    result = upsert_into_store(spark, Store(f"{scratch_dir}/absent"), new)
    assert _set(result) == _set(new)


def test_upsert_keeps_null_and_repeated_stored_keys(spark):
    stored = spark.createDataFrame(
        [(2014, 1, None, 1.0), (2014, 1, "Books", 1.0), (2014, 1, "Books", 2.0), (2014, 2, "Toys", 3.0),
         (2014, 2, "Toys", None)],
        fixtures.RATING_SCHEMA,
    )
    new = spark.createDataFrame([(2014, 1, "Books", 4.0)], fixtures.RATING_SCHEMA)
    merged = Counter(tuple(r) for r in U.keyed_upsert(stored, new).collect())
    assert merged == Counter([(2014, 1, None, 1.0), (2014, 1, "Books", 4.0), (2014, 2, "Toys", 3.0),
                              (2014, 2, "Toys", None)])
    changes = {(r.category, r.month): (r.old_rating, r.new_rating, r.action)
               for r in U.upsert_changes(stored, new).collect()}
    assert changes[("Books", 1)] == (None, 4.0, "update")
    assert changes[("Toys", 2)] == (None, None, "keep")
    assert changes[(None, 1)] == (1.0, None, "keep")


def test_ratings_plan_has_no_python_and_one_review_scan(spark, odd_dir):
    from revlens.plans.ratings import top_category_ratings

    plan = top_category_ratings(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("reviews.parquet") == 1
    review_scan = next(line for line in plan.split("\n") if "reviews.parquet" in line)
    assert "IsNotNull(unixReviewTime)" in review_scan and "IsNotNull(asin)" in review_scan
    assert "ReadSchema: struct<asin:string,overall:double,unixReviewTime:bigint>" in review_scan
    assert "WindowGroupLimit" in plan


def test_reports_come_in_their_stated_order(spark, odd_dir):
    from revlens.plans import ratings as plans

    top = [(r.year, r.month, r.rank) for r in plans.top_category_ratings(spark, odd_dir).collect()]
    assert top == sorted(top)
    counts = [(r.year, r.month, r.review_count) for r in plans.monthly_category_counts(spark, odd_dir).collect()]
    assert counts == sorted(counts, reverse=True)
