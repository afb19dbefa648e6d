"""Approximate statistics stay within their error bounds against exact computations."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from revlens.operators import approx as A
from revlens.operators import labels as L
from revlens.operators import ratings as R
from revlens.sources.tables import read_products, read_reviews


def test_distinct_reviewers_error_bounds(spark, odd_dir):
    reviews, products = read_reviews(spark, odd_dir), read_products(spark, odd_dir)
    rows = R.dated_by_epoch(L.review_category_rows(reviews, products)).where(F.col("category").isNotNull())
    exact = rows.groupBy("year", "month", "category").agg(F.countDistinct("reviewerID").alias("exact"))
    estimate = A.approx_distinct_reviewers(reviews, products)
    both = exact.join(estimate, ["year", "month", "category"], "full_outer").collect()
    assert all(r.exact is not None and r.reviewers_estimate is not None for r in both)
    errors = [abs(r.reviewers_estimate - r.exact) / max(r.exact, 1) for r in both]
    assert max(errors) <= 0.10
    assert sum(e > 0.05 for e in errors) <= 0.01 * len(errors)


def test_approx_top_categories_within_bounds(spark, odd_dir):
    reviews, products = read_reviews(spark, odd_dir), read_products(spark, odd_dir)
    rows = R.dated_by_epoch(L.review_category_rows(reviews, products))
    totals = rows.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))
    exact = rows.where(F.col("category").isNotNull()).groupBy("year", "month", "category").agg(
        F.count(F.lit(1)).alias("exact"))
    fifth = exact.withColumn("r", F.row_number().over(
        Window.partitionBy("year", "month").orderBy(F.desc("exact")))).where("r = 5").select(
        "year", "month", F.col("exact").alias("fifth"))
    approx = A.approx_top_categories(reviews, products)
    checked = (approx.join(exact, ["year", "month", "category"]).join(totals, ["year", "month"])
               .join(fifth, ["year", "month"], "left")).collect()
    assert len(checked) == approx.count()
    for r in checked:
        assert abs(r.count_estimate - r.exact) <= 0.001 * r.n
        assert r.fifth is None or r.exact >= r.fifth - 0.002 * r.n
    months_with_five = exact.groupBy("year", "month").count().where("count >= 5").count()
    full_months = approx.groupBy("year", "month").count().where("count = 5").count()
    assert full_months == months_with_five
