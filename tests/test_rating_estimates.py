"""Estimated ratings on reviews whose ratings were hidden."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.operators.rating_estimates import estimate_missing_ratings
from revlens.sources.tables import read_raw_reviews, written


def hidden_errors(reviews):
    """Mean squared error of the estimates of a tenth of the rated reviews, that of the mean rating, and their variance."""
    rated = written(reviews.where(F.col("overall").isNotNull()).dropDuplicates().withColumn("row", F.xxhash64(*reviews.columns)), "rated")
    hide = F.pmod("row", F.lit(10)) == 0
    # The review time carries the row's number through, so that estimates find their rating.
    known = rated.withColumn("unixReviewTime", F.col("row"))
    mean = known.where(~hide).agg(F.avg("overall")).first()[0]
    found = estimate_missing_ratings(known.withColumn("overall", F.when(~hide, F.col("overall"))).drop("row"))
    both = found.select(F.col("unixReviewTime").alias("row"), "estimated_rating").join(known.where(hide), "row")
    return both.agg(F.avg((F.col("estimated_rating") - F.col("overall")) ** 2), F.avg((F.col("overall") - mean) ** 2), F.var_pop("overall")).first()


def test_words_without_meaning_leave_the_mean(spark, small_dir):
    error, of_mean, _ = hidden_errors(read_raw_reviews(spark, small_dir))
    assert error <= 1.05 * of_mean


def test_a_telling_word_is_learned(spark, small_dir):
    # Made up for the test: "splendiferous" stands in the reviews with five stars and in no other.
    reviews = read_raw_reviews(spark, small_dir)
    liked = F.pmod(F.xxhash64(*reviews.columns), F.lit(7)) < 4
    text = F.when(liked, F.concat_ws(" ", "reviewText", F.lit("splendiferous"))).otherwise(F.col("reviewText"))
    error, _, variance = hidden_errors(reviews.withColumns({"reviewText": text, "overall": F.when(liked, 5.0).otherwise(1.0)}))
    assert error <= variance / 4


def test_every_unrated_row_gets_one_estimate(spark, odd_dir):
    reviews = read_raw_reviews(spark, odd_dir)
    kept = ["reviewerID", "asin", "unixReviewTime", "reviewText"]
    found = estimate_missing_ratings(reviews)
    assert sorted(map(repr, found.select(kept).collect())) == sorted(map(repr, reviews.where("overall is null").select(kept).collect()))
    assert found.where("estimated_rating between 1 and 5").count() == found.count()
    assert found.groupBy(kept).agg(F.count_distinct("estimated_rating").alias("n")).where("n > 1").count() <= reviews.groupBy(kept).agg(F.count_distinct("summary").alias("n")).where("n > 1").count()


@pytest.mark.parametrize("rating", [None, 4.0])
def test_too_few_ratings_give_a_constant(spark, odd_dir, rating):
    reviews = read_raw_reviews(spark, odd_dir).withColumn("overall", F.lit(None).cast("double")).limit(5)
    if rating:
        reviews = reviews.unionByName(reviews.limit(1).withColumn("overall", F.lit(rating)))
    assert {r.estimated_rating for r in estimate_missing_ratings(reviews).collect()} == {rating or 3.0}
