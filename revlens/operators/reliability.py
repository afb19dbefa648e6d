"""How far each reviewer's ratings can be relied on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.quality import distinct_rows_projected
from revlens.operators.shared_pairs import numbered
from revlens.sources.tables import written

#: Largest relative change of a reliability in the last round; what is left to the solution is of the same order.
TOLERANCE = 1e-5


def reviewer_reliability(reviews: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``reviewerID, product_count, reliability``: those who agree with a product's score are reliable.

    A reviewer's rating of a product is the mean of theirs, a product's score the mean
    of its ratings weighted by reliability, and a reliability 1 / sqrt(1 + d), where d is
    the reviewer's mean squared distance from the scores. Scores and reliabilities are
    computed in turn until they agree. ``reviews`` holds whole records: one delivered
    twice counts once, and ratings beyond 1 to 5 are ignored. Each round is two sums
    over the ratings, combined before they are shuffled, and is written to shared storage.
    Rounds work on numbers instead of codes, which are several times as long.
    """
    rated = distinct_rows_projected(reviews, ["reviewerID", "asin", "overall"]).where(F.col("asin").isNotNull() & F.col("overall").between(1.0, 5.0))
    rated = written(rated.groupBy("reviewerID", "asin").agg(F.avg("overall").alias("rating")), "reviewer-ratings")
    reviewers = numbered(rated, "reviewerID", "reviewer")
    ratings = rated.join(reviewers, "reviewerID").join(numbered(rated, "asin", "product"), "asin").select("reviewer", "product", "rating")
    ratings = written(ratings, "numbered-ratings")
    current = ratings.groupBy("reviewer").agg(F.count(F.lit(1)).alias("product_count"), F.lit(1.0).alias("reliability"))
    change = 1.0
    while change > tolerance:
        weighted = ratings.join(current, "reviewer")
        scores = weighted.groupBy("product").agg((F.sum(F.col("reliability") * F.col("rating")) / F.sum("reliability")).alias("score"))
        distance = ratings.join(scores, "product").groupBy("reviewer").agg(F.avg((F.col("rating") - F.col("score")) ** 2).alias("d"))
        following = current.join(distance, "reviewer").select(
            "reviewer", "product_count", (1 / F.sqrt(1 + F.col("d"))).alias("reliability"), F.col("reliability").alias("before")
        )
        following = written(following, "reviewer-reliability")
        change = following.agg(F.max(F.abs(F.col("reliability") / F.col("before") - 1))).first()[0] or 0.0
        current = following.drop("before")
    return current.join(reviewers, "reviewer").select("reviewerID", "product_count", "reliability")
