"""What reviewers do, and how helpful readers find their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.rows import row_fingerprint
from revlens.operators.labels import product_labels
from revlens.operators.ratings import GROUP_KEYS, MONTH_KEYS, dated_by_epoch


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Reviews per reviewer and UTC month with their mean rating.

    ``reviews`` holds whole records: a record delivered twice counts once, so
    that a one-off reviewer stays one. Records are told apart by a fingerprint,
    which keeps review texts out of the shuffle.
    """
    once = dated_by_epoch(reviews).select(
        "reviewerID", *MONTH_KEYS, "overall", row_fingerprint(reviews.columns).alias("fingerprint")
    ).distinct()
    return once.groupBy("reviewerID", *MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("overall").alias("rating")
    )


def helpful_vote_ratio(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per UTC month and category, the share of helpful votes among all votes on its reviews.

    Votes count only from a list of two numbers with 0 <= helpful <= total.
    They are totalled per product and month before the join with the labels.
    """
    votes = F.col("helpful")
    helpful, total = F.get(votes, 0), F.get(votes, 1)
    valid = (F.size(votes) == 2) & (helpful >= 0) & (helpful <= total)
    per_product = dated_by_epoch(reviews).where(F.col("asin").isNotNull()).groupBy("asin", *MONTH_KEYS).agg(
        F.sum(F.when(valid, helpful).otherwise(0)).alias("helpful"), F.sum(F.when(valid, total).otherwise(0)).alias("total")
    )
    labelled = per_product.join(product_labels(products), "asin").select(*MONTH_KEYS, F.explode("labels").alias("category"), "helpful", "total")
    sums = labelled.groupBy(*GROUP_KEYS).agg(F.sum("helpful").alias("helpful_votes"), F.sum("total").alias("total_votes"))
    return sums.withColumn("helpful_ratio", F.when(F.col("total_votes") > 0, F.col("helpful_votes") / F.col("total_votes")))
