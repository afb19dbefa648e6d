"""Keyed upsert of monthly category ratings, and its audit.

New rows replace stored rows with the same ``(year, month, category)``; all
other stored rows stay as they are. Nothing is blended or deleted, so a
category that leaves a month's top five stays stored. Keys compare as exact
values, and a stored null category matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources.schemas import RATING_KEYS

RATING_COLUMNS = [*RATING_KEYS, "rating"]


def stale_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows whose key no incoming row holds; an upsert keeps them unchanged."""
    keys = incoming.select(*RATING_KEYS).where(F.col("category").isNotNull()).distinct()
    return stored.select(*RATING_COLUMNS).join(keys, RATING_KEYS, "left_anti")


def keyed_upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows with unmatched keys plus every incoming row.

    Applying the same incoming rows twice gives the same result. The anti-join
    is an equi-join on the three keys, so Spark can hash-partition both sides;
    the incoming side is small (at most k rows per month) and is broadcast when
    Spark's size check allows it.
    """
    return stale_rows(stored, incoming).unionByName(incoming.select(*RATING_COLUMNS))


def upsert_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per key: stored and new rating and whether it is inserted, updated, same or kept.

    A key stored more than once has no single old rating. Keys are matched
    null-safely here, so a null category is one key like any other.
    """
    old = stored.groupBy(*RATING_KEYS).agg(
        F.count(F.lit(1)).alias("_stored"), F.first("rating").alias("_first")
    )
    new = incoming.select(*RATING_KEYS, F.col("rating").alias("new_rating"), F.lit(True).alias("_new"))
    cond = [old[k].eqNullSafe(new[k]) for k in RATING_KEYS]
    joined = old.join(new, cond, "full_outer").select(
        *[F.coalesce(old[k], new[k]).alias(k) for k in RATING_KEYS],
        F.when(old["_stored"] == 1, old["_first"]).alias("old_rating"),
        "new_rating",
        F.coalesce(old["_stored"], F.lit(0)).alias("_stored"),
        F.coalesce(new["_new"], F.lit(False)).alias("_new"),
    )
    action = (
        F.when(F.col("_stored") == 0, "insert")
        .when(~F.col("_new"), "keep")
        .when((F.col("_stored") == 1) & F.col("old_rating").eqNullSafe(F.col("new_rating")), "same")
        .otherwise("update")
    )
    return joined.select(*RATING_KEYS, "old_rating", "new_rating", action.alias("action"))
