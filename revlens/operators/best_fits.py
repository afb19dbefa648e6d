"""The products that fit each reviewer's tastes best, without scoring every product for everyone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources.tables import written

#: Reviewers, and products, that are compared at once.
BLOCK = 2048
#: Room for rounding when a score is compared with a bound.
SLACK = 1e-5


def _length(tastes: str) -> F.Column:
    return F.sqrt(F.aggregate(tastes, F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def _tastes(flat: pa.Array, rows: int) -> np.ndarray:
    """One row of tastes for each reviewer or product, from all their numbers in a row."""
    return flat.to_numpy(zero_copy_only=False).reshape(rows, -1)


def _in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows packed in their order: each column as one list for every ``size`` rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                flat = [c.flatten() if pa.types.is_list(c.type) else c for c in part.columns]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in flat], part.schema.names)

    kinds = [(name, kind if kind.startswith("array") else f"array<{kind}>") for name, kind in rows.dtypes]
    return rows.mapInArrow(pack, ", ".join(f"{name} {kind}" for name, kind in kinds))


def meeting_blocks(reviewers: DataFrame, products: DataFrame, block: int = BLOCK) -> DataFrame:
    """Blocks of reviewers beside the blocks of products that may hold one of their best.

    A score is at most the length of the reviewer's tastes times that of the product's.
    So the products with the longest tastes are scored first, which gives each reviewer
    a score that ``most`` products reach, and shorter products that can't reach it are
    never compared. Reviewers who need about the same length share a block.
    """
    products = written(products.withColumn("length", _length("features")), "product-tastes")
    longest = products.orderBy(F.desc("length")).limit(block).select("features").toArrow().column("features").combine_chunks()
    longest = _tastes(longest.flatten(), len(longest))

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                most = part.column("most").to_numpy()
                scores = np.sort(_tastes(part.column("features").flatten(), len(part)) @ longest.T, axis=1)
                least = np.where(most <= len(longest), scores[np.arange(len(part)), -np.minimum(most, len(longest))], -np.inf)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(least.astype(float))], [*part.schema.names, "least"])

    bounded = reviewers.select("reviewer", "features", F.col("most").cast("long")).mapInArrow(
        reached, "reviewer int, features array<float>, most long, least double"
    )
    needed = F.when(F.col("least") > 0, F.col("least") / _length("features")).otherwise(0.0)
    bounded = written(bounded.withColumn("needed", needed), "reached-scores")
    tasks = int(reviewers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The reviewers with most to compare stand together once sorted, so their blocks are dealt out again.
    left = _in_blocks(bounded.orderBy("needed"), block).withColumn("needed", F.array_min("needed")).repartition(tasks)
    right = _in_blocks(products.orderBy(F.desc("length")), block).select(
        F.col("id").alias("product"), F.col("features").alias("product_features"), F.array_max("length").alias("length")
    )
    return left.join(written(right, "product-blocks"), F.col("length") * (1 + SLACK) >= F.col("needed"))


def best_fits(reviewers: DataFrame, products: DataFrame, block: int = BLOCK) -> DataFrame:
    """``reviewer, product, score``: at least the ``most`` products that fit each reviewer best.

    ``reviewers`` has ``reviewer, features, most`` and ``products`` has ``id, features``,
    where a score is the product of both features. All products are considered; a few
    more than ``most`` may be returned.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                reviewer, features, most, least, product, other = (
                    batch.column(c)[n].values for c in ("reviewer", "features", "most", "least", "product", "product_features")
                )
                left, right = _tastes(features, len(reviewer)), _tastes(other, len(product))
                scores = left @ right.T
                least, most = least.to_numpy(), most.to_numpy()
                good = scores >= (least - SLACK * np.abs(np.nan_to_num(least, neginf=0)))[:, None]
                for row in np.flatnonzero(good.sum(axis=1) > most):  # only the best of a block can be among the best of all
                    good[row] &= scores[row] >= np.partition(scores[row], -most[row])[-most[row]]
                row, column = np.nonzero(good)
                # Summed up in a fixed order, so that a score doesn't depend on its block.
                found = np.zeros(len(row), np.float32)
                for x, y in zip(left.T, right.T):
                    found = (found + x[row].astype(float) * y[column]).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [reviewer.take(pa.array(row)), product.take(pa.array(column)), pa.array(found.astype(float))], ["reviewer", "product", "score"]
                )

    return meeting_blocks(reviewers, products, block).drop("needed", "length").mapInArrow(score, "reviewer int, product int, score double")
