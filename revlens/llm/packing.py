"""Best-fit packing of pieces of text into sequences of a fixed token capacity.

Only the number of pieces of each length matters, so packing is planned on the
length histogram, which has at most ``capacity`` entries however large the
corpus is. The plan solves the configuration linear program (how often to use
each multiset of lengths that fits a sequence) by multiplicative weights; Spark
then deals the pieces out to the planned places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from revlens.llm.tables import Stored

#: Rounds in which the weights adapt; each uses up this share of the pieces.
ROUNDS = 16
#: How strongly a length's weight grows while it lags behind in use.
RATE = 0.5
#: Pieces of one length that a task numbers at a time.
BLOCK = 10_000


@dataclass
class Plan:
    """Places by length: the pieces of ``length`` numbered from ``first`` on go to
    sequences ``sequence``, ``sequence + 1``, ... at ``offset``, until the next entry."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def _best_fillings(worth: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Knapsack by dynamic programming over all sizes up to ``capacity``.

    For each size: the worth of the best multiset of lengths that fits, the
    total length of that multiset, and one of its lengths (0 if it is empty).
    """
    best, filled, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for size in range(1, capacity + 1):
        best[size], filled[size], last[size] = best[size - 1], filled[size - 1], last[size - 1]
        if n := fitting[size]:
            values = worth[:n] + best[size - lengths[:n]]
            top = n - 1 - values[::-1].argmax()  # of equals the longest, so that fillings have few pieces
            if values[top] > best[size]:
                best[size], last[size] = values[top], lengths[top]
                filled[size] = lengths[top] + filled[size - lengths[top]]
    return best, filled, last


def _configuration(first: int, size: int, filled: np.ndarray, last: np.ndarray) -> dict[int, int]:
    """A length and the best filling of ``size`` beside it, with their numbers."""
    found, size = {first: 1}, int(filled[size])
    while size:
        length = int(last[size])
        found[length] = found.get(length, 0) + 1
        size = int(filled[size - length])
    return found


def plan_configurations(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Multisets of lengths that fit ``capacity``, and how many sequences use each.

    Every piece of the histogram is used exactly once. In each round the
    lengths' dual weights price the configurations by a knapsack program. Every
    length heads the best configuration that holds it; full ones within a small
    factor of the best price are taken for a share of the length's pieces,
    rounded to whole sequences, and weights of lengths that lag behind grow.
    Rounding leaves pieces over when a configuration needs more copies of a
    length than remain; these are packed by best fit in decreasing length.
    """
    total = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        total[length] = n
    left, plan = total.copy(), []

    def use(configuration: dict[int, int], times: int) -> None:
        for length, n in configuration.items():
            left[length] -= n * times
        plan.append((configuration, times))

    if left[capacity]:
        use({capacity: 1}, int(left[capacity]))
    for done in range(2 * ROUNDS):
        lengths = np.flatnonzero(left)
        if not len(lengths):
            break
        behind = left[lengths] / total[lengths]
        worth = lengths * np.exp(RATE * (behind - behind.mean()) * lengths / capacity)
        best, filled, last = _best_fillings(worth, lengths, capacity)
        value = worth + best[capacity - lengths]
        full = lengths + filled[capacity - lengths] == capacity
        share = 1 / max(1, ROUNDS - done)
        for length in lengths[full & (value >= 0.98 * best[capacity])][::-1].tolist():
            if left[length]:
                configuration = _configuration(length, capacity - length, filled, last)
                most = min(int(left[k]) // n for k, n in configuration.items())
                if times := min(most, int(np.ceil(left[length] * share / configuration[length]))):
                    use(configuration, times)
    while len(lengths := np.flatnonzero(left)):
        free, configuration = capacity, {}
        while fit := int(np.searchsorted(lengths, free, side="right")):
            # The longest length that fits is used as often as it fits and is there.
            longest = int(lengths[fit - 1])
            configuration[longest] = min(free // longest, int(left[longest]))
            free -= longest * configuration[longest]
            lengths = lengths[: fit - 1]
        use(configuration, min(int(left[k]) // n for k, n in configuration.items()))
    return plan


def plan_places(histogram: dict[int, int], capacity: int) -> Plan:
    """Numbered places in sequences for the pieces of every length."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for configuration, times in plan_configurations(histogram, capacity):
        offset = 0
        for length, n in sorted(configuration.items(), reverse=True):
            for _ in range(n):
                rows.append((length, taken.get(length, 0), sequence, offset))
                taken[length] = taken.get(length, 0) + times
                offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Plan(*table.T, sequence)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place every piece in one of as few sequences of ``capacity`` tokens as can be.

    ``pieces`` has a ``length`` column from 1 to ``capacity``; its other columns
    are kept, and ``sequence_id`` and ``offset`` are added (columns of those
    names are replaced). Within a sequence, pieces lie side by side from offset
    0. Pieces of equal length are interchangeable: which one gets which place
    depends on a hash of the row, and repeated rows get places of their own. A
    null length or one outside the range raises an error; an empty table gives
    an empty table.
    """
    rows = Stored(pieces.drop("sequence_id", "offset"), "pieces").df
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}  # at most one row a length
    if bad := [x for x in counts if x is None or not 1 <= x <= capacity]:
        raise ValueError(f"piece lengths must be from 1 to {capacity}, found {bad[:5]}")
    plan = plan_places(counts, capacity)

    # Number the pieces of each length over blocks, so that a frequent length
    # is spread over many tasks: a number is the blocks' sizes before plus the
    # place in the block.
    hashed = F.xxhash64(*rows.columns)
    block = F.lit(0)
    if frequent := {k: n // BLOCK + 1 for k, n in counts.items() if n > BLOCK}:
        blocks = F.create_map(*[F.lit(x) for item in frequent.items() for x in item])
        block = F.pmod(hashed, F.coalesce(blocks[F.col("length")], F.lit(1)))
    blocked = rows.withColumn("_block", block.cast("long"))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocked.groupBy("length", "_block").count()
    starts = sizes.select("length", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("length", "_block").orderBy(hashed)) - 1
    numbered = blocked.withColumn("_place", place).join(starts, ["length", "_block"])
    numbered = numbered.select(*rows.columns, (F.col("_start") + F.col("_place")).alias("_number"))

    width = int(max(counts.values(), default=0)) + 1
    first_places = plan.length * width + plan.first
    names = rows.columns

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy().astype(np.int64)
            number = batch.column("_number").to_numpy()
            at = np.searchsorted(first_places, length * width + number, side="right") - 1
            sequence = plan.sequence[at] + number - plan.first[at]
            columns = [batch.column(c) for c in names] + [pa.array(sequence), pa.array(plan.offset[at])]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    schema = rows.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return numbered.mapInArrow(places, schema)
