"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints within ``max_distance`` bits are found exactly, by the generalised
pigeonhole principle: the 64 bits are cut into parts, each part gets a distance
threshold of its own, and the thresholds are chosen so that any two close
fingerprints are within the threshold of at least one part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from revlens.llm.components import connected_components
from revlens.llm.tables import id_and_text, in_slices, stored

BITS = 64
SEED = 42
#: Shingles hashed at a time, so that a very long text needs bounded memory.
CHUNK = 1 << 16


def simhash(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space. A text of
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    stops = ends[size - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK], stops[at : at + CHUNK])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (a long holding the 64 bits) of every whole text."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(rows):
            prints = [simhash(t, shingle_words) for t in batch.column("text").to_pylist()]
            bits = np.array(prints, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "fingerprint"])

    rows = id_and_text(docs)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(batches, f"doc_id {id_type}, fingerprint long")


@dataclass(frozen=True)
class Part:
    """A group of bit positions (0 is the lowest) and the distance searched within it."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def flips(self) -> list[int]:
        return _flips(self.bits, self.threshold)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits, distance: int) -> list[int]:
    """Every change of at most ``distance`` of the bits, as a value to XOR with."""
    return [_signed(sum(1 << b for b in c)) for d in range(distance + 1) for c in combinations(bits, d)]


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each two bits are set together."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, n = np.zeros((BITS, BITS)), 0
        for batch in rows:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False).astype("<i8"))
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            together += bits.T @ bits
            n += len(values)
        cells = np.append(together.ravel(), n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    sums = prints.select("fingerprint").mapInArrow(batches, "cell long, n double").groupBy("cell").agg(F.sum("n"))
    cells = np.zeros(BITS * BITS + 1)
    for cell, n in sums.collect():  # 4,097 sums, whatever the number of fingerprints
        cells[cell] = n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def _correlated_groups(n: int, together: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Bits in ``parts`` groups of about equal size, the most correlated ones together."""
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    likeness = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        size = round(len(free) / left)
        group = [max(sorted(free), key=lambda b: likeness[b, sorted(free)].sum())]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: likeness[b, group].sum()))
            free.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def plan_parts(n: int, together: np.ndarray, max_distance: int) -> list[Part]:
    """Groups of bits and their thresholds with the fewest estimated probes and candidates.

    Thresholds t of the parts satisfy sum(t + 1) = max_distance + 1, where -1
    leaves a part out; two fingerprints that exceed every part's threshold
    differ by more than ``max_distance`` bits. Candidates are estimated from how
    often each bit is set among all fingerprints. The choice changes the cost
    only, never the pairs found.
    """
    if n == 0:
        return []
    share = np.diag(together) / n
    differ = 2 * share * (1 - share)
    best: tuple[float, list[Part]] = (float("inf"), [])
    for count in range(1, max_distance + 2):
        groups = _correlated_groups(n, together, count)
        # cheapest[s]: cost and thresholds of the parts so far with sum(t + 1) = s
        cheapest: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for bits in groups:
            distances = np.array([1.0])
            for b in bits:
                distances = np.convolve(distances, [1 - differ[b], differ[b]])
            extended: dict[int, tuple[float, list[Part]]] = {}
            for used, (cost, chosen) in cheapest.items():
                for t in range(-1, max_distance + 1 - used):
                    probes = sum(comb(len(bits), d) for d in range(t + 1))
                    more = cost + n * probes + n * n / 2 * distances[: t + 1].sum()
                    if more < extended.get(used + t + 1, (float("inf"),))[0]:
                        extended[used + t + 1] = (more, chosen + [Part(bits, t)] * (t >= 0))
            cheapest = extended
        best = min(best, cheapest[max_distance + 1], key=lambda x: x[0])
    return best[1]


def _keys(fingerprint: Column, number: int, part: Part, flips: list[int]) -> Column:
    """The part's bits of a fingerprint, changed in each of the given ways."""
    own = fingerprint.bitwiseAND(F.lit(part.mask))
    changes = F.array(*[F.lit(x).cast("long") for x in flips])
    return F.transform(changes, lambda x: F.struct(F.lit(number).alias("part"), own.bitwiseXOR(x).alias("key")))


def close_fingerprints(prints: DataFrame, max_distance: int = 4, dense_bucket: int = 4096) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one row per distinct ``fingerprint``. Every link joins two
    fingerprints within the distance, and any two within it are connected by
    links, directly or over others. A bucket of more than ``dense_bucket``
    fingerprints is not compared pair by pair: two fingerprints at an even
    distance limit d share a midpoint within d/2 bits of both, so all of a
    bucket's members are linked to the smallest at each midpoint, which costs
    the same for each member however many there are. (An odd limit has no such
    midpoints and compares every bucket in pairs.)
    """
    parts = plan_parts(*bit_statistics(prints), max_distance)
    if not parts:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    fp = F.col("fingerprint")
    index = prints.select(fp.alias("b"), F.inline(F.concat(*[_keys(fp, n, p, [0]) for n, p in enumerate(parts)])))
    probe = prints.select(fp.alias("a"), F.inline(F.concat(*[_keys(fp, n, p, p.flips()) for n, p in enumerate(parts)])))

    dense = None
    if max_distance % 2 == 0:
        sizes = index.groupBy("part", "key").count().where(F.col("count") > dense_bucket)
        dense = stored(sizes.select("part", "key"), "dense-buckets")
        if dense.isEmpty():
            dense = None
    rest = index if dense is None else index.join(dense, ["part", "key"], "left_anti")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    links = probe.join(rest, ["part", "key"]).where(close).select("a", "b")
    if dense is not None:
        members = probe.join(dense, ["part", "key"], "left_semi").select("a").distinct()
        midpoints = F.transform(
            F.array(*[F.lit(x).cast("long") for x in _flips(range(BITS), max_distance // 2)]), lambda x: F.col("a").bitwiseXOR(x)
        )
        # At most one fingerprint per flip shares a midpoint, which bounds these windows.
        around = members.select("a", F.explode(midpoints).alias("z"))
        least = F.min("a").over(Window.partitionBy("z"))
        links = links.unionByName(around.select(least.alias("a"), F.col("a").alias("b")).where("a < b"))
    return links.distinct()


def simhash_components(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked at ``max_distance`` bits or fewer.

    Returns ``doc_id, fingerprint, component_id`` for every row of ``docs``,
    where ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included. Null texts count as empty; empty texts have
    fingerprint 0 and are linked like any other. Repeated rows stay repeated.
    An empty table gives an empty table, and other columns are ignored.
    Copies share one fingerprint, so a group of copies costs one node.
    """
    prints = stored(simhash_fingerprints(docs, shingle_words), "simhash")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    nodes = connected_components(close_fingerprints(classes.select("fingerprint"), max_distance))
    labelled = classes.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near duplicates.

    All columns are kept as they are. Rows repeated under one ``doc_id`` stay
    together, whether kept or dropped; rows without a ``doc_id`` are kept.
    """
    groups = simhash_components(docs, shingle_words, max_distance)
    repeats = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(stored(repeats, "repeats"), "doc_id", "left_anti").select(docs.columns)
