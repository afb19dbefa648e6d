"""Passages that repeat, nearly word for word, in several documents.

Under a min-hash, every sub-passage of a text is represented by its smallest
shingle hash. Sub-passages with the same smallest shingle form a compact window,
a node of the Cartesian tree of the hashes, so a text of n shingles has only
about 2n/m windows that hold passages of m shingles or more. Documents whose
windows meet under several min-hashes share a passage, which is then verified.
A window is linked to the first it meets only, which may share no more than a
common line with it. So what met others is compared once more by whole stretches
of a passage's length, which meet by their least usual shingles, and those that are
not like the first they meet are compared with all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from revlens.llm.shingles import GOLDEN, SHINGLE, joined_shingle_hashes, mixed, powers
from revlens.llm.tables import Stored, id_and_text, in_slices

#: Independent min-hashes, and how many must agree on a passage.
FUNCTIONS = 4
AGREEING = 2
#: Shingles in a row that an edit may change without ending a passage.
GAP = 2 * SHINGLE + 2
#: How far insertions may move a passage's parts against each other.
SHIFT = 8
#: Bytes of texts hashed together.
TOGETHER = 1 << 19
#: Stretches with one key that are compared in one go.
BLOCK = 1000

_POSITION = np.uint64(0xFFFFFFFF)


def compact_windows(hashes: np.ndarray, span: int, bounds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of the hashes' Cartesian tree whose subtree spans ``span`` positions or more.

    Returns each node's hash, and the first position, own position and last
    position of its subtree: ``centre`` holds the smallest hash from ``left`` to
    ``right`` (ties: the first). The minima of all stretches of ``span``
    positions are exactly these nodes, so the tree is built of them alone and its
    small nodes are never visited. With ``bounds``, where the hashes of several
    texts begin and the last end, each text has a tree of its own.
    """
    bounds = np.array([0, len(hashes)]) if bounds is None else bounds
    low = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[: width - span], low[span - width :])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    low = low[text[: len(low)] == text[span - 1 :]]
    new = np.ones(len(low), bool)
    new[1:] = low[1:] != low[:-1]
    nodes = low[new]
    centre = (nodes & _POSITION).astype(np.int64)
    # A node's subtree ends before the next smaller hash on either side, or with its text.
    ranks, places = nodes.tolist(), centre.tolist()
    left, right, path = [0] * len(ranks), [len(hashes) - 1] * len(ranks), []
    for n, rank in enumerate(ranks):
        while path and ranks[path[-1]] > rank:
            right[path.pop()] = places[n] - 1
        if path:
            left[n] = places[path[-1]] + 1
        path.append(n)
    own = text[centre]
    return hashes[centre], np.maximum(np.array(left, np.int64), bounds[own]), centre, np.minimum(np.array(right, np.int64), bounds[own + 1] - 1)


def _hashed_parts(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """A batch in parts of bounded text size: first row, rows, their shingle hashes and each text's bounds."""
    part = np.cumsum(pa.compute.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64) // TOGETHER
    cuts = (np.flatnonzero(np.diff(part)) + 1).tolist()
    for first, end in zip([0, *cuts], [*cuts, len(batch)]):
        if end > first:
            rows = batch.slice(first, end - first)
            yield first, rows, *joined_shingle_hashes(rows.column("text").to_pylist())


def _wanted(rows: pa.RecordBatch, *fields: str, column: str = "wanted") -> tuple[np.ndarray, ...]:
    """The lists in a column as flat arrays: each entry's row, then its fields."""
    lists = rows.column(column)
    entries = lists.flatten()
    row = np.repeat(np.arange(len(rows)), pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False))
    return row, *(entries.field(f).to_numpy(zero_copy_only=False) for f in fields)


def _window_table(docs: DataFrame, span: int) -> DataFrame:
    """Compact windows of all texts; those with a hash met before in the batch name its first window.

    So a passage that very many documents hold goes on to the shuffle once a
    batch, not once a document.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"hash long, function int, doc_id {id_type}, a int, c int, b int, with_id {id_type}, with_a int, with_c int, with_b int"

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            parts = [[np.zeros(0, t) for t in (np.uint64, int, int, int, int, int)]]
            for first, _, hashes, bounds in _hashed_parts(batch):
                for f, salt in enumerate(np.arange(FUNCTIONS, dtype=np.uint64) * GOLDEN):
                    value, a, c, b = compact_windows(mixed(hashes + salt), span, bounds)
                    row = np.searchsorted(bounds, c, "right") - 1
                    parts.append([value, np.full(len(a), f), first + row, *(x - bounds[row] for x in (a, c, b))])
            value, function, row, a, c, b = (np.concatenate(x) for x in zip(*parts))
            _, first, group = np.unique(value, return_index=True, return_inverse=True)
            met = first[group]
            itself = pa.array(met == np.arange(len(met)))
            doc_id = batch.column("doc_id")
            number = lambda x: pa.array(x, pa.int32())
            only = lambda x: pa.compute.if_else(itself, pa.scalar(None, x.type), x)
            columns = [pa.array(value.view(np.int64)), number(function), doc_id.take(pa.array(row)), number(a), number(c), number(b)]
            columns += [only(doc_id.take(pa.array(row[met]))), *(only(number(x[met])) for x in (a, c, b))]
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema([(n.split()[0], x.type) for n, x in zip(schema.split(", "), columns)]))

    return docs.mapInArrow(batches, schema)


def _shared_regions(pair: np.ndarray, meetings: dict[str, np.ndarray], agreeing: int) -> tuple[np.ndarray, ...]:
    """Stretches of two texts where enough min-hashes meet, from their windows' overlaps.

    ``pair`` numbers the pair of texts of each meeting. Returns each stretch's
    pair, and its first and last position in either text.
    """
    m = meetings
    before = np.minimum(m["c"] - m["a"], m["with_c"] - m["with_a"])
    after = np.minimum(m["b"] - m["c"], m["with_b"] - m["with_c"])
    apart = m["with_c"] - m["c"]
    overlaps = np.stack([pair, m["c"] - before, m["c"] + after, m["with_c"] - before, m["with_c"] + after, 1 << m["function"]]).astype(np.int64)
    # Parts of one passage lie about as far apart in both texts.
    order = np.lexsort((apart, pair))
    strand = np.append(0, np.cumsum((np.diff(pair[order]) != 0) | (np.diff(apart[order]) > SHIFT)))
    again = np.lexsort((overlaps[1, order], strand))
    strand, (pair, a, b, with_a, with_b, function) = strand[again] << 32, overlaps[:, order[again]]
    # A stretch goes on as long as overlaps begin before its end.
    reached = np.maximum.accumulate(strand + b)
    first = np.append(0, np.flatnonzero((strand + a)[1:] > reached[:-1]) + 1)
    enough = np.bitwise_count(np.bitwise_or.reduceat(function, first)) >= agreeing
    ends = np.maximum.reduceat(b, first), np.minimum.reduceat(with_a, first), np.maximum.reduceat(with_b, first)
    return tuple(x[enough] for x in (pair[first], a[first], *ends))


def _nearest(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``own`` of the shingles that ``other`` has too, and for each the occurrence there closest to the same place."""
    key = lambda x: (x.astype(np.uint64) << np.uint64(32)) | np.arange(len(x), dtype=np.uint64)
    wanted, there = key(own), np.sort(key(other))
    after = np.searchsorted(there, wanted)
    sides = there[np.minimum(after, len(there) - 1)], there[np.maximum(after - 1, 0)]
    far = [np.where(x >> np.uint64(32) == own, np.abs((x & _POSITION).astype(np.int64) - np.arange(len(own))), 1 << 40) for x in sides]
    at = (np.where(far[0] <= far[1], *sides) & _POSITION).astype(np.int64)
    shared = np.flatnonzero(np.minimum(*far) < 1 << 40)
    return shared, at[shared]


def _verified(own: np.ndarray, other: np.ndarray, span: int, similarity: float) -> Iterator[tuple[int, int, int, int, float, np.ndarray]]:
    """Passages of two stretches of shingles that are alike: places, lengths, similarity and exact copies.

    Of each run of shared shingles the longest part that is alike enough is
    taken, then those of what lies before and after it. Exact copies of ``span`` shingles
    or more are given by their first places in both stretches and their lengths.
    """
    shared, at = _nearest(own, other)
    cuts = np.flatnonzero(np.diff(shared) > GAP) + 1
    runs = list(zip(np.split(shared, cuts), np.split(at, cuts)))
    while runs:
        run, theirs = runs.pop()
        if not len(run) or run[-1] - run[0] + 1 < span:
            continue
        # Shingles that either text has alone between two shared ones; a part is alike if its shared ones outweigh them.
        alone = np.diff(run) - 1 + np.abs(np.diff(theirs) - 1)
        balance = np.append(0, np.cumsum((1 - similarity) - similarity * alone))
        best_after = np.maximum.accumulate(balance[::-1])[::-1] + (1 - similarity) + 1e-9
        last = len(run) - 1 - np.searchsorted(best_after[::-1], balance)
        first = int(np.argmax(run[last] - run))
        end = int(last[first]) + 1
        if run[end - 1] - run[first] + 1 < span:
            continue
        low, high = int(theirs[first:end].min()), int(theirs[first:end].max())
        a, b = set(own[run[first] : run[end - 1] + 1].tolist()), set(other[low : high + 1].tolist())
        if (alike := len(a & b) / len(a | b)) >= similarity:
            starts = first + np.append(0, np.flatnonzero(alone[first : end - 1]) + 1)
            copies = np.stack([run[starts], theirs[starts], np.diff(starts, append=end)], axis=1)
            yield int(run[first]), int(run[end - 1] - run[first] + 1), low, high - low + 1, alike, copies[copies[:, 2] >= span]
            runs += [(run[:first], theirs[:first]), (run[end:], theirs[end:])]
        elif alone.any():  # Shingles that repeat within the part count once: try both sides of its widest break.
            widest = np.flatnonzero(alone == alone.max())
            cut = int(widest[np.argmin(np.abs(widest - len(run) // 2))]) + 1
            runs += [(run[:cut], theirs[:cut]), (run[cut:], theirs[cut:])]


def _passages(rows: DataFrame, meetings: DataFrame, agreeing: int, span: int, similarity: float) -> DataFrame:
    """Verified passages of the document pairs whose windows meet under ``agreeing`` functions or more."""
    id_type = rows.schema["doc_id"].dataType.simpleString()
    fields = ["function", "a", "c", "b", "with_a", "with_c", "with_b"]

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, *meetings = _wanted(batch, *fields)
            if len(pair):
                row, *places = (pa.array(x) for x in _shared_regions(pair, dict(zip(fields, meetings)), agreeing))
                columns = [batch.column("doc_id").take(row), batch.column("with_id").take(row), *(x.cast(pa.int32()) for x in places)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "with_id", "a", "b", "with_a", "with_b"])

    functions = F.expr("bit_count(bit_or(shiftleft(1, function)))")
    pairs = meetings.groupBy("doc_id", "with_id").agg(F.collect_list(F.struct(*fields)).alias("wanted"), functions.alias("n"))
    near = pairs.where(F.col("n") >= agreeing).drop("n").mapInArrow(regions, f"doc_id {id_type}, with_id {id_type}, a int, b int, with_a int, with_b int")
    pairs = Stored(near.withColumn("pair", F.monotonically_increasing_id()), "passage-pairs")

    # Fetch the shingles of both sides, visiting each document once.
    sides = F.array(
        F.struct(F.col("doc_id").alias("id"), "pair", F.lit(0).alias("side"), "a", "b"),
        F.struct(F.col("with_id").alias("id"), "pair", F.lit(1).alias("side"), F.col("with_a").alias("a"), F.col("with_b").alias("b")),
    )
    wanted = pairs.df.select(F.inline(sides)).groupBy(F.col("id").alias("doc_id")).agg(F.collect_list(F.struct("pair", "side", "a", "b")).alias("wanted"))
    wanted = Stored(wanted, "wanted")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for _, part, hashes, bounds in _hashed_parts(batch):
                row, pair, side, a, b = _wanted(part, "pair", "side", "a", "b")
                data = hashes.astype("<u4").tobytes()
                low, high = 4 * (bounds[row] + a), 4 * np.minimum(bounds[row] + b + 1, bounds[row + 1])
                for at in range(0, len(row), 1000):
                    some = slice(at, at + 1000)
                    cut = [data[x:y] for x, y in zip(low[some].tolist(), high[some].tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array(pair[some]), pa.array(side[some]), pa.array(cut, pa.binary())], ["pair", "side", "shingles"])

    # What is wanted grows with the corpus, so it is merged with the texts at every size and never broadcast.
    once = rows.join(wanted.df.hint("merge"), "doc_id").select("text", "wanted")
    cut = once.mapInArrow(stretches, "pair long, side int, shingles binary").groupBy("pair").agg(
        *[F.first(F.when(F.col("side") == s, F.col("shingles")), ignorenulls=True).alias(n) for s, n in ((0, "own"), (1, "other"))]
    )

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (r.doc_id, r.a + at, n + SHINGLE - 1, r.with_id, r.with_a + their, m + SHINGLE - 1, alike, [(r.a + x, r.with_a + y, k) for x, y, k in copies.tolist()])
                for r in batch.itertuples()
                for at, n, their, m, alike, copies in _verified(np.frombuffer(r.own, "<u4"), np.frombuffer(r.other, "<u4"), span, similarity)
            ]
            yield pd.DataFrame(found, columns=["doc_id", "first_word", "n_words", "same_as", "same_first_word", "same_n_words", "similarity", "copies"])

    found = pairs.df.join(cut.hint("merge"), "pair").mapInPandas(
        verify, f"doc_id {id_type}, first_word int, n_words int, same_as {id_type}, same_first_word int, same_n_words int, similarity double, copies array<struct<at: int, same_at: int, n: int>>"
    )
    found = Stored(found.distinct(), "passages").df
    pairs.drop()
    wanted.drop()
    return found


def _linked(windows: DataFrame) -> DataFrame:
    """Each window beside the first with its hash; passages shared with others only are found by their keys."""
    first = F.first(F.struct("doc_id", "a", "c", "b")).over(Window.partitionBy("hash").orderBy("doc_id", "c"))
    met = windows.select("function", "doc_id", "a", "c", "b", first.alias("f"))
    return met.select("function", "doc_id", "a", "c", "b", *[F.col(f"f.{x}").alias(f"with_{y}") for x, y in (("doc_id", "id"), ("a", "a"), ("c", "c"), ("b", "b"))])


def _shingle_table(rows: DataFrame, wanted: DataFrame, span: int) -> DataFrame:
    """All shingles of the stretches of ``span`` shingles around the centres of each text's ``wanted`` windows, with their places.

    Where a text repeats the shingle at a centre, the stretches around the repeats count too.
    """
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for _, part, hashes, bounds in _hashed_parts(batch):
                row, a, c, b = _wanted(part, "a", "c", "b")
                text = np.repeat(np.arange(len(part)), np.diff(bounds))
                own = mixed(hashes + text.astype(np.uint64) * GOLDEN)
                again = np.isin(own, own[bounds[row] + c])
                again[bounds[row] + c] = False
                again = np.flatnonzero(again)
                edges = np.zeros(len(hashes) + 1, int)
                np.add.at(edges, np.append(bounds[row] + a, np.maximum(again - span + 1, bounds[text[again]])), 1)
                np.add.at(edges, np.minimum(np.append(bounds[row] + b + 1, again + span), bounds[np.append(row, text[again]) + 1]), -1)
                at = np.flatnonzero(np.cumsum(edges[:-1]))
                row = np.searchsorted(bounds, at, "right") - 1
                columns = [pa.array(hashes[at].view(np.int64)), part.column("doc_id").take(pa.array(row)), pa.array(at - bounds[row], pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "doc_id", "at"])

    texts = rows.join(wanted.hint("merge"), "doc_id").select("doc_id", "text", "wanted")
    return texts.mapInArrow(shingles, f"hash long, doc_id {id_type}, at int")


def _copied(passages: DataFrame) -> DataFrame:
    """Where each document repeats an earlier one word for word."""
    later = F.col("doc_id") > F.col("same_as")
    copies = passages.select(F.greatest("doc_id", "same_as").alias("doc_id"), later.alias("later"), F.explode("copies").alias("x"))
    place = F.struct(F.when(F.col("later"), F.col("x.at")).otherwise(F.col("x.same_at")).alias("at"), "x.n")
    return copies.groupBy("doc_id").agg(F.collect_set(place).alias("copied"))


def _not_copied(places: DataFrame, copied: DataFrame) -> DataFrame:
    """Rows whose shingles from ``a`` to ``b`` don't all repeat an earlier document."""
    inside = F.exists("copied", lambda x: (F.col("a") >= x["at"]) & (F.col("b") < x["at"] + x["n"]))
    return places.join(copied.hint("merge"), "doc_id", "left").where(~F.coalesce(inside, F.lit(False))).drop("copied")


def _met_shingles(shingles: DataFrame, shared: int) -> DataFrame:
    """Each text's shingles that other documents hold too, with how often they occur, if there are ``shared`` or more."""
    same = Window.partitionBy("hash")
    usual = shingles.select("*", F.count("*").over(same).alias("n"), (F.min("doc_id").over(same) != F.max("doc_id").over(same)).alias("met"))
    return usual.where("met").groupBy("doc_id").agg(F.collect_set(F.struct("at", "hash", "n")).alias("wanted")).where(F.size("wanted") >= shared)


def _key_table(texts: DataFrame, copied: DataFrame, span: int, shared: int) -> DataFrame:
    """Keys of the stretches of ``span`` shingles of which other documents hold at least ``shared``.

    Two stretches with ``shared`` shingles in common also have one in common among
    the least usual of each, all but ``shared - 1``. Those are the stretch's keys,
    so a common line brings texts together only where little else is left. If others
    hold all of its shingles, its whole content is a key too, by which exact copies meet.
    Stretches that are known to repeat an earlier document have none.

    Each key has its place ``c``, the shingles ``a`` to ``b`` of the stretches that it
    stands for, and the most shingles that others hold of one of them.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()
    texts = texts.join(copied.hint("merge"), "doc_id", "left").withColumn("copied", F.coalesce("copied", F.array().cast(copied.schema["copied"].dataType)))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            row, at, value, n = _wanted(batch, "at", "hash", "n")
            place = (row << 32) + at
            order = np.argsort(place)
            place, value, n = place[order], value[order].view(np.uint64), n[order]
            rank = (np.minimum(n, (1 << 20) - 1).astype(np.uint64) << np.uint64(44)) | (mixed(value) >> np.uint64(20))
            size = np.minimum(np.searchsorted(place, place + span) - np.arange(len(place)), span)
            # A passage goes on over short gaps until it is long enough.
            last = np.append(np.flatnonzero(np.diff(place) > GAP), len(place) - 1)
            end = place[last[np.searchsorted(last, np.arange(len(place)))]]
            row, at, length = _wanted(batch, "at", "n", column="copied")
            edges = np.zeros(len(place) + 1, int)
            np.add.at(edges, np.searchsorted(place, (row << 32) + at), 1)
            np.add.at(edges, np.searchsorted(place, (row << 32) + at + length - span, "right"), -1)
            starts = np.flatnonzero((size >= shared) & (end - place >= span - 1) & (np.cumsum(edges[:-1]) == 0))
            for some in np.split(starts, range(10_000, len(starts), 10_000)):
                # One line for each stretch, one column for each of its shingles that others hold.
                inside = np.arange(span) < size[some, None]
                cell = np.minimum(some[:, None] + np.arange(span), len(place) - 1)
                parts = np.where(inside, mixed(value[cell]) * powers(span)[np.minimum(place[cell] - place[some, None], span - 1)], np.uint64(0))
                content = mixed(parts.sum(axis=1, dtype=np.uint64))
                # Stretches that repeat within a text meet the same others.
                one = np.sort(np.unique(mixed(content + (place[some] >> 32).astype(np.uint64) * GOLDEN), return_index=True)[1])
                some, cell, content = some[one], cell[one], content[one]
                least = np.argsort(np.where(inside[one], rank[cell], ~np.uint64(0)), axis=1, kind="stable")[:, : span - shared + 1]
                chosen = np.arange(least.shape[1]) <= (size[some] - shared)[:, None]
                # A shingle is a key of many stretches in a row, and given once for all of them.
                start = np.repeat(some, chosen.sum(axis=1))
                key, first, which = np.unique(np.take_along_axis(cell, least, axis=1)[chosen], return_index=True, return_inverse=True)
                final, most = np.zeros(len(key), int), np.zeros(len(key), int)
                np.maximum.at(final, which, start)
                np.maximum.at(most, which, size[start])
                whole = some[size[some] == span]
                at = lambda x: pa.array(place[x] & 0xFFFFFFFF, pa.int32())
                c, a, b = np.append(whole, key), np.append(whole, start[first]), np.append(whole, final)
                columns = [pa.array(np.append(content[size[some] == span], value[key]).view(np.int64)), batch.column("doc_id").take(pa.array(place[c] >> 32))]
                columns += [at(c), at(a), pa.compute.add(at(b), pa.scalar(span - 1, pa.int32())), pa.array(np.append(np.full(len(whole), span), most), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "c", "a", "b", "size"])

    return texts.mapInArrow(keys, f"key long, doc_id {id_type}, c int, a int, b int, size int")


def _unknown(meetings: DataFrame, passages: DataFrame) -> DataFrame:
    """Meetings outside the passages that their two documents are known to share."""
    sides = F.array(
        F.struct("doc_id", F.col("same_as").alias("with_id"), "first_word", "n_words"),
        F.struct(F.col("same_as").alias("doc_id"), F.col("doc_id").alias("with_id"), F.col("same_first_word").alias("first_word"), F.col("same_n_words").alias("n_words")),
    )
    held = passages.select(F.inline(sides)).groupBy("doc_id", "with_id").agg(F.collect_set(F.struct("first_word", "n_words")).alias("held"))
    known = F.exists("held", lambda x: F.col("c").between(x["first_word"], x["first_word"] + x["n_words"] - 1))
    return meetings.join(held.hint("merge"), ["doc_id", "with_id"], "left").where(~F.coalesce(known, F.lit(False))).drop("held")


def _around(meetings: DataFrame, span: int) -> DataFrame:
    """The stretches around meetings in which a passage may lie; meetings that follow each other have one in common."""
    near = meetings.groupBy("doc_id", "with_id", (F.col("with_c") - F.col("c")).alias("apart"), F.floor(F.col("c") / span).alias("part"))
    near = near.agg(F.min("c").alias("c"), F.max("c").alias("last")).withColumn("with_c", F.col("c") + F.col("apart"))
    before, after = F.least("c", "with_c", F.lit(span + GAP)), F.col("last") + span + GAP
    return near.select(
        "doc_id", "with_id", F.lit(0).alias("function"), "c", "with_c", (F.col("c") - before).alias("a"), (F.col("with_c") - before).alias("with_a"),
        after.alias("b"), (after + F.col("apart")).alias("with_b"),
    )


def _in_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of rows with the same key; a key with many rows is spread over as many tasks as it has pairs of blocks."""
    place = lambda x: F.pmod(F.xxhash64(x), "blocks").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = left.withColumn("block", place("doc_id")).withColumn("with_block", every)
    right = right.withColumn("with_block", place("with_id")).withColumn("block", every).drop("blocks")
    return left.join(right.hint("merge"), ["key", "block", "with_block"])


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that another document holds too.

    Returns ``doc_id, first_word, n_words, same_as, same_first_word,
    same_n_words, similarity``: the passage, counted in words from 0, and where
    it was met. The five-word shingles of the two have a Jaccard similarity of at
    least ``similarity``. All documents that hold a passage are linked to one of
    them, directly or over a few others. Only documents that are not like that
    one, but have nearly as much in common with it, are compared pair by pair.

    Null, empty and short texts have no passages, and a passage that repeats
    within one document only is not reported. Rows without a ``doc_id`` are left
    out, and rows that repeat one ``doc_id`` count as one document. An empty
    table gives an empty table, and other columns are ignored.
    """
    span = min_words - SHINGLE + 1
    rows = id_and_text(docs).where("doc_id is not null")
    windows = Stored(_window_table(rows, span), "windows")

    # Link every window to the first with its hash: within the batch, then over all batches.
    far = _linked(windows.df.where("with_id is null"))
    near = windows.df.where("with_id is not null").drop("hash")
    meetings = Stored(far.unionByName(near).where("doc_id != with_id"), "meetings")
    windows.drop()
    found = _passages(rows, meetings.df, AGREEING, span, similarity)

    # A window may share other passages with others than the first. Exact copies leave that to the text they repeat.
    copied = _copied(found)
    sides = F.array(F.struct("doc_id", "a", "c", "b"), F.struct(*[F.col(f"with_{x}").alias(y) for x, y in (("id", "doc_id"), ("a", "a"), ("c", "c"), ("b", "b"))]))
    around = meetings.df.select(F.inline(sides)).select("doc_id", F.greatest("a", F.col("c") - span + 1).alias("a"), "c", F.least("b", F.col("c") + span - 1).alias("b")).distinct()
    wanted = Stored(_not_copied(around, copied).groupBy("doc_id").agg(F.collect_set(F.struct("a", "c", "b")).alias("wanted")), "wanted-windows")
    meetings.drop()
    # Even where all that a passage lacks lies together, in the longest gap, some stretch has the rest.
    shared = max(1, min(math.ceil(similarity * min_words - 1e-9), span - GAP + 1))
    met = Stored(_met_shingles(_shingle_table(rows, wanted.df, span), shared), "met-shingles")
    wanted.drop()
    keys = _key_table(met.df, copied, span, shared)

    # Texts meet the one under their key that has most in common with others; copies the first of them.
    same = Window.partitionBy("key")
    head = F.first(F.struct("doc_id", "c")).over(same.orderBy(F.desc("size"), "doc_id", "c"))
    stored_keys = Stored(keys.select("key", "doc_id", "c", "a", "b", head.alias("f"), F.ceil(F.count("*").over(same) / BLOCK).cast("int").alias("blocks")), "keys")
    met.drop()
    keys = stored_keys.df
    texts = Stored(rows.join(keys.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"), "texts")
    places = ["doc_id", "c", "with_id", "with_c"]
    headed = lambda x: x.select("*", F.col("f.doc_id").alias("with_id"), F.col("f.c").alias("with_c")).where("doc_id != with_id")
    new = _unknown(headed(keys).select(*places), found)
    found = found.unionByName(_passages(texts.df, _around(new, span), 1, span, similarity))

    # Those that are not like that one are compared with all others.
    keys = _not_copied(keys, _copied(found))
    left = _unknown(headed(keys), found).select("key", "blocks", "doc_id", "c")
    right = keys.select("key", "blocks", F.col("doc_id").alias("with_id"), F.col("c").alias("with_c"))
    rest = _unknown(_in_blocks(left, right).where("doc_id != with_id").select(*places), found)
    found = found.unionByName(_passages(texts.df, _around(rest, span), 1, span, similarity))
    stored_keys.drop()
    texts.drop()
    return found.drop("copies").distinct()
