"""Packed token-id matrices, ready for a training loop to read."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revlens.llm.tables import id_and_text
from revlens.llm.token_ids import ID_BYTES, piece_batches

#: Token ids gathered before they are packed, which bounds a task's memory.
GATHERED = 4_000_000


class CapacityTree:
    """Finds the smallest free capacity that still holds a piece.

    A segment tree over all capacities counts the rows that have each left, so a
    search takes a number of steps logarithmic in the row width.
    """

    def __init__(self, width: int):
        self._leaves = 1 << width.bit_length()
        self._count = [0] * (2 * self._leaves)

    def add(self, capacity: int, rows: int) -> None:
        at = capacity + self._leaves
        while at:
            self._count[at] += rows
            at //= 2

    def smallest(self, size: int) -> int | None:
        """The smallest capacity of at least ``size`` that a row has left."""
        at = size + self._leaves
        if self._count[at]:
            return size
        while at % 2 or not self._count[at + 1]:
            at //= 2
            if not at:
                return None
        at += 1
        while at < self._leaves:
            at = 2 * at if self._count[2 * at] else 2 * at + 1
        return at - self._leaves


def best_fit_decreasing(lengths: list[int], width: int) -> list[list[int]]:
    """Rows of piece numbers: longest pieces first, each into the fullest row that holds it."""
    tree, open_rows, rows = CapacityTree(width), defaultdict(list), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        free = tree.smallest(lengths[piece])
        if free is None:
            free, row = width, len(rows)
            rows.append([])
        else:
            row = open_rows[free].pop()
            tree.add(free, -1)
        rows[row].append(piece)
        free -= lengths[piece]
        open_rows[free].append(row)
        tree.add(free, 1)
    return rows


def packed_id_rows(docs: DataFrame, tokenizer_file: str, end_id: int, width: int = 4096) -> DataFrame:
    """Whole texts as rows of a token-id matrix ``width`` ids wide.

    Every text is encoded and ended by ``end_id``; one longer than a row is cut
    into pieces, which lose nothing and can be joined again. Returns a matrix row
    each: ``ids``, ``width`` little-endian unsigned 32-bit ids, filled up with
    ``end_id``; ``cumulative_lengths``, from 0 to the number of ids used;
    ``position_resets``, where positions start from 0 again; and ``segments``,
    the ``doc_id``, ``piece`` and ``start`` in the document of each segment. A
    null or empty text takes one id, repeated rows are packed each, an empty
    table gives an empty table, and other columns are ignored.

    Tasks pack what they have read, some million ids at a time, so no row is
    moved between them; each batch leaves at most a few rows partly filled.
    """
    texts = id_and_text(docs)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    segment = f"struct<doc_id:{id_type},piece:int,start:long>"
    schema = f"ids binary, cumulative_lengths array<int>, position_resets array<int>, segments array<{segment}>"

    def packed(gathered: list[dict], id_type: pa.DataType) -> pa.RecordBatch:
        out = defaultdict(list)
        for row in best_fit_decreasing([p["length"] for p in gathered], width):
            own = [gathered[i] for i in row]
            ends = np.cumsum([0] + [p["length"] for p in own]).tolist()
            out["ids"].append(b"".join(p["ids"] for p in own) + end_id.to_bytes(ID_BYTES, "little") * (width - ends[-1]))
            out["cumulative_lengths"].append(ends)
            out["position_resets"].append(ends[:-1])
            out["segments"].append([{k: p[k] for k in ("doc_id", "piece", "start")} for p in own])
        segment = pa.struct([("doc_id", id_type), ("piece", pa.int32()), ("start", pa.int64())])
        types = [pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(segment)]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], list(out))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in piece_batches(batches, tokenizer_file, end_id, width):
            for piece in batch.to_pylist():
                gathered.append(piece)
                size += piece["length"]
                if size >= GATHERED:
                    yield packed(gathered, batch.schema.field("doc_id").type)
                    gathered, size = [], 0
        if gathered:
            yield packed(gathered, batch.schema.field("doc_id").type)

    return texts.mapInArrow(rows, schema)
