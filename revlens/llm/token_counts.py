"""Token counts of whole texts under a byte-fallback BPE piece model.

Texts are cut into pre-tokens that no piece can span. The distinct pre-tokens
of a batch are held together as ragged numpy arrays and merged in step: each
round applies every sequence's lowest-ranked pair at once. What remains is
counted; the tokens themselves are never built.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import id_and_text, in_slices

SPACE = "▁"  # how piece models write a space
NONE = np.iinfo(np.int64).max
#: Counted pre-tokens remembered by each Python worker.
REMEMBERED = 600_000


class PieceCounter:
    """Counts a sentencepiece BPE model's tokens by merging arrays of symbols."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        scores = {p: model.get_score(model.piece_to_id(p)) for p in pieces}
        number = {p: n for n, p in enumerate(pieces)}
        self._unknown = len(pieces)
        self._symbol = np.full(0x110000, self._unknown, np.int64)
        for piece, n in number.items():
            if len(piece) == 1:
                self._symbol[ord(piece)] = n
        # Every way to join two pieces into a third, keyed by the two, with the
        # third's rank: the higher its score, the earlier it is merged.
        order = {s: rank for rank, s in enumerate(sorted(set(scores.values()), reverse=True))}
        joins = sorted(
            (number[p[:cut]] * (self._unknown + 1) + number[p[cut:]], order[scores[p]], n)
            for p, n in number.items()
            for cut in range(1, len(p))
            if p[:cut] in number and p[cut:] in number
        )
        self._keys, self._ranks, self._joined = (np.array(x, np.int64) for x in zip(*joins))
        # A piece that can go on to merge at a better rank than its own must be
        # merged one at a time, as its next merge may come before its repeats.
        self._alone = np.zeros(self._unknown + 1, bool)
        own = np.array([order[scores[p]] for p in pieces] + [NONE])
        for side in (self._keys // (self._unknown + 1), self._keys % (self._unknown + 1)):
            self._alone[side[self._ranks < own[side]]] = True
        inner = {c for p in pieces if len(p) > 1 for c in p}
        line = "" if "\n" in inner else "\n"
        self._pretokens = re.compile(f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+|\n").findall
        self._known: dict[str, int] = {}

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text; an empty text has none."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        split = [self._pretokens(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list(set().union(*split).difference(self._known)) if split else []
        for at in range(0, len(new), 1 << 16):
            some = new[at : at + (1 << 16)]
            self._known.update(zip(some, self._merged(some).tolist()))
        known = self._known.__getitem__
        return [sum(map(known, words)) for words in split]

    def _merged(self, words: list[str]) -> np.ndarray:
        """Symbols left of each word after all merges; unknown characters count their bytes."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._symbol[points]
        rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
        weights = np.where(symbols == self._unknown, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF), 1)
        left = np.bincount(rows, weights, len(words)).astype(np.int64)
        while len(symbols) > 1:
            key = symbols[:-1] * (self._unknown + 1) + symbols[1:]
            found = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            can = (self._keys[found] == key) & (rows[:-1] == rows[1:])
            ranks = np.append(np.where(can, self._ranks[found], NONE), NONE)
            starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            sizes = np.diff(np.append(starts, len(rows)))
            lowest = np.minimum.reduceat(ranks, starts)
            at = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & (ranks != NONE))
            if not len(at):
                break
            # Of overlapping occurrences (as in "aaa") every other one merges.
            run = np.append(True, np.diff(at) != 1)
            at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))) % 2 == 0]
            first = np.append(True, rows[at[1:]] != rows[at[:-1]])
            at = at[first | ~self._alone[self._joined[found[at]]]]
            symbols[at] = self._joined[found[at]]
            left -= np.bincount(rows[at], minlength=len(words))
            # Drop the merged right halves, and whole words that are finished.
            keep = np.repeat(lowest != NONE, sizes)
            keep[at + 1] = False
            symbols, rows = symbols[keep], rows[keep]
        return left


_counters: dict[str, PieceCounter] = {}


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Size of every whole text in bytes and tokens, and whether it exceeds ``limit`` tokens.

    Returns ``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``.
    Tokens are those that the piece model gives a text on its own, without begin
    or end tokens; marks like ``</s>`` inside a text are ordinary characters. A
    null text counts as empty, with no bytes and no tokens. Repeated rows stay
    repeated, an empty table gives an empty table, and other columns are ignored.
    ``model_file`` must be readable on every executor.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _counters:
            _counters[model_file] = PieceCounter(model_file)
        for batch in in_slices(rows):
            n = _counters[model_file].counts(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = id_and_text(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(batches, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
