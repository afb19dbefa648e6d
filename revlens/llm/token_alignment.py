"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Two tokenizers cut a text at different places. Where both end a token at the same
byte they agree, and between two such cuts lies a group: the tokens of each that
stand for one another. Groups of all documents together tell how often two token ids
mean the same, which carries embeddings or probabilities from one vocabulary to the other.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm.tables import id_and_text, in_slices, stored

#: Links spelled out together, so that a group of any size needs bounded memory.
TOGETHER = 1 << 21

#: Words remembered by each Python worker, and the length up to which they are.
REMEMBERED = 400_000
LONGEST = 100
#: New words that are encoded as one text.
JOINED = 100

LINK = "struct<a: int, b: int, times: long>"

ID_BYTES = 4


def _byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class ByteLevelTokens:
    """Token ids of texts after a space, under a byte-level tokenizer file; special strings are plain text."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        alphabet = _byte_alphabet()
        vocab = sorted(self._tokenizer.get_vocab(with_added_tokens=False).items(), key=lambda entry: entry[1])
        self.bytes_of = [b""] * (vocab[-1][1] + 1)
        for token, i in vocab:
            self.bytes_of[i] = bytes(map(alphabet.__getitem__, token)) if alphabet.keys() >= set(token) else token.encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]


class PieceTokens:
    """Token ids of texts under a piece model, which puts a space before them itself."""

    def __init__(self, model_file: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = ((i, self._model.id_to_piece(i)) for i in range(self._model.get_piece_size()))
        self.bytes_of = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class BothTokens:
    """The ids of texts under both tokenizers, with a memory of words already encoded.

    Neither tokenizer has a token that goes on past a single space into the next
    word, so the ids of a text are those of its words.
    """

    def __init__(self, *sides: ByteLevelTokens | PieceTokens):
        self._sides = sides
        self.sizes = [np.array(list(map(len, s.bytes_of)), np.int64) for s in sides]
        self._words: tuple[dict[str, bytes], ...] = ({}, {})
        self._irregular: set[str] = set()

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Both sides' packed ids of each text; empty for a text that a side doesn't restore."""
        if len(self._words[0]) + len(self._irregular) > REMEMBERED:
            self._words, self._irregular = ({}, {}), set()
        split = [t.split(" ") if t else [] for t in texts]
        new = set().union(*split).difference(self._words[0], self._irregular)
        # Words beside further white space, and long ones, are encoded with their text.
        alone = [w for w in new if w and len(w) <= LONGEST and not w[0].isspace()]
        for word, ids in zip(alone, self._encoded_words(alone)):
            if ids[0]:
                self._words[0][word], self._words[1][word] = ids
        self._irregular.update(new.difference(self._words[0]))
        known = [self._irregular.isdisjoint(words) for words in split]
        whole = iter(self._encoded([t for t, k in zip(texts, known) if not k]))
        return [
            tuple(b"".join(map(side.__getitem__, words)) for side in self._words) if k else next(whole)
            for words, k in zip(split, known)
        ]

    def _encoded_words(self, words: list[str]) -> list[tuple[bytes, bytes]]:
        """``_encoded`` of many words: they are encoded as texts of several words and cut apart where words begin."""
        groups = [words[at : at + JOINED] for at in range(0, len(words), JOINED)]
        done = []
        for group, both in zip(groups, self._encoded([" ".join(g) for g in groups])):
            if not both[0]:  # one of them isn't restored
                done += self._encoded(group)
                continue
            starts = np.cumsum([0, *(len(w.encode()) + 1 for w in group)])
            parts = []
            for ids, size in zip(both, self.sizes):
                ends = np.append(0, np.cumsum(size[np.frombuffer(ids, "<u4")]))
                cuts = (np.searchsorted(ends, starts) * ID_BYTES).tolist()
                parts.append([ids[x:y] for x, y in zip(cuts, cuts[1:])])
            done += zip(*parts)
        return done

    def _encoded(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        if not texts:
            return []
        done = []
        for text, *ids in zip(texts, *(side.encode(texts) for side in self._sides)):
            restored = all(b"".join(map(s.bytes_of.__getitem__, i)) == b" " + text.encode() for s, i in zip(self._sides, ids))
            done.append(tuple(struct.pack(f"<{len(i)}I", *i) if restored else b"" for i in ids))
        return done


def shared_cuts(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Positions in ``a``, in order, of the ends that ``b`` has too, within given ranges of ``a``.

    ``a`` and ``b`` are increasing and share their first and last values. In every range
    the common end nearest to the middle is looked for by bisection: to its right, going
    from an end of one to the next of the other until they meet, and then to its left.
    It divides the range in two, which are searched alike; a range without any is left
    whole. All ranges of one depth are searched together.
    """
    cuts = [np.zeros(0, np.int64)]
    low, high = first, last
    while len(low):
        some = low < high
        low, high = low[some], high[some]
        middle = (low + high) // 2
        right = _meet(a, b, middle, high, "left")
        missed = np.flatnonzero(right < 0)
        left = np.full(len(low), -1)
        left[missed] = _meet(a, b, middle[missed] - 1, low[missed], "right")
        found = np.maximum(left, right)
        cuts.append(found[found >= 0])
        # What lies between the middle and the cut is known to hold no other.
        low, high = (
            np.concatenate((low[found >= 0], right[right >= 0] + 1)),
            np.concatenate((np.minimum(middle, found)[found >= 0], high[right >= 0])),
        )
    return np.sort(np.concatenate(cuts))


def _meet(a: np.ndarray, b: np.ndarray, at: np.ndarray, limit: np.ndarray, side: str) -> np.ndarray:
    """From each position ``at`` of ``a`` towards ``limit``, the first whose value is in ``b``, or -1."""
    back = side == "right"
    found, at, open_ = np.full(len(at), -1), at.copy(), np.arange(len(at))
    while True:
        inside = at[open_] >= limit[open_] if back else at[open_] < limit[open_]
        open_ = open_[inside]
        if not len(open_):
            return found
        ends = a[at[open_]]
        other = b[np.searchsorted(b, ends, side) - back]
        met = ends == other
        found[open_[met]] = at[open_[met]]
        open_, other = open_[~met], other[~met]
        at[open_] = np.searchsorted(a, other, side) - back


class Aligner:
    """Aligns texts under two tokenizers, many at a time."""

    def __init__(self, byte_file: str, piece_file: str):
        self._sides = ByteLevelTokens(byte_file), PieceTokens(piece_file)
        self._tokens = BothTokens(*self._sides)
        self._sizes = self._tokens.sizes
        # Every id as text with what may follow it: a comma inside a group, else the mark after its side.
        self._shown = [f"{i}{mark}" for s, end in zip(self._sides, "|;") for i in range(len(s.bytes_of)) for mark in (",", end)]

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """``n_a, n_b, n_groups, n_links, groups, links`` of each text, as :func:`align_tokens` describes them."""
        tokens = list(zip(*self._tokens.encode(texts))) or [(), ()]
        n = np.array([[len(t) // ID_BYTES for t in side] for side in tokens], np.int64)
        ids = [np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in tokens]
        ends = [np.append(0, np.cumsum(size[x])) for size, x in zip(self._sizes, ids)]
        stops = np.cumsum(n, axis=1)
        filled = n[0] > 0
        inner = shared_cuts(*ends, (stops - n)[0][filled] + 1, stops[0][filled])
        last = [np.sort(np.concatenate((inner, stops[0][filled])))]  # the last token of each group, counted from 1
        last.append(np.searchsorted(ends[1], ends[0][last[0]]))
        sizes = [np.diff(x, prepend=0) for x in last]
        row = np.searchsorted(stops[0], last[0])
        links = self._links(ids, last, sizes, row)
        return [
            pa.array(n[0]), pa.array(n[1]),
            pa.array(np.bincount(row, minlength=len(texts))),
            pa.array(np.bincount(row, sizes[0] * sizes[1], len(texts)).astype(np.int64)),
            pa.array(self._texts(ids, last, sizes, n.sum(axis=0))),
            _per_row(links, len(texts)),
        ]

    def _links(self, ids, last, sizes, row) -> tuple[np.ndarray, ...]:
        """Distinct linked ids of each row with their number of links: ``row, a, b, times``, in that order."""
        group = np.repeat(np.arange(len(row)), sizes[0])
        partners = sizes[1][group]
        done = np.append(0, np.cumsum(partners))
        width = [len(s.bytes_of) for s in self._sides]
        keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        start = 0
        while start < len(group):
            stop = max(start + 1, int(np.searchsorted(done, done[start] + TOGETHER, "right")) - 1)
            g, k = group[start:stop], partners[start:stop]
            token = np.repeat(np.arange(start, stop), k)
            within = np.arange(len(token)) - np.repeat(done[start:stop] - done[start], k)
            b = ids[1][np.repeat((last[1] - sizes[1])[g], k) + within]
            key, n = np.unique((row[group[token]] * width[0] + ids[0][token]) * width[1] + b, return_counts=True)
            keys.append(key)
            times.append(n)
            start = stop
        key, where = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(where, np.concatenate(times), len(key)).astype(np.int64)
        return key // width[1] // width[0], key // width[1] % width[0], key % width[1], n

    def _texts(self, ids, last, sizes, n) -> list[str]:
        """The groups of each row written out."""
        shown = np.zeros(sum(map(len, ids)), np.int64)
        before = [last[1] - sizes[1], last[0]]  # tokens of the other side that stand before a group's tokens
        offset = 0
        for side in (0, 1):
            ends = np.zeros(len(ids[side]), np.int64)
            ends[last[side] - 1] = 1
            shown[np.arange(len(ends)) + np.repeat(before[side], sizes[side])] = offset + 2 * ids[side] + ends
            offset += 2 * len(self._sides[side].bytes_of)
        words = list(map(self._shown.__getitem__, shown.tolist()))
        stops = np.cumsum(n).tolist()
        return ["".join(words[stop - k : stop])[:-1] for stop, k in zip(stops, n.tolist())]


def _per_row(links: tuple[np.ndarray, ...], rows: int) -> pa.Array:
    row, a, b, times = links
    parts = pa.StructArray.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(times)], ["a", "b", "times"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), parts)


@cache
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    """This process's aligner for two files, loaded once."""
    return Aligner(byte_file, piece_file)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align every whole text's tokens under a byte-level tokenizer (A) and a piece model (B).

    Returns for each row of ``docs``: ``doc_id``; ``n_a``, ``n_b``, the tokens;
    ``n_groups``; ``n_links``, all pairs of an A and a B token in one group;
    ``groups``, the ids as text, like ``a1,a2|b1;a3|b2,b3``; and ``links``, the
    distinct linked ids ``a, b`` with the ``times`` they are linked. A null or
    empty text has no tokens, nor has one that either tokenizer doesn't restore
    byte for byte, as when it holds the mark that piece models write for a space.
    Repeated rows stay repeated, an empty table gives an empty table, and other
    columns are ignored. Both files must be readable on every executor.
    """
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(rows, 200):
            columns = _aligner(byte_file, piece_file).align(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    rows = id_and_text(docs)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(batches, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<{LINK}>")


def pair_counts(links: DataFrame) -> DataFrame:
    """``a, b, count, best``: how many rows link two ids, and whether no other partner of ``a`` is linked by more.

    ``links`` has one row for each ``a, b`` and document. An id has at most as
    many partners as the other vocabulary has tokens, which bounds the window.
    """
    counts = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("count"))
    highest = F.max("count").over(Window.partitionBy("a"))
    return counts.withColumn("best", F.col("count") == highest)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Judge each document's links by how many documents of the corpus have them too.

    ``aligned`` is a table of :func:`align_tokens`, perhaps with other columns
    dropped or added; its ``links`` are replaced by ``n_best``, how many links
    lead from an A id to the B id that most documents link it with (ties
    included), and ``count_sum``, the number of documents that link the same
    two ids, summed over all links. The alignment is written once to shared
    storage. Counts are combined before they are shuffled, so that ids found
    in every document cost no more than others.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "token-links")
    links = rows.select("_row", F.explode("links").alias("link")).select("_row", "link.*")
    counts = stored(pair_counts(links.select("a", "b")), "token-pairs")
    # The pairs grow with the corpus, so they are merged with the links at every size and never broadcast.
    judged = links.join(counts.hint("merge"), ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"),
        F.sum(F.col("times") * F.col("count")).alias("_sum"),
    )
    found = rows.drop("links").join(judged, "_row", "left")
    return found.withColumns({"n_best": F.coalesce("_best", F.lit(0)), "count_sum": F.coalesce("_sum", F.lit(0))}).drop("_row", "_best", "_sum")
