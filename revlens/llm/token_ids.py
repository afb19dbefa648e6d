"""Token ids of whole texts, with a memory of words already encoded."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from revlens.llm.tables import id_and_text, in_slices

#: Encoded words remembered by each Python worker.
REMEMBERED = 400_000
ID_BYTES = 4

# A Latin word with at most one mark after it: its letters can be looked up in
# lower case, apart from the mark.
_latin = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)").fullmatch
_plain = re.compile("[a-z]+").fullmatch


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer file gives them.

    Tokenizers that drop white space and case encode a text word by word, so
    each distinct word is encoded once; others get every text whole.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        alone = self._whole("Ab.") + self._whole("cd")
        self._by_word = alone == self._whole(" ab. \n Cd ") == self._whole("ab") + self._whole(".") + self._whole("cd")
        self._words = _Words(self)

    def encode(self, text: str) -> bytes:
        if not self._by_word:
            return self._whole(text)
        if len(self._words) > REMEMBERED:
            self._words = _Words(self)
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))

    def _whole(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str) -> bytes:
        """Ids of a word of a to z, which normalising and splitting leave as it is."""
        return _packed([t.id for t in self._model.tokenize(word)])


class _Words(dict):
    """Ids by word; a missing word is encoded when first asked for."""

    def __init__(self, encoder: TextEncoder):
        self._encoder = encoder

    def __missing__(self, word: str) -> bytes:
        if _plain(word):
            ids = self._encoder._letters(word)
        elif (latin := _latin(word)) and (latin[2] or not word.islower()):
            ids = self[latin[1].lower()] + (self[latin[2]] if latin[2] else b"")
        else:
            ids = self._encoder._whole(word)
        self[word] = ids
        return ids


_encoders: dict[str, TextEncoder] = {}


def encoder(tokenizer_file: str) -> TextEncoder:
    """This process's encoder for a file, loaded once."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def piece_batches(
    rows: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    """The pieces that :func:`token_pieces` describes, of batches of ``doc_id, text``."""
    end, size = end_id.to_bytes(ID_BYTES, "little"), capacity * ID_BYTES
    for batch in in_slices(rows):
        texts = batch.column("text")
        row, piece, start, ids = [], [], [], []
        for i in range(len(texts)):
            whole = encoder(tokenizer_file).encode(texts[i].as_py()) + end
            for n, at in enumerate(range(0, len(whole), size)):
                row.append(i)
                piece.append(n)
                start.append(at // ID_BYTES)
                ids.append(whole[at : at + size])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(row, pa.int64())),
                pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()),
                pa.array([len(x) // ID_BYTES for x in ids], pa.int64()),
                pa.array(ids, pa.binary()),
            ],
            ["doc_id", "piece", "start", "length", "ids"],
        )


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Every whole text as token ids, ended by ``end_id`` and cut where it exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``: pieces are numbered from 0,
    ``start`` counts the document's ids before the piece, and ``ids`` holds
    ``length`` little-endian unsigned 32-bit ids. All pieces but the last hold
    ``capacity`` ids, so joining them restores the document. A null or empty text
    is its end id alone. Repeated rows stay repeated, an empty table gives an
    empty table, and other columns are ignored. ``tokenizer_file`` must be
    readable on every executor.
    """
    rows = id_and_text(docs)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        lambda batches: piece_batches(batches, tokenizer_file, end_id, capacity),
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )
