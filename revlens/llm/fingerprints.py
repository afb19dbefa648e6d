"""Compact document fingerprints by one-permutation MinHash.

Each word shingle is hashed once and falls into one of many bins; a bin keeps
its smallest hash. Empty bins borrow from bins picked by a hash of their own
number until a filled one is met (optimal densification). Of every bin only a
few low-order bits are stored, and the matches these give by chance are
corrected for when two fingerprints are compared.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from revlens.llm.shingles import GOLDEN, mixed, shingle_hashes

BINS = 512
#: Stored bits a bin: one hexadecimal digit.
BITS = 4

_NUMBERS = np.arange(BINS, dtype=np.uint64)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


@cache
def _lenders(block: int) -> np.ndarray:
    """The bins that each bin turns to when empty, for the next 32 attempts."""
    attempts = np.arange(32 * block, 32 * (block + 1), dtype=np.uint64)[:, None]
    return (mixed((_NUMBERS + np.uint64(1)) * GOLDEN + attempts) % np.uint64(BINS)).astype(np.int16)


def fingerprint_of(text: str) -> str:
    """The fingerprint of one text: a hexadecimal digit for each bin."""
    hashes = shingle_hashes(text)
    bins = np.full(BINS, _EMPTY)
    np.minimum.at(bins, (hashes % np.uint64(BINS)).astype(np.intp), hashes // np.uint64(BINS))
    filled = bins != _EMPTY
    empty, block = np.flatnonzero(~filled), 0
    while len(empty):
        lenders = _lenders(block)[:, empty]
        can = filled[lenders]
        first = can.argmax(axis=0)
        lent = np.flatnonzero(can.any(axis=0))
        bins[empty[lent]] = bins[lenders[first[lent], lent]]
        empty, block = np.delete(empty, lent), block + 1
    # Mixed with the bin's number, so that one chance match is not copied along with a borrowed hash.
    low = mixed(bins * GOLDEN + _NUMBERS) % np.uint64(1 << BITS)
    return _DIGITS[low.astype(np.intp)].tobytes().decode()


@F.pandas_udf(StringType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(fingerprint_of)


def fingerprint(text: Column) -> Column:
    """Fingerprint of every whole text of a column; equal texts have equal ones.

    A null text counts as empty. A very long text costs memory in proportion to
    its words, and every fingerprint has the same length.
    """
    return _fingerprints(F.coalesce(text, F.lit("")))


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    chance = 1 / (1 << BITS)
    equal = [np.count_nonzero(np.frombuffer(x.encode(), np.uint8) == np.frombuffer(y.encode(), np.uint8)) for x, y in zip(a, b)]
    return pd.Series(np.clip((np.array(equal, float) / BINS - chance) / (1 - chance), 0.0, 1.0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two texts have in common (Jaccard), 0 to 1.

    Null fingerprints count as those of the empty text.
    """
    empty = F.lit(fingerprint_of(""))
    return _likeness(F.coalesce(a, empty), F.coalesce(b, empty))
