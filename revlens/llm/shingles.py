"""Hashes of the word shingles of a text."""

from __future__ import annotations

import numpy as np

#: Words in a shingle.
SHINGLE = 5
#: Bytes hashed together, so that a very long text needs bounded memory.
CHUNK = 1 << 17

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xBF58476D1CE4E5B9)
_INVERSE = np.uint64(pow(int(GOLDEN), -1, 1 << 64))

_powers = _inverses = np.ones(1, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * _ODD
    return x ^ (x >> np.uint64(31))


def _grow(size: int) -> None:
    """Have at least ``size`` powers of the golden number and of its inverse modulo 2^64."""
    global _powers, _inverses
    if size > len(_powers):
        more = 1 << size.bit_length()
        _powers, _inverses = (np.append(np.uint64(1), np.cumprod(np.full(more, x))) for x in (GOLDEN, _INVERSE))


def powers(size: int) -> np.ndarray:
    _grow(size)
    return _powers[:size]


def inverse_powers(size: int) -> np.ndarray:
    _grow(size)
    return _inverses[:size]


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of some bytes starts, and its hash: a polynomial of its bytes modulo 2^64.

    All words come from one running sum over the bytes; a word's share of it is
    divided by the power at which the word starts.
    """
    _grow(len(data) + 1)
    inside = np.concatenate(([False], data > 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * _powers[: len(data)]))
    return starts, mixed((sums[stops] - sums[starts]) * _inverses[starts])


def _all_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words of a text of any length."""
    data, at = np.frombuffer(text, np.uint8), 0
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    while at < len(data):
        end = at + CHUNK
        while end < len(data) and data[end] > 32:  # never cut a word
            end += 1
        starts, hashes = _word_hashes(data[at:end])
        parts.append((starts + at, hashes))
        at = end
    return tuple(np.concatenate(x) for x in zip(*parts)) if len(parts) > 2 else parts[-1]


def _rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` words in a row."""
    rolled = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        rolled = rolled * GOLDEN + hashes[k : len(rolled) + k]
    return mixed(rolled + np.uint64(size))


def shingle_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each five-word shingle of a text, in order.

    Words are split at ASCII white space and control characters and compared in
    lower case. A text of fewer than five words is one shingle, and so is a text
    without any.
    """
    _, hashes = _all_words(text.lower().encode("utf-8", "surrogatepass"))
    if not len(hashes):
        hashes = np.zeros(1, np.uint64)
    return _rolled(hashes, min(SHINGLE, len(hashes)))


def joined_shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of several texts in one array, and where each text's begin and the last end.

    They equal those of ``shingle_hashes``, but a text of fewer than five words
    has none. Many short texts are hashed much faster together than one by one.
    """
    lowered = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    starts, hashes = _all_words(b"\n".join(lowered))
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in lowered]))
    words = np.diff(ends, prepend=0)
    # A shingle that begins in a text's last four words would reach into the next text.
    inside = np.arange(len(hashes)) <= np.repeat(ends - SHINGLE, words)
    whole = _rolled(hashes, SHINGLE)
    return whole[inside[: len(whole)]], np.append(0, np.cumsum(np.maximum(words - SHINGLE + 1, 0)))
