"""Word hashing of text batches with NumPy, for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
POWERS = np.cumprod(np.full(256, 0xD6E8FEB86659FD93, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the n + 1 offsets between them; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), ends


def chunks(ends: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes each."""
    start, n = 0, len(ends) - 1
    while start < n:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
        yield start, min(stop, n)
        start = min(stop, n)


def words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (a run without ASCII white space) and the index of its text."""
    first, last = int(ends[0]), int(ends[-1])
    text = data[first:last]
    if not len(text):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = ~SPACE[text]
    cut = np.zeros(len(text) + 1, bool)
    cut[ends - first] = True
    starts = np.flatnonzero(inside & (cut[:-1] | ~np.r_[False, inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    span = np.diff(np.r_[starts, len(text)])
    at = np.arange(starts[0], len(text)) - np.repeat(starts, span)
    value = (text[starts[0]:].astype(np.uint64) + np.uint64(1)) * POWERS[at & 255] * inside[starts[0]:]
    if len(at) and at.max() > 255:  # beyond the table, the round counts too
        value *= (at >> 8).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    return mix(np.add.reduceat(value, starts - starts[0])), np.searchsorted(ends - first, starts, "right") - 1


def word_shingles(data: np.ndarray, ends: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` words in a row within a text, and the index of the text.

    A text of fewer words has one shingle of them all; a text without words has none.
    """
    word, doc = words(data, ends)
    value, n = word.copy(), len(word)
    short = np.bincount(doc, minlength=len(ends) - 1) < size if n else np.zeros(0, bool)
    for k in range(1, size):
        more = np.zeros(n, np.uint64)
        if n > k:
            same = doc[k:] == doc[:-k]
            more[:-k] = word[k:] * same
        value = value * np.uint64(0x9FB21C651E98DF25) + more
    whole = np.zeros(n, bool)
    if n >= size:
        whole[: n - size + 1] = doc[size - 1:] == doc[: n - size + 1]
    if n:
        whole |= short[doc] & np.r_[True, doc[1:] != doc[:-1]]
    return mix(value[whole]), doc[whole]


def counted(value: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, value) pairs in that order, with their counts."""
    order = np.lexsort((value, doc))
    value, doc = value[order], doc[order]
    new = np.r_[True, (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])] if len(value) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    return value[at], doc[at], np.diff(np.r_[at, len(value)])
