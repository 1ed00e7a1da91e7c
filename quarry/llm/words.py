"""Words and word shingles of whole Arrow batches as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. Texts are handled as UTF-8
bytes, so a batch needs no Python loop over its characters. Words and shingles
are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5
CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15 | 3
_ROLL = np.array([pow(0xD6E8FEB86659FD93, k, 2**64) for k in range(SHINGLE)], np.uint64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, ``n`` of each at least."""
    global _powers
    if len(_powers[0]) < n:
        both = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = both[0], both[1]
    return _powers


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows with at most ``limit`` bytes of text (one row at least): first row, bytes, row offsets.

    Null texts count as empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, ends, data = column.buffers()
    at = np.frombuffer(ends, np.int64)[column.offset:column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        yield first, raw[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def hash_words(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of texts laid end to end: each word's first byte, the byte after it, and its hash."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    word = np.zeros(n + 2, bool)
    np.logical_not(_SPACE[text], out=word[1:-1])
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | border[:-1]))
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | border[1:])) + 1
    power, inverse = _base_powers(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[text] * power[:n], out=total[1:])
    return starts, ends, mix((total[ends] - total[starts]) * inverse[starts])


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hashes of the runs of ``size`` words, in text order; of all the words if there are fewer; none without words."""
    n = len(words)
    if not n:
        return words
    size = min(size, n)
    out = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        out += words[k:n - size + 1 + k] * _ROLL[k]
    return mix(out)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's number and the ascending distinct hashes of its five-word shingles."""
    for first, text, offsets in text_chunks(column):
        starts, _, words = hash_words(text, offsets)
        cuts = np.searchsorted(starts, offsets)
        for k in range(len(offsets) - 1):
            yield first + k, np.unique(shingles(words[cuts[k]:cuts[k + 1]]))
