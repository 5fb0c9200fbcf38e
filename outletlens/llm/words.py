"""Vectorised word hashing shared by the text operators.

Words are the maximal runs of bytes other than space and ``\\t \\n \\v \\f \\r``,
with A-Z lower-cased. A word's 64-bit hash is a sum of random byte values times
powers of an odd number, so NumPy hashes all words of a batch at once. At 10^9
distinct words the expected number of colliding pairs is about 0.03.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 2 << 20  # text hashed at a time; NumPy needs about 30 bytes for each byte of text

_rng = np.random.Generator(np.random.PCG64(20240601))
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_BYTE_VALUES[list(SPACES)] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one (the finaliser of splitmix64)."""
    z = values ^ (values >> np.uint64(30))
    z = z * np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (nulls count as empty) and the n + 1 offsets of its rows."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def row_chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of about ``size`` bytes; a longer row stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def _hash_chunk(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    space = IS_SPACE[raw]
    begins = np.empty(len(raw), bool)
    begins[0] = True
    begins[1:] = space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(raw)]] = True
    begins &= ~space
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    spans = np.diff(np.append(starts, len(raw)))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, spans)
    powers = np.multiply.accumulate(np.full(int(spans.max()), _BASE))
    values = _BYTE_VALUES[raw[starts[0]:]]
    values *= powers[place]
    return mix(np.add.reduceat(values, starts - starts[0])), counts


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column in order, and the number of words of each row."""
    raw, offsets = text_bytes(column)
    parts = [_hash_chunk(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
             for a, b in row_chunks(offsets)]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate([h for h, _ in parts]), np.concatenate([c for _, c in parts])
