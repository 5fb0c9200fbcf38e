"""Compact exchange between blocks of documents and shards of a corpus-wide key table.

Operators that need a corpus-wide figure for every word pair or line (how often,
in how many documents) would shuffle one row per occurrence in a plain join.
Here each block of documents first reduces its keys to a sorted array of distinct
64-bit hashes, cuts that array by key range into one slice per shard, and sends each
slice as one compressed row. A shard merges the slices of all blocks and answers
each of them with an array in the same order. A key that occurs everywhere thus
costs one entry per block, not one per occurrence. Shards grow in number with the corpus, so
slices get shorter; at worst a slice is one key, as in a join of distinct keys.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_SHARD = 2_000_000  # about 25 MB of slices for one task
BYTES_PER_KEY = 8  # of text, for an upper estimate of the number of keys

_compressor = zstandard.ZstdCompressor(level=1)  # one per Python process, as slices can be short and many
_decompressor = zstandard.ZstdDecompressor()


def pack(values: np.ndarray) -> bytes:
    """Compress an integer array: equal bytes of neighbouring values are stored together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return _compressor.compress(np.ascontiguousarray(planes).tobytes())


def unpack(data: bytes, dtype: type) -> np.ndarray:
    """The array that ``pack`` was given."""
    raw = _decompressor.decompress(data)
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Compress ascending 64-bit keys by their differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    """The keys that ``pack_sorted`` was given."""
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def shard_bounds(keys: np.ndarray, shards: int) -> np.ndarray:
    """The ``shards + 1`` cut points of ascending keys, by equal ranges of the key space."""
    edges = np.array([(s << 64) // shards for s in range(1, shards)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]]).astype(np.int64)


def shard_count(docs: DataFrame, text: str = "text") -> int:
    """How many shards keep each shard's slices within one task's memory, from the size of all texts."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, -(-size // (BYTES_PER_KEY * KEYS_PER_SHARD)))
