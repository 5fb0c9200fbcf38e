"""Drop lines that repeat across documents, keeping one copy of each.

Documents are packed in blocks. Each block sends the hashes of its distinct lines to shards by hash
range, with the number of documents and the largest document that hold each line. A shard builds a minimal perfect
hash over its distinct line hashes: every line gets a slot of its own in compact arrays of fingerprints,
document counts and keepers. The blocks' lines then probe those arrays; no line is joined to another.
Only the lines to drop travel back to the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm import tables, words
from outletlens.llm.exchange import pack, pack_sorted, shard_bounds, shard_count, unpack, unpack_sorted
from outletlens.session import cut_lineage

BLANKS = "\t\n\x0b\x0c\r "
BLOCK_BYTES = 32 << 20
NO_ID = -(1 << 63)  # stands for a missing doc_id, below all others
_LOWER = str.maketrans({c: chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
_CAPITAL = re.compile("[A-Z]")


class PerfectHash:
    """A minimal perfect hash: n distinct 64-bit keys to the slots 0 .. n - 1.

    Keys that fall alone on a bit of the first level keep it; the others go on to the next. A
    key's slot is the number of bits set before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        while len(keys):
            size = 2 * len(keys) + 1
            at = self._place(keys, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append(alone)
            keys = keys[~alone[at]]
        self.before = np.cumsum([0, *[int(x.sum()) for x in self.levels]])
        self.ranks = [np.cumsum(x, dtype=np.uint32) - 1 for x in self.levels]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (words.mix(keys + np.uint64(level * 0x9E3779B9 + 1)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; any slot for a key that is not in the set."""
        out = np.zeros(len(keys), np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            at = self._place(keys[left], level, len(bits))
            hit = bits[at]
            out[left[hit]] = self.before[level] + self.ranks[level][at[hit]]
            left = left[~hit]
        return out


def line_key(line: str, min_chars: int) -> int | None:
    """The hash of a line without blanks at its ends and in lower case; None for a short line."""
    line = line.strip(BLANKS)
    if len(line) < min_chars:
        return None
    return xxhash.xxh3_64_intdigest((line.translate(_LOWER) if _CAPITAL.search(line) else line).encode())


def _pack_text(texts: list[str]) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    return zstandard.ZstdCompressor(level=1).compress(sink.getvalue())


def _unpack_text(data: bytes) -> list[str]:
    return pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(data)).read_all().column(0).to_pylist()


def line_blocks(docs: DataFrame, min_chars: int) -> DataFrame:
    """Blocks of documents: their ids, their texts, and the keys of their lines."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            _, offsets = words.text_bytes(batch.column(1))
            for a, b in words.row_chunks(offsets, BLOCK_BYTES):
                texts = [x or "" for x in batch.column(1).slice(a, b - a).to_pylist()]
                ids = [NO_ID if x is None else x for x in batch.column(0).slice(a, b - a).to_pylist()]
                found = [{line_key(x, min_chars) for x in text.split("\n")} - {None} for text in texts]
                keys = np.fromiter((k for f in found for k in f), np.uint64)
                owners = np.repeat(np.array(ids, np.int64), [len(f) for f in found])
                order = np.lexsort((owners, keys))
                keys, owners = keys[order], owners[order]
                # Rows that repeat a doc_id are one document.
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
                keys, owners = keys[new], owners[new]
                distinct, first, counts = np.unique(keys, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([(task << 32) + number], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                    pa.array([_pack_text(texts)], pa.binary()), pa.array([pack_sorted(distinct)], pa.binary()),
                    pa.array([pack(counts.astype(np.uint32))], pa.binary()),
                    pa.array([pack(owners[first + counts - 1])], pa.binary())],
                    ["block", "doc_ids", "texts", "keys", "documents", "largest"])
                number += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        build, "block long, doc_ids array<long>, texts binary, keys binary, documents binary, largest binary")


def _requests(blocks: DataFrame, shards: int) -> DataFrame:
    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                keys = unpack_sorted(row.keys)
                documents, largest = unpack(row.documents, np.uint32), unpack(row.largest, np.int64)
                cuts, slices = shard_bounds(keys, shards), []
                for s in np.flatnonzero(np.diff(cuts)):
                    part = slice(cuts[s], cuts[s + 1])
                    slices.append((s, row.block, pack_sorted(keys[part]), pack(documents[part]), pack(largest[part])))
                yield pd.DataFrame(slices, columns=["shard", "block", "keys", "documents", "largest"])

    return blocks.select("block", "keys", "documents", "largest") \
        .mapInPandas(ask, "shard long, block long, keys binary, documents binary, largest binary")


def _probe(min_documents: int):
    def probe(frame: pd.DataFrame) -> pd.DataFrame:
        asked = [unpack_sorted(k) for k in frame["keys"]]
        distinct = np.unique(np.concatenate(asked))
        index = PerfectHash(distinct)
        fingerprints = np.zeros(len(distinct), np.uint16)
        documents = np.zeros(len(distinct), np.int64)
        keepers = np.full(len(distinct), NO_ID, np.int64)
        fingerprints[index.slots(distinct)] = distinct & np.uint64(0xFFFF)
        slots = [index.slots(k) for k in asked]
        for at, n, largest in zip(slots, frame["documents"], frame["largest"], strict=True):
            documents[at] += unpack(n, np.uint32)  # a block asks for each key once
            keepers[at] = np.maximum(keepers[at], unpack(largest, np.int64))
        out = []
        for block, keys, at in zip(frame["block"], asked, slots, strict=True):
            hit = (fingerprints[at] == keys & np.uint64(0xFFFF)) & (documents[at] >= min_documents)
            if hit.any():
                out.append((block, pack_sorted(keys[hit]), pack(keepers[at[hit]])))
        return pd.DataFrame(out, columns=["block", "repeated", "keepers"])
    return probe


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Remove lines found in several documents: doc_id, n_lines, n_dropped and the text that stays.

    Lines are compared without blanks at their ends and with A-Z in lower case. A line of at least ``min_chars``
    characters that ``min_documents`` documents hold stays only in the largest doc_id among them, with all its
    repeats there. A null or empty text is one empty line. Rows that repeat a doc_id count as one document and each
    return a row; a missing doc_id counts as one document below all others. Other columns of ``docs`` are ignored.
    """
    shards = shard_count(docs)
    blocks = cut_lineage(line_blocks(docs, min_chars))
    repeated = _requests(blocks, shards).groupBy("shard").applyInPandas(
        _probe(min_documents), "block long, repeated binary, keepers binary")

    def clean(block: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        row = next(block.itertuples())
        keeper = {}
        for keys, owners in zip(hits["repeated"], hits["keepers"], strict=True):
            keeper.update(zip(unpack_sorted(keys).tolist(), unpack(owners, np.int64).tolist(), strict=True))
        out = []
        for doc_id, text in zip(row.doc_ids, _unpack_text(row.texts), strict=True):
            lines = text.split("\n")
            kept = [x for x in lines if keeper.get(line_key(x, min_chars), doc_id) == doc_id]
            out.append((None if doc_id == NO_ID else doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
        frame = pd.DataFrame(out, columns=["doc_id", "n_lines", "n_dropped", "text"])
        return frame.astype({"doc_id": "Int64"})

    return blocks.select("block", "doc_ids", "texts").groupBy("block").cogroup(repeated.groupBy("block")) \
        .applyInPandas(clean, "doc_id long, n_lines long, n_dropped long, text string")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the hash of what stays of every document."""
    return drop_repeated_lines(tables.read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
