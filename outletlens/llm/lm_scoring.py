"""Score texts with a backoff language model learned from the same corpus.

The model is a weighted automaton over words. Its states are the word contexts seen in training plus
a root state without context. An arc for a word leaves a state for every word pair seen in training; a
failure arc leads to the root, which has an arc for every word. Arc weights interpolate both orders::

    p(w | h) = a * c(h w) / c(h) + (1 - a) * p(w),    p(w) = (c(w) + 0.5) / (N + 0.5 (V + 1))

so a missing pair costs the failure weight ``1 - a`` and the root's arc. ``a`` depends on how often
the context was seen. For each range of context counts it is the value that best predicts every training text
from the others (each token is scored with its own occurrence taken out of the counts).

The automaton is too large to hold in one place, so it stays spread over shards of the word and pair
counts. Each block of documents asks the shards for the arcs that its texts use, then reads every text once
from left to right, carrying the state (the last word) and adding up weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm import tables, words
from outletlens.llm.exchange import pack, pack_sorted, shard_bounds, shard_count, unpack, unpack_sorted
from outletlens.session import cut_lineage

WEIGHTS = np.array([0.0, 0.02, 0.1, 0.25, 0.5, 0.75, 0.95])  # choices for a
CONTEXT_COUNTS = np.array([2, 3, 5, 17, 257, 65_537])  # lower ends of the ranges of c(h), after 1
RANGES = len(CONTEXT_COUNTS) + 1
BLOCK_BYTES = 10 << 20

END = np.array([0xA5A5A5A5A5A5A5A4], np.uint64)  # the end of a text, a word of its own
START = np.array([0x5C5C5C5C5C5C5C5C], np.uint64)
_ODD = np.uint64(0xD1342543DE82EF95)
_PAIR = np.uint64(1)  # lowest bit of a key: set for word pairs, clear for words


def _arcs(tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word keys, pair keys and the mask of first tokens, for texts whose last token is the end."""
    first = np.zeros(len(tokens), bool)
    first[np.cumsum(sizes) - sizes] = True
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first] = START
    return tokens, words.mix(before * _ODD + tokens) | _PAIR, first


def _with_ends(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Clear the key bit of the words and put the end after each text."""
    return np.insert(hashes & ~_PAIR, np.cumsum(counts), END), counts + 1


def token_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """Blocks of documents as arrays of word hashes: what is read once and scored later."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            _, offsets = words.text_bytes(batch.column(1))
            for a, b in words.row_chunks(offsets, BLOCK_BYTES):
                tokens, sizes = _with_ends(*words.word_hashes(batch.column(1).slice(a, b - a)))
                vocabulary, codes = np.unique(tokens, return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([(task << 32) + number], pa.int64()),
                    pa.array([batch.column(0).slice(a, b - a).to_pylist()], pa.list_(pa.int64())),
                    pa.array([batch.column(2).slice(a, b - a).to_pylist()], pa.list_(pa.bool_())),
                    pa.array([pack(sizes)], pa.binary()), pa.array([pack_sorted(vocabulary)], pa.binary()),
                    pa.array([pack(codes.astype(np.uint32))], pa.binary())],
                    ["block", "doc_ids", "learn", "sizes", "vocabulary", "codes"])
                number += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"),
                       F.coalesce(learn, F.lit(False)).alias("learn")) \
        .mapInArrow(build, "block long, doc_ids array<long>, learn array<boolean>, sizes binary, "
                           "vocabulary binary, codes binary")


def _tokens(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = unpack(row.sizes, np.int64)
    tokens = unpack_sorted(row.vocabulary)[unpack(row.codes, np.uint32)]
    return tokens, sizes, np.asarray(row.learn, bool)


def _requests(blocks: DataFrame, shards: int) -> DataFrame:
    """One row per block and shard: the arcs that the block needs and how often its training texts use them."""

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                tokens, sizes, learn = _tokens(row)
                single, pairs, _ = _arcs(tokens, sizes)
                learned, slices = np.repeat(learn, sizes), []
                for keys in (single, pairs):
                    distinct, at = np.unique(keys, return_inverse=True)
                    counts = np.bincount(at[learned], minlength=len(distinct)).astype(np.uint32)
                    cuts = shard_bounds(distinct, shards)
                    for s in np.flatnonzero(np.diff(cuts)):
                        part = slice(cuts[s], cuts[s + 1])
                        slices.append((s, row.block, pack_sorted(distinct[part]), pack(counts[part])))
                yield pd.DataFrame(slices, columns=["shard", "block", "keys", "counts"])

    return blocks.select("block", "learn", "sizes", "vocabulary", "codes") \
        .mapInPandas(ask, "shard long, block long, keys binary, counts binary")


def _answer(frame: pd.DataFrame) -> pd.DataFrame:
    """Add up a shard's counts over all blocks and send each block the totals of its own keys."""
    keys = [unpack_sorted(k) for k in frame["keys"]]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, at, np.concatenate([unpack(c, np.uint32) for c in frame["counts"]]))
    ends = np.cumsum([len(k) for k in keys])
    answers = [pack(totals[at[e - len(k):e]]) for k, e in zip(keys, ends, strict=True)]
    known = totals[(distinct & _PAIR) == 0]
    return pd.DataFrame({"shard": frame["shard"], "block": frame["block"],
                         "pairs": [bool(k[0] & _PAIR) for k in keys], "totals": answers,
                         "types": [int((known > 0).sum())] + [0] * (len(keys) - 1),
                         "tokens": [int(known.sum())] + [0] * (len(keys) - 1)})


def _log_weights(word, pair, context, n, v) -> np.ndarray:
    """log10 p(w | h) for every choice of a: one row per token."""
    low = (word + 0.5) / (n + 0.5 * (v + 1))
    seen = context > 0
    high = np.where(seen, pair / np.where(seen, context, 1), low)
    return np.log10(high[:, None] * WEIGHTS + low[:, None] * (1 - WEIGHTS))


def _score_block(row, answers: pd.DataFrame, n: int, v: int) -> pd.DataFrame:
    tokens, sizes, learn = _tokens(row)
    single, pairs, first = _arcs(tokens, sizes)
    counts = {}
    for name, keys in ((False, single), (True, pairs)):
        parts = answers[answers["pairs"] == name].sort_values("shard")["totals"]
        totals = np.concatenate([unpack(t, np.int64) for t in parts])
        counts[name] = totals[np.unique(keys, return_inverse=True)[1]]
    word, pair = counts[False], counts[True]
    ends = np.cumsum(sizes)
    context = np.empty_like(word)
    context[1:] = word[:-1]
    context[first] = word[ends - 1]  # as many texts start as end
    starts, learned = ends - sizes, np.repeat(learn, sizes)
    group = np.searchsorted(CONTEXT_COUNTS, context, side="right")
    base = np.log10((word + 0.5) / (n + 0.5 * (v + 1)))
    rest = np.zeros((RANGES, len(WEIGHTS)))
    path = np.zeros((len(sizes), RANGES * len(WEIGHTS)))
    document = np.repeat(np.arange(len(sizes)), sizes)
    for a in range(0, len(tokens), 1 << 18):
        part = slice(a, a + (1 << 18))
        weights = _log_weights(word[part], pair[part], context[part], n, v)
        low = document[a] * RANGES
        cell = document[part] * RANGES + group[part] - low
        size = (document[part][-1] + 1) * RANGES - low
        flat = path.reshape(-1, len(WEIGHTS))
        own = learned[part]
        left_out = _log_weights(word[part][own] - 1, pair[part][own] - 1, context[part][own] - 1, n - 1, v)
        for k in range(len(WEIGHTS)):
            flat[low:low + size, k] += np.bincount(cell, weights[:, k], minlength=size)
            rest[:, k] += np.bincount(group[part][own], left_out[:, k], minlength=RANGES)
    only = np.zeros(len(sizes), bool)
    only[0] = True
    return pd.DataFrame({
        "doc_id": pd.array(row.doc_ids, "Int64"), "learned": learn, "n_tokens": sizes,
        "n_known": np.add.reduceat((word > 0).astype(np.int64), starts), "train_tokens": n,
        "base_score": np.add.reduceat(base, starts), "path": list(path),
        "left_out": [rest.ravel() if x else None for x in only]})


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text: doc_id, learned, n_tokens, n_known, train_tokens, base_score and score.

    ``learn`` marks the rows that the model learns from. ``base_score`` is the log10 probability under
    word counts alone, ``score`` that of the backoff model. Each text counts as its words and one end, so a null or
    empty text has one token. Rows that repeat a doc_id are scored each on its own; without any
    training row every word is unknown. Other columns of ``docs`` are ignored.
    """
    shards = shard_count(docs)
    blocks = cut_lineage(token_blocks(docs, learn))
    answers = cut_lineage(_requests(blocks, shards).groupBy("shard").applyInPandas(
        _answer, "shard long, block long, pairs boolean, totals binary, types long, tokens long"))
    v, n = answers.agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    def traverse(block: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        return _score_block(next(block.itertuples()), answer, n, v)

    scored = cut_lineage(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        traverse, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, "
                  "base_score double, path array<double>, left_out array<double>"))
    cells = RANGES * len(WEIGHTS)
    sums = scored.where("left_out is not null").agg(
        *[F.coalesce(F.sum(F.col("left_out")[i]), F.lit(0.0)) for i in range(cells)]).first()
    best = np.array(sums, float).reshape(RANGES, -1).argmax(axis=1)
    score = sum((F.col("path")[int(r * len(WEIGHTS) + k)] for r, k in enumerate(best)), F.lit(0.0))
    return scored.select("doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score",
                         score.alias("score"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of them; the held-out fifth is marked."""
    docs = tables.read_documents(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    return score_texts(docs, fold != 1).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
