"""Rearrange texts so that a model learns to fill in their middle.

A text is cut twice between units (a word with the white space before it), and its middle moves to the end behind
markers. A Fenwick tree over fixed blocks of the text stores how many units and code points each range of blocks holds. Descending
the tree finds the block of a cut in logarithmic time, and only that block is looked at for the exact place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm import tables, words

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 1024
SEED = 42
RATE = 50  # texts in 100 to rearrange
SUFFIX_FIRST = 80  # of 100 rearranged texts

_MARKERS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]


def unit_ends(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte of texts in a row, whether a unit ends with it. White space at the end of a text is a unit."""
    space = words.IS_SPACE[raw]
    ends = np.append(~space[:-1] & space[1:], True)[:len(raw)]
    ends[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return ends


class TextIndex:
    """Fenwick tree of one text (UTF-8): row 0 counts ends of units, row 1 code points."""

    def __init__(self, raw: np.ndarray, ends: np.ndarray):
        self.ends, self.first_bytes = ends, (raw & 0xC0) != 0x80
        starts = np.arange(0, len(raw), BLOCK_BYTES)
        self.blocks = len(starts)
        tree = np.zeros((2, self.blocks + 1), np.int64)
        for row, marks in zip(tree, (ends, self.first_bytes), strict=True):
            row[1:] = np.add.reduceat(marks, starts, dtype=np.int64)
        step = 1
        while 2 * step <= self.blocks:  # a node takes in the node that covers the lower half of its range
            tree[:, 2 * step::2 * step] += tree[:, step::2 * step][:, :self.blocks // (2 * step)]
            step *= 2
        self.units, self.chars = tree.tolist()

    def place(self, unit: int) -> tuple[int, int]:
        """How many bytes and code points the first ``unit`` units have."""
        if unit == 0:
            return 0, 0
        block = chars = 0
        step = 1 << self.blocks.bit_length() - 1
        while step:
            node = block + step
            if node <= self.blocks and self.units[node] < unit:
                block = node
                unit -= self.units[node]
                chars += self.chars[node]
            step >>= 1
        begin = block * BLOCK_BYTES
        end = begin + int(np.flatnonzero(self.ends[begin:begin + BLOCK_BYTES])[unit - 1]) + 1
        return end, chars + int(np.count_nonzero(self.first_bytes[begin:end]))


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2^32 that depend on nothing but the seed and the document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Rearrange about ``rate`` in 100 texts: doc_id, n (units), form, prefix_chars, middle_chars and output.

    Of the rearranged texts, ``suffix_first`` in 100 have the form ``spm`` (suffix, prefix, middle) and the others
    ``psm``. The rest stay as they are, in the form ``plain`` without lengths, as do texts that hold a marker. A null text counts as
    empty, which is plain. One row is returned per input row; rows with the same doc_id draw the same numbers. Other columns
    of ``docs`` are ignored.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, (raw, offsets) = batch.column(0), words.text_bytes(batch.column(1))
            for a, b in words.row_chunks(offsets):
                yield chunk(ids.slice(a, b - a), raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])

    def chunk(ids: pa.Array, raw: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        ends = unit_ends(raw, offsets)
        n = np.diff(np.append(0, np.cumsum(ends))[offsets])
        forms, prefixes, middles, outputs = [], [], [], []
        for doc_id, a, b, units in zip(ids.to_pylist(), offsets, offsets[1:], n.tolist()):
            text, (h1, h2, h3, h4) = raw[a:b].tobytes(), draws(seed, doc_id)
            if not text or h3 % 100 >= rate or any(m in text for m in _MARKERS):
                form, prefix, middle = "plain", None, None
            else:
                form = "spm" if h4 % 100 < suffix_first else "psm"
                index = TextIndex(raw[a:b], ends[a:b])
                (i, prefix), (j, upto) = (index.place(k) for k in sorted((h1 % (units + 1), h2 % (units + 1))))
                middle = upto - prefix
                parts = [_MARKERS[0] + text[:i], _MARKERS[1] + text[j:]]
                text = b"".join(parts if form == "psm" else parts[::-1]) + _MARKERS[2] + text[i:j]
            forms.append(form)
            prefixes.append(prefix)
            middles.append(middle)
            outputs.append(text)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(n, pa.int64()), pa.array(forms, pa.string()), pa.array(prefixes, pa.int64()),
             pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string())],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: Column, form: Column) -> Column:
    """The text that was rearranged. Nothing but markers separates its parts, as no part holds a marker."""
    body = F.substr(output, F.lit(len(PREFIX) + 1))

    def parts(marker: str) -> tuple[Column, Column, Column]:
        rest = F.substring_index(body, marker, -1)
        return F.substring_index(body, marker, 1), F.substring_index(rest, MIDDLE, 1), F.substring_index(rest, MIDDLE, -1)

    prefix, suffix, middle = parts(SUFFIX)
    suffix_before, prefix_after, last = parts(PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)) \
        .when(form == "spm", F.concat(prefix_after, last, suffix_before)).otherwise(output)


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents, with hashes of each result and of the text restored from it."""
    found = fill_in_middle(tables.read_documents(spark, data_dir))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
