"""Compress vectors to a few bytes each, in whole numbers only.

A vector is cut into equal parts, and each part is stored as the number of the nearest entry in that part's codebook.
Codebooks are learned by k-means rounds over all vectors; only sums per entry are shuffled.

The nearest entry is found exactly. The integer Walsh-Hadamard transform of parts and entries, padded with
zeros, keeps distances but for a constant factor, and puts most of a smooth part's weight into its first coefficients (those with the
fewest changes of sign). Squared differences are summed in that order, and an entry is dropped as soon as
its sum exceeds the distance of one that is known to be near.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm import tables
from outletlens.session import cut_lineage

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024  # a component of 1.0 as a whole number
COEFFICIENTS = 4  # compared before entries are dropped
FEW = 0.05  # of all entries; these are compared one by one
ROWS_AT_ONCE = 512  # their sums fit into a processor's cache


def walsh_order(size: int) -> np.ndarray:
    """The rows of a Hadamard matrix by their number of sign changes: the bits of each Gray code in reverse."""
    gray = np.arange(size) ^ (np.arange(size) >> 1)
    order = np.zeros(size, np.int64)
    for _ in range(size.bit_length() - 1):
        order = order << 1 | gray & 1
        gray >>= 1
    return order


def walsh_transform(rows: np.ndarray) -> np.ndarray:
    """Transform integer rows, padded with zeros to a power of two. Squared distances grow by that power."""
    count, width = rows.shape
    size = 1 << (width - 1).bit_length()
    out = np.zeros((count, size), np.int64)
    out[:, :width] = rows
    step = 1
    while step < size:
        halves = out.reshape(count, -1, 2, step)
        out = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(count, size)
        step *= 2
    return out[:, walsh_order(size)]


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row (ties: the first) and its squared distance."""
    chosen, distances = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    targets = walsh_transform(entries)
    for a in range(0, len(rows), ROWS_AT_ONCE):
        b = a + ROWS_AT_ONCE
        chosen[a:b], distances[a:b] = _nearest(walsh_transform(rows[a:b]), targets)
    return chosen, distances


def _nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size, columns = rows.shape[1], np.ascontiguousarray(entries.T)
    sums, difference = np.zeros((len(rows), len(entries)), np.int64), np.empty((len(rows), len(entries)), np.int64)
    done = 0
    while True:  # all entries, until few are left
        for c in range(done, min(done + COEFFICIENTS, size)):
            np.subtract(rows[:, c, None], columns[c], out=difference)
            np.multiply(difference, difference, out=difference)
            sums += difference
        done += COEFFICIENTS
        bound = ((rows - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1)
        near = sums <= bound[:, None]
        if done >= size or np.count_nonzero(near) <= FEW * near.size:
            break
    row, entry = np.nonzero(near)
    left = sums[row, entry]
    while done < size:
        step = slice(done, done + COEFFICIENTS)
        left += ((rows[row, step] - entries[entry, step]) ** 2).sum(axis=1)
        near = left <= bound[row]
        row, entry, left, done = row[near], entry[near], left[near], done + COEFFICIENTS
    numbers = np.arange(len(rows))
    best = np.minimum.reduceat(left, np.searchsorted(row, numbers))  # the entry behind the bound is always left
    at = np.flatnonzero(left == best[row])
    return entry[at[np.searchsorted(row[at], numbers)]], best // size


def usable(vector: Column, width: int) -> Column:
    """Whether a vector has ``width`` components, all of them finite and small enough for exact sums."""
    limit = (1 << 30) / width / SCALE
    return (F.size(vector) == width) & F.coalesce(
        F.forall(vector, lambda x: F.coalesce(F.abs(x) < limit, F.lit(False)) & ~F.isnan(x)), F.lit(False))


def _integers(vectors: pa.Array, width: int, parts: int) -> np.ndarray:
    """Vectors as an array of rows by parts by components."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    part = -(-width // parts)
    out = np.zeros((len(vectors), parts * part), np.int64)
    out[:, :width] = np.floor(flat * SCALE).reshape(-1, width)
    return out.reshape(-1, parts, part)


class VectorCoder:
    """Codebooks for the vectors of a table: ``codebooks`` has parts by entries by components."""

    def __init__(self, vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS):
        """Learn from columns vec_id and embedding of ``vectors``.

        The codebooks begin with the usable vectors of smallest vec_id. All vectors have to be as long as the first one; see
        ``usable``. Without usable vectors there are no entries.
        """
        self.parts, self.codebooks = parts, np.zeros((parts, 0, 1), np.int64)
        vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        some = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        order = [F.col("vec_id").asc_nulls_last(), F.col("embedding")]
        first = vectors.where((F.size("embedding") > 0) & some).orderBy(*order).first()
        self.width = len(first["embedding"]) if first else 1
        vectors = vectors.where(usable(F.col("embedding"), self.width))
        start = [r["embedding"] for r in vectors.orderBy(*order).limit(entries).collect()]
        if start:
            self.codebooks = _integers(pa.array(start), self.width, parts).transpose(1, 0, 2).copy()
        for _ in range(rounds if start else 0):
            self._improve(vectors)

    def _improve(self, vectors: DataFrame) -> None:
        """Move every entry to the mean of the parts nearest to it, rounded down; unused entries stay."""
        shared, width, parts = vectors.sparkSession.sparkContext.broadcast(self.codebooks), self.width, self.parts

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codebooks = shared.value
            sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
            for batch in batches:
                rows = _integers(batch.column(0), width, parts)
                for p in range(parts):
                    chosen, _ = nearest_entries(rows[:, p], codebooks[p])
                    np.add.at(sums[p], chosen, rows[:, p])
                    counts[p] += np.bincount(chosen, minlength=len(counts[p]))
            part, entry, place = np.nonzero(np.broadcast_to(counts[:, :, None] > 0, sums.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (part, entry, place, sums[part, entry, place], counts[part, entry])],
                ["part", "entry", "place", "total", "n"])

        totals = vectors.select("embedding").mapInArrow(add_up, "part long, entry long, place long, total long, n long") \
            .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        codebooks = self.codebooks.copy()
        for r in totals.collect():  # no more than the codebooks have components
            codebooks[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]
        self.codebooks = codebooks

    def encode(self, vectors: DataFrame) -> DataFrame:
        """vec_id, label, code (an entry's number for each part) and error (squared distance) of all usable vectors."""
        shared, width, parts = vectors.sparkSession.sparkContext.broadcast(self.codebooks), self.width, self.parts

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _integers(batch.column(2), width, parts)
                found = [nearest_entries(rows[:, p], shared.value[p]) for p in range(parts)]
                codes = np.stack([chosen for chosen, _ in found], axis=1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists, pa.array(sum(d for _, d in found))],
                                                 ["vec_id", "label", "code", "error"])

        vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
        types = {f.name: f.dataType.simpleString() for f in vectors.schema}
        return vectors.where(usable(F.col("embedding"), width)).mapInArrow(
            assign, f"vec_id {types['vec_id']}, label {types['label']}, code array<long>, error long")

    def decode(self, code: list[int]) -> list[float]:
        """The vector that stands for all vectors with this code."""
        found = np.concatenate([book[c] for book, c in zip(self.codebooks, code, strict=True)])
        return (found[:self.width] / SCALE).tolist()

    def digest(self) -> str:
        """SHA-256 of all entries' components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add the sum of errors over all rows with the same label; rows without label share one sum."""
    codes = cut_lineage(codes)
    # Written first, so that Spark broadcasts the sums only if there are few labels.
    sums = cut_lineage(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with their errors and a hash of the codebooks."""
    vectors = tables.read_embeddings(spark, data_dir)
    coder = VectorCoder(vectors)
    code = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return with_label_error(coder.encode(vectors)).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(coder.digest()).alias("codebooks_sha256"))
