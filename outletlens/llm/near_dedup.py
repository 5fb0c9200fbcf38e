"""Near-duplicate documents by MinHash banding, confirmed on full shingle sets.

1. Every document becomes a set of word shingles and the minima of many universal
   hash functions over that set. Documents with equal sets collapse to one
   representative, so a text copied a million times costs as much as a single one.
2. Minima are grouped in bands. Documents that agree on a band share a bucket. Each
   bucket links its members to one central document only (a star), never all
   pairs. Candidate pairs whose signatures differ too much are dropped; the others are
   confirmed on the full sets.
3. Links are merged to components by alternating large-star and small-star steps.
4. Documents around one centre that ended in different components can still hide a link between
   two that are not the centre. Only those documents are compared with each other.

With 40 bands of 5 minima, a pair at similarity 0.8 shares no band with probability 1e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.llm import tables, words
from outletlens.session import cut_lineage

BANDS, ROWS = 40, 5
BLOCK_DOCUMENTS = 512
SIGNATURE_MARGIN = 0.2  # seven standard deviations of the estimate from 200 minima at similarity 0.8

_rng = np.random.Generator(np.random.PCG64(7))
_FACTORS = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)
_STEP = np.uint64(0xD1342543DE82EF95)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; a text of fewer words is one shingle."""
    hashes, counts = words.word_hashes(column)
    ends = np.cumsum(counts)
    rolled = hashes.copy()
    for k in range(1, size):
        rolled[:-k] = rolled[:-k] * _STEP + hashes[k:] if k < len(hashes) else rolled[:-k]
    rolled = words.mix(rolled)
    sets = []
    for n, end in zip(counts.tolist(), ends.tolist(), strict=True):
        if n >= size:
            sets.append(np.unique(rolled[end - n:end - size + 1]))
        elif n:
            whole = np.array([n], np.uint64)
            for h in hashes[end - n:end]:
                whole = words.mix(whole * _STEP + h)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of hash minima per set; empty sets get zeros."""
    out = np.zeros((len(sets), len(_FACTORS)), np.uint64)
    filled = np.flatnonzero([len(s) for s in sets])
    first = 0
    while first < len(filled):  # runs of about 32k shingles stay in the processor's cache
        last, total = first, 0
        while last < len(filled) and (last == first or total < 32_768):
            total += len(sets[filled[last]])
            last += 1
        chosen = filled[first:last]
        values = np.concatenate([sets[i] for i in chosen])
        starts = np.concatenate([[0], np.cumsum([len(sets[i]) for i in chosen])[:-1]])
        hashed = np.empty_like(values)
        for k, (a, b) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
            np.multiply(values, a, out=hashed)
            np.add(hashed, b, out=hashed)
            out[chosen, k] = np.minimum.reduceat(hashed, starts)
        first = last
    return out


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, set digest, band keys and the signature (one byte of each minimum)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            _, offsets = words.text_bytes(texts)
            for a, b in words.row_chunks(offsets):
                sets = shingle_sets(texts.slice(a, b - a), shingle_words)
                low = words.mix(minima(sets))
                keys = np.zeros((len(sets), BANDS), np.uint64)
                for r in range(ROWS):
                    keys = keys * _STEP + low[:, r::ROWS]
                sizes = [len(s) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array(sizes, pa.int64()),
                    pa.array([int(np.sum(s, dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    pa.array([int(np.sum(words.mix(s ^ _STEP), dtype=np.uint64).view(np.int64)) for s in sets],
                             pa.int64()),
                    pa.array(list(words.mix(keys).view(np.int64)), pa.list_(pa.int64())),
                    pa.array([row.tobytes() for row in low.astype(np.uint8)], pa.binary()),
                ], ["doc_id", "n_shingles", "digest_a", "digest_b", "bands", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>, signature binary")


def confirm(pairs: DataFrame, signed: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Of candidate pairs (a, b), those whose full shingle sets reach the similarity."""
    least = percent / 100 - SIGNATURE_MARGIN

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8)
                           .reshape(batch.num_rows, BANDS * ROWS) for i in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((left == right).mean(axis=1) >= least))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = words.text_bytes(batch.column(3))
            for a, b in words.row_chunks(offsets):
                part = batch.slice(a, b - a)
                left, right = (shingle_sets(part.column(i), shingle_words) for i in (2, 3))
                shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)]
                keep = [100 * n >= percent * (len(x) + len(y) - n)
                        for n, x, y in zip(shared, left, right, strict=True)]
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def attach(frame: DataFrame, side: DataFrame, column: str) -> DataFrame:
        for end in ("a", "b"):
            frame = frame.join(side.select(F.col("doc_id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
        return frame.select("a", "b", f"{column}_a", f"{column}_b")

    near = cut_lineage(attach(pairs, signed, "signature").mapInArrow(similar, "a long, b long"))
    return cut_lineage(attach(near, texts, "text").mapInArrow(linked, "a long, b long"))


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every two sets, whether they reach the similarity: a product of 0/1 matrices over the elements they share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, column = owner[counts[column] > 1], column[counts[column] > 1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, len(elements), 8192):
        a, b = np.searchsorted(column, [first, first + 8192])
        if a < b:
            held = np.zeros((len(sets), 8192), np.float32)
            held[owner[a:b], column[a:b] - first] = 1
            shared += held @ held.T
    sizes = np.array([len(s) for s in sets])
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def confirm_rest(members: DataFrame, found: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between documents of different components that share a centre without being linked to it.

    All documents that share a bucket share its centre. They are compared in blocks of bounded size, block
    against block, and only who belongs together is returned, not each pair.
    """

    def compare(rows: pa.Table) -> pa.Table:
        sets = shingle_sets(rows["text"].combine_chunks(), shingle_words)
        linked, ids = similar_sets(sets, percent), rows["doc_id"].to_numpy()
        parts = rows["component_id"].to_numpy()
        linked |= parts[:, None] == parts
        label = np.arange(len(ids))
        while True:
            least = np.where(linked, label, len(ids)).min(axis=1)
            if (least == label).all():
                break
            label = least
        new = parts[label] != parts
        return pa.table({"a": ids[new], "b": ids[label[new]]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    placed = members.select("centre", "doc_id").distinct().join(found, "doc_id", "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
    mixed = placed.groupBy("centre").agg(F.count("*").alias("n"), F.countDistinct("component_id").alias("parts")) \
        .where("n > 2 and parts > 1").select("centre", F.ceil(F.col("n") / BLOCK_DOCUMENTS).alias("blocks"))
    own, other = F.pmod(F.xxhash64("doc_id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    blocks = placed.join(mixed, "centre").select("centre", "doc_id", "component_id", own.alias("own"), other.alias("other")) \
        .select("centre", "doc_id", "component_id", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
    return cut_lineage(blocks.join(texts, "doc_id").groupBy("centre", "lo", "hi").applyInArrow(compare, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """doc_id and component_id (the smallest document reachable) of every linked document.

    Alternates large-star (join larger neighbours to the smallest) and small-star
    (join smaller neighbours to the smallest) until no edge changes. Only minima
    are grouped, so a document with millions of links never gathers them in a task.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u <> v").distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(small.union(least.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id"))
        state = now


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents: doc_id, n_shingles, component_id and kept, one row per input row.

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100. ``component_id`` is the smallest doc_id reachable by links; ``kept`` marks
    that document. A null or blank text has no shingles and stands alone. Rows that repeat a doc_id are
    one document whose texts all count; a row without doc_id is never chosen for its group unless
    all others lack one too. Other columns of ``docs`` are ignored.
    """
    signed = cut_lineage(signatures(docs, shingle_words))
    digest = ["digest_a", "digest_b", "n_shingles"]
    groups = signed.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("chosen"))
    chosen = signed.join(groups.withColumnRenamed("chosen", "doc_id"), [*digest, "doc_id"]) \
        .dropDuplicates([*digest, "doc_id"])
    buckets = cut_lineage(chosen.select("doc_id", F.posexplode("bands").alias("band", "key")))
    shared = buckets.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    members = cut_lineage(buckets.join(shared, ["band", "key"]))
    # Variants of a text are often less alike than each is to the original, which falls in the fullest buckets.
    company = members.groupBy("doc_id").agg(F.sum("members").alias("company"))
    centres = members.join(company, "doc_id").groupBy("band", "key") \
        .agg(F.max_by("doc_id", F.struct("company", -F.col("doc_id"))).alias("centre"))
    members = cut_lineage(members.join(centres, ["band", "key"]))
    alike = members.select("doc_id").distinct()
    full = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    texts = cut_lineage(full.join(alike, "doc_id", "left_semi"))
    signed_alike = cut_lineage(chosen.join(alike, "doc_id", "left_semi").select("doc_id", "signature"))

    first = members.where("doc_id <> centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = confirm(first, signed_alike, texts, shingle_words, percent)
    found = components(links)

    more = confirm_rest(members, found, texts, shingle_words, percent)
    if not more.isEmpty():
        found = components(found.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")).union(more))

    groups = groups.join(found.withColumnRenamed("doc_id", "chosen"), "chosen", "left") \
        .select(*digest, F.coalesce("component_id", "chosen").alias("group_id"))
    result = signed.select("doc_id", *digest).join(groups, digest, "left") \
        .withColumn("component_id", F.coalesce("group_id", "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id"))
                         .alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with all its columns; repeated rows also go."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    first = F.row_number().over(Window.partitionBy("row.doc_id", F.xxhash64("row.text")).orderBy("row.doc_id"))
    rows = docs.select(F.struct("*").alias("row")).join(kept, F.col("row.doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    return rows.withColumn("first", first).where("first = 1").select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on two-word shingles at similarity 0.8."""
    return near_duplicates(tables.read_documents(spark, data_dir), shingle_words=2)
