"""Find secrets in texts: fixed formats, and strings that are news to a compressor.

Passwords, keys and tokens are random, whereas other long strings in code and prose repeat words of their surroundings and of
common identifiers. Novelty tells them apart: how many bytes a candidate adds to the compressed text around it, with a zstandard
dictionary of the identifiers that occur near such places all over the corpus. A candidate that follows a sensitive
word and can't be compressed is reported. Strings in a fixed format are reported whatever their novelty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm import tables

#: Kinds in the order of reports; ``novel`` strings have no fixed format.
KINDS = ("assign", "access", "hex", "novel")
#: Words that announce a secret, in lower case.
CUES = ("passw", "pwd", "secret", "token", "api_key", "apikey", "api-key", "access_key", "accesskey", "private key",
        "private_key", "credential", "bearer", "authorization")
#: Strings that stand in for a secret in examples.
PLACEHOLDERS = "example changeme placeholder your_api_key_here your_password_here insert_token_here redacted undefined null " \
               "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 xxxxxxxxxxxxxxxx ****************"
DICTIONARY_BYTES = 32 << 10
AROUND = 200  # characters of text before and after a candidate
REACH = 40  # characters from a cue, or from the last secret, to a candidate
SHORTEST = 12  # characters of a candidate
NOVEL_SHARE = 0.9  # bytes added by each character of a secret, at least

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")
_CUE = re.compile("|".join(CUES), re.I | re.A)
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=@%~-])[A-Za-z0-9+/_.=~-]{" + str(SHORTEST) + ",}+(?![@%])")
_MIXED = re.compile("(?=(?:[^0-9]*[0-9]){2})(?=(?:[^A-Za-z]*[A-Za-z]){2})")
_IDENTIFIER = re.compile("[A-Z]?[a-z]{2,19}|[A-Z]{3,20}")


def _has_cue(text: str) -> bool:
    lower = text.lower()
    return any(cue in lower for cue in CUES)


def fixed_formats(text: str) -> list[tuple[int, int, int, int]]:
    """Kind (by its place in KINDS), start, end and the start of the secret itself, for strings in a fixed format."""
    found = [(0, *m.span(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8] if _has_cue(text) else []
    if "AKIA" in text:
        found += [(1, *m.span(), m.start()) for m in _ACCESS.finditer(text)]
    return found + [(2, *m.span(), m.start()) for m in _HEX.finditer(text)]


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of long strings with letters and digits soon after a cue, or after another candidate."""
    done = 0
    for cue in _CUE.finditer(text):
        at = max(cue.end(), done)
        while m := _CANDIDATE.search(text, at, at + REACH + SHORTEST):
            at = m.end()
            if m := _CANDIDATE.match(text, m.start()):  # the whole string, also beyond the reach
                at = done = m.end()
                if _MIXED.match(m[0]):
                    yield m.span()


class NoveltyMeter:
    """Measures how much a string adds to the compressed text around it."""

    def __init__(self, dictionary: bytes):
        data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=3)
        self.pack = zstandard.ZstdCompressor(dict_data=data, write_content_size=False)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Bytes added by each character of ``text[start:end]``. Its copies nearby don't count as surroundings."""
        secret = text[start:end]
        before = text[max(start - AROUND, 0):start].replace(secret, "")
        after = text[end:end + AROUND].replace(secret, "")
        with_it, without = (len(self.pack.compress(t.encode())) for t in (before + secret + after, before + after))
        return max(with_it - without, 0) / len(secret)


def learn_identifiers(docs: DataFrame, size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary of ``size`` bytes with the identifiers that most documents of ``docs`` hold near cues.

    All documents are counted. Random strings don't get in however often they are copied, as identifiers are cut into words.
    """

    def near_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, int] = {}
            for text in batch.column(0).to_pylist():
                if _has_cue(text):
                    near = {w for m in _CUE.finditer(text)
                            for w in _IDENTIFIER.findall(text, max(m.start() - AROUND, 0), m.end() + AROUND)}
                    for word in near:
                        counts[word] = counts.get(word, 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    words = docs.select(F.col("text").cast("string").alias("text")).where("text is not null") \
        .mapInArrow(near_cues, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")) \
        .where("n > 1").orderBy(F.desc("n"), "word").limit(size // 4).collect()  # a word and its blank have 4 bytes at least
    learned = b""
    for row in words:
        if len(learned) + len(row["word"]) < size:
            learned = row["word"].encode() + b" " + learned  # what is near the end costs the least to refer to
    return learned + PLACEHOLDERS.encode()


def find_secrets(docs: DataFrame, dictionary: bytes, novel_share: float = NOVEL_SHARE) -> DataFrame:
    """Secrets in every text: doc_id and ``secrets``, an array of kind, start, end (code points, end exclusive) and novelty.

    Spans are sorted by start, then kind. Those of one kind don't overlap, and ``novel`` ones overlap none. A
    null or empty text has no secret. One row is returned per input row; other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionary)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("novelty", pa.float64())])

    def secrets(text: str, meter: NoveltyMeter) -> list[dict]:
        found = [(start, kind, end, meter.novelty(text, secret, end)) for kind, start, end, secret in fixed_formats(text)]
        if _has_cue(text):
            fixed, i, reached = sorted((start, end) for start, _, end, _ in found), 0, 0
            for start, end in candidates(text):
                while i < len(fixed) and fixed[i][0] < end:
                    reached = max(reached, fixed[i][1])
                    i += 1
                if reached <= start and (share := meter.novelty(text, start, end)) >= novel_share:
                    found.append((start, 3, end, share))
        return [{"kind": KINDS[kind], "start": start, "end": end, "novelty": share} for start, kind, end, share in sorted(found)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter(shared.value)
        for batch in batches:
            found = [secrets(text or "", meter) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, secrets array<struct<kind string, start long, end long, novelty double>>")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents, with a hash of the spans in fixed formats."""
    docs = tables.read_documents(spark, data_dir)
    fixed = F.filter("secrets", lambda s: s["kind"] != "novel")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    return find_secrets(docs, learn_identifiers(docs)).select(
        "doc_id", *counts[:3], F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), counts[3],
        F.array_max(F.transform("secrets", lambda s: s["novelty"])).alias("most_novel"))
