"""Write documents as token ids in compressed files with access to each document.

A token dataset is a folder with two Parquet tables:

* ``dictionary``: one row with the zstandard dictionary (trained on serialised id arrays), its SHA-256 and the
  width of an id in bytes;
* ``blocks``: documents in ascending doc_id order or another one, packed in blocks of some megabytes. A block holds each document's ids
  as a zstandard frame of its own, the offsets of the frames, the ids of its documents, and the hash of the
  dictionary that they need.

The shared dictionary makes short documents small although each is compressed alone. To read one document, find its block
by the minimum and maximum doc_id in the file's statistics, and decompress one slice. In another order than
that of doc_id, more blocks have to be looked at.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from outletlens import session
from outletlens.llm import tables, words

END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 1_000  # texts to train the dictionary on
SAMPLE_BYTES = 4 << 20
BLOCK_BYTES = 4 << 20
RUN_BYTES = 4 << 20  # text encoded at a time
CACHE_PIECES = 1 << 20  # about 40 MB
LONGEST_CACHED = 32  # bytes of a piece

_LETTER, _DIGIT, _SIGN, _BLANK = 1, 2, 3, 4
_KINDS = np.zeros(256, np.uint8)  # 0: bytes whose kind depends on more than themselves
_KINDS[33:127] = _SIGN
_KINDS[[ord(c) for c in string.ascii_letters]] = _LETTER
_KINDS[[ord(c) for c in string.digits]] = _DIGIT
_KINDS[[ord(c) for c in " \t\n\r"]] = _BLANK

_encoders: dict[tuple[str, bool], "Encoder"] = {}


def piece_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts (UTF-8, in a row) can be cut without changing what a byte-level tokenizer makes of them.

    Such a tokenizer never merges letters, digits and signs with each other, nor anything with the white space after it. The last
    blank before a word belongs to the word, and white space before that blank stands alone. An apostrophe may belong
    to the letters after it. Characters above U+00FF are not told apart, so there is no cut next to them.
    """
    kinds = _KINDS[raw]
    latin = np.flatnonzero(raw == 0xC3)  # U+00C0 to U+00FF are letters but for two signs
    latin = latin[(raw[latin + 1] != 0x97) & (raw[latin + 1] != 0xB7)]
    kinds[latin] = kinds[latin + 1] = _LETTER
    blank, solid = kinds == _BLANK, (kinds > 0) & (kinds < _BLANK)
    full = offsets[:-1] < offsets[1:]
    before_solid = np.append(solid[1:], False)
    before_solid[offsets[1:][full] - 1] = False  # the next text has no say
    last_blank = blank & before_solid
    cut = last_blank.copy()
    cut[1:] |= last_blank[:-1] & (raw[:-1] != ord(" "))
    cut[1:] |= solid[:-1] & (blank[1:] | solid[1:] & (kinds[1:] != kinds[:-1]) & (raw[:-1] != ord("'")))
    cut[offsets[:-1][full]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts with a tokenizer file, each distinct piece once.

    The ids of a text are those of its pieces in a row (see ``piece_starts``). Pieces are kept in one table up to its limit.
    Texts that hold a token of the tokenizer's own, and all texts for other kinds of tokenizer, are encoded whole. With
    ``plain_text``, special tokens such as an end mark are ordinary text; otherwise they get their own ids, as is the tokenizer's
    default.
    """

    def __init__(self, path: str, plain_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_text
        before = spec.get("pre_tokenizer") or {}
        self.by_piece = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") \
            and before.get("use_regex", True) and not spec.get("normalizer")
        self.own = "|".join(re.escape(t["content"]) for t in spec.get("added_tokens") or [] if not (plain_text and t["special"]))
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # Known pieces with the bounds of their ids in a pool, and their places by hash. The first is no piece of any text.
        self.pieces, self.ids, self.ends = pa.array([""], pa.large_string()), np.zeros(0, self.dtype), np.zeros(2, np.int64)
        self.keys, self.rows = np.zeros(1, np.uint64), np.zeros(1, np.int64)

    @classmethod
    def shared(cls, name: str, plain_text: bool = False) -> "Encoder":
        """The encoder of a file that was added to the application, loaded once per Python process."""
        if (name, plain_text) not in _encoders:
            _encoders[name, plain_text] = cls(SparkFiles.get(name), plain_text)
        return _encoders[name, plain_text]

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the n + 1 bounds of each text's ids."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        bounds = np.append(0, np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))))
        return np.fromiter(chain.from_iterable(ids), self.dtype, bounds[-1]), bounds

    def _look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, and where in it the ids of each of these distinct pieces begin and end."""
        keys = _keys(pieces)
        order = np.argsort(keys)
        place = np.minimum(np.searchsorted(self.keys, keys[order]), len(self.keys) - 1)
        at = np.empty(len(keys), np.int64)
        at[order] = self.rows[place]
        missing = pc.not_equal(pieces, self.pieces.take(pa.array(at))).to_numpy(zero_copy_only=False)
        new = pieces.filter(pa.array(missing))
        ids, bounds = self._encode(new.to_pylist())
        pool, ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, self.ends[-1] + bounds[1:]])
        at[missing] = len(self.pieces) + np.arange(len(new))
        room = CACHE_PIECES - len(self.pieces)
        if room > 0 and len(new):
            kept = np.flatnonzero(pc.binary_length(new).to_numpy() <= LONGEST_CACHED)[:room]
            size, keys = np.diff(bounds)[kept], keys[missing][kept]
            order = np.argsort(keys)
            place = np.searchsorted(self.keys, keys[order])
            self.keys = np.insert(self.keys, place, keys[order])
            self.rows = np.insert(self.rows, place, len(self.pieces) + order)
            self.pieces = pa.concat_arrays([self.pieces, new.take(pa.array(kept))])
            self.ids = np.concatenate([self.ids, ids[_ranges(bounds[kept], size)]])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(size)])
        return pool, ends[at], ends[at + 1]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        raw, offsets = words.text_bytes(texts)
        for a, b in words.row_chunks(offsets, RUN_BYTES):
            yield from self._run(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])

    def _run(self, raw: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        texts = _strings(raw, offsets)
        if not self.by_piece:
            ids, bounds = self._encode(texts.to_pylist())
        else:
            starts = piece_starts(raw, offsets)
            found = _strings(raw, np.append(starts, len(raw))).dictionary_encode()
            codes = found.indices.to_numpy()
            pool, begin, end = self._look_up(found.dictionary)
            size = (end - begin)[codes]
            ids = pool[_ranges(begin[codes], size)]
            bounds = np.append(0, np.cumsum(size))[np.searchsorted(starts, offsets)]
        whole = {}
        if self.by_piece and self.own:
            rows = np.flatnonzero(pc.match_substring_regex(texts, self.own).to_numpy(zero_copy_only=False))
            for i in rows.tolist():
                whole[i] = self._encode([texts[i].as_py()])[0]
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            yield whole[i] if i in whole else ids[a:b]


def forget_encoders() -> None:
    """Free the tokenizers and known pieces of this process; the next text to encode loads them again.

    Spark uses the same processes to write token files and to read them back, which needs no tokenizer.
    """
    _encoders.clear()
    pa.default_memory_pool().release_unused()


def _strings(raw: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(raw))


def _keys(pieces: pa.Array) -> np.ndarray:
    """64-bit hashes of strings that aren't empty."""
    raw, offsets = words.text_bytes(pieces)
    place = np.arange(len(raw)) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.add.reduceat(words.mix((place << 8 | raw).astype(np.uint64) + np.uint64(1)), offsets[:-1]) \
        if len(raw) else np.zeros(0, np.uint64)


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges in a row."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def train_dictionary(docs: DataFrame, tokenizer: str, plain_text: bool = False) -> tuple[bytes, int]:
    """A zstandard dictionary from about ``SAMPLE_DOCUMENTS`` documents chosen by hash, and the width of an id.

    Too little text gives an empty dictionary, which compresses without one.
    """
    n = docs.count()
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * min(1.0, SAMPLE_DOCUMENTS / max(n, 1)))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, samples, size = Encoder.shared(tokenizer, plain_text), [], 0
        for batch in batches:
            for ids in encoder.encode(batch.column(0)):
                if size < SAMPLE_BYTES:
                    samples.append(ids.tobytes())
                    size += len(samples[-1])
        try:
            data = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=1024, d=8).as_bytes()
        except zstandard.ZstdError:
            data = b""
        yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary()), pa.array([encoder.dtype.itemsize])],
                                         ["data", "id_bytes"])

    row = chosen.select("text").repartition(1).mapInArrow(train, "data binary, id_bytes long").first()
    return bytes(row["data"]), row["id_bytes"]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                      order: str = "doc_id", plain_text: bool = False) -> None:
    """Encode every text, add ``end_id`` to each document, and write a token dataset to the new folder ``path``.

    A null or empty text is the end id alone. Documents are sorted by the column ``order``, nulls first. Rows that repeat a
    doc_id are documents of their own, in the order of doc_id next to each other. Special tokens within a text get their own ids,
    or those of ordinary text with ``plain_text``. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    place = F.col("doc_id").cast("long") if order == "doc_id" else F.col(order)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       place.alias("place"))
    dictionary, id_bytes = train_dictionary(docs, name, plain_text)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary), id_bytes)], "sha256 string, data binary, id_bytes long") \
        .coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(dictionary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.shared(name, plain_text)
        end = np.array([end_id], encoder.dtype).tobytes()
        pack = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(shared.value) if shared.value else None)
        part, number, start = TaskContext.get().partitionId(), 0, 0
        ids, sizes, frames = [], [], []

        def block() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])])
            known = [i for i in ids if i is not None]
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int64()), pa.array([number], pa.int64()), pa.array([start], pa.int64()),
                pa.array([sum(sizes)], pa.int64()), pa.array([min(known, default=None)], pa.int64()),
                pa.array([max(known, default=None)], pa.int64()), pa.array([digest]),
                pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
                pa.array([offsets], pa.list_(pa.int64())), pa.array([b"".join(frames)], pa.binary())],
                ["part", "block", "part_start", "n_tokens", "first_doc", "last_doc", "dictionary", "doc_ids", "sizes",
                 "offsets", "frames"])

        filled = 0
        for batch in batches:
            for doc_id, tokens in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                frames.append(pack.compress(tokens.tobytes() + end))
                ids.append(doc_id)
                sizes.append(len(tokens) + 1)
                filled += len(frames[-1])
                if filled >= BLOCK_BYTES:
                    yield block()
                    number, start, filled = number + 1, start + sum(sizes), 0
                    ids, sizes, frames = [], [], []
        if ids:
            yield block()

    first = F.col("place").asc_nulls_first()
    docs.repartitionByRange(first).sortWithinPartitions(first, F.xxhash64("text")).select("doc_id", "text").mapInArrow(
        encode, "part long, block long, part_start long, n_tokens long, first_doc long, last_doc long, dictionary string, "
                "doc_ids array<long>, sizes array<long>, offsets array<long>, frames binary") \
        .write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token dataset: doc_id, start (ids of all documents before it), n_tokens and ids (uint32, as bytes).

    Raises ``ValueError`` if the dictionary or a document's length isn't the one that the files were written with.
    """
    row = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast((row["sha256"], bytes(row["data"]), row["id_bytes"]))
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        digest, data, id_bytes = shared.value
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != digest:
                    raise ValueError(f"block {row['first_doc']} to {row['last_doc']} needs dictionary {row['dictionary']}")
                frames, offsets, ids = memoryview(row["frames"]), row["offsets"], []
                for a, b, n in zip(offsets, offsets[1:], row["sizes"], strict=False):
                    ids.append(np.frombuffer(unpack.decompress(frames[a:b]), f"<u{id_bytes}").astype("<u4").tobytes())
                    if len(ids[-1]) != 4 * n:
                        raise ValueError(f"a document of block {row['first_doc']} to {row['last_doc']} isn't whole")
                starts = row["start"] + np.cumsum([0, *row["sizes"]])[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(row["sizes"], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(parts, "part").select(
        "dictionary", "first_doc", "last_doc", "doc_ids", "sizes", "offsets", "frames",
        (F.col("part_start") + F.col("ahead")).alias("start")) \
        .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_digests(docs: DataFrame, tokenizer_file: str, order: str = "doc_id", plain_text: bool = False) -> DataFrame:
    """Write a token dataset, sorted by ``order``, to the shared folder and describe each document as read back from it."""
    path = session.new_run_dir(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer_file, order=order, plain_text=plain_text)
    return read_token_files(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, with the tokenizer in TOKENIZER_DIR."""
    return token_digests(tables.read_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
