"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph hashes to a wide vector, and a document's fingerprint is the sum of its paragraphs' vectors, each entry modulo a
power of two. The order of paragraphs doesn't matter, and a paragraph is added or removed by
adding or subtracting its vector, without the rest of the text. A vector has

* a one, so that the sum counts paragraphs,
* two 60-bit hashes, which decide whether two documents are equal,
* 128 lanes of 6 bits, of which a paragraph sets one. Lanes that differ between two fingerprints tell how many
  paragraphs do. Eight lanes share a number, each with a spare bit that takes the carry.
* four more levels of such lanes, for every 4th, 16th, 64th and 256th paragraph by hash. They tell how much
  long texts differ, whose first lanes all do.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.llm import tables

WIDE = (1 << 60) - 1
GROUPS, SLOTS, SLOT_BITS = 16, 8, 7
LANES = GROUPS * SLOTS
LEVELS = 5
LEAST_SAME = 10  # lanes of a level that tell how many paragraphs differ
_SLOT = (1 << SLOT_BITS - 1) - 1
_VALUES = sum(_SLOT << SLOT_BITS * i for i in range(SLOTS))
_SPARE = sum(_SLOT + 1 << SLOT_BITS * i for i in range(SLOTS))
DOCUMENTS_PER_RANGE = 2_000
MAX_RANGES = 100_000


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column: an array of the count, two wide sums, and the lanes by fours."""
    hashes = [f"{name}_hashes_{level}" for level in range(LEVELS)]
    rows = rows.withColumn(hashes[0], F.transform(F.split(text, "\n"), lambda p: F.xxhash64(p)))
    for level in range(1, LEVELS):  # two more bits of the hash have to be zero
        rows = rows.withColumn(hashes[level], F.filter(hashes[level - 1], lambda h: h.bitwiseAND(3 << 30 + 2 * level) == 0))
    zero = F.lit(0).cast("long")

    def wide(value) -> Column:
        return F.aggregate(hashes[0], zero, lambda a, h: (a + value(h).bitwiseAND(WIDE)).bitwiseAND(WIDE))

    def lanes(level: int, group: int) -> Column:
        def value(h: Column) -> Column:
            slot = F.shiftrightunsigned(h, 57).bitwiseAND(SLOTS - 1)
            return F.call_function("shiftleft", h.bitwiseAND(_SLOT), (slot * SLOT_BITS).cast("int"))

        return F.aggregate(hashes[level], zero, lambda a, h: F.when(
            F.shiftrightunsigned(h, 60) == group, (a + value(h)).bitwiseAND(_VALUES)).otherwise(a))

    parts = [F.size(hashes[0]).cast("long"), wide(lambda h: h), wide(lambda h: F.xxhash64(h)),
             *[lanes(level, group) for level in range(LEVELS) for group in range(GROUPS)]]
    return rows.withColumn(name, F.array(*parts)).drop(*hashes)


def _pairs(one: Column, other: Column) -> Column:
    return F.zip_with(one, other, lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def add(one: Column, other: Column) -> Column:
    """The fingerprint of two texts' paragraphs together."""
    return F.transform(_pairs(one, other), lambda x, i: (x["a"] + x["b"]).bitwiseAND(
        F.when(i < 3, WIDE).otherwise(_VALUES)))


def subtract(one: Column, other: Column) -> Column:
    """The fingerprint of a text without the paragraphs of another, which it must hold."""
    return F.transform(_pairs(one, other), lambda x, i: (
        x["a"].bitwiseOR(F.when(i < 3, WIDE + 1).otherwise(_SPARE)) - x["b"])
        .bitwiseAND(F.when(i < 3, WIDE).otherwise(_VALUES)))


def likeness(one: Column, other: Column) -> Column:
    """Share of paragraphs that two documents have in common, 0 to 1; 1 only for equal fingerprints.

    If d paragraphs of a level differ, a lane stays equal with probability exp(-d / lanes). Levels with enough equal lanes
    count by how exact they are: fewer paragraphs tell less, and so do lanes of which most differ.
    The standard error is about a tenth of the share that differs.
    """
    def same(level: int) -> Column:
        first = 4 + level * GROUPS
        differences = F.zip_with(F.slice(one, first, GROUPS), F.slice(other, first, GROUPS), lambda a, b: a.bitwiseXOR(b))
        return F.aggregate(differences, F.lit(0), lambda n, x: n + sum(
            F.when(x.bitwiseAND(_SLOT << SLOT_BITS * i) == 0, 1).otherwise(0) for i in range(SLOTS)))

    def estimate(n: Column, level: Column) -> Column:
        chance = 1 / (_SLOT + 1)  # of equal sums in a lane where paragraphs differ
        load, scale = -F.log((n / LANES - chance) / (1 - chance)), F.pow(F.lit(4.0), level)
        variance = (F.exp(load) - load - 1) / (load * load * LANES) + (1 - 1 / scale) / (load * LANES)
        return F.when((n >= LEAST_SAME) & (n < LANES), F.struct((1 / variance).alias("weight"), (load * LANES * scale).alias("d")))

    known = F.filter(F.transform(F.array(*map(same, range(LEVELS))), estimate), lambda x: x.isNotNull())
    zero = F.struct(F.lit(0.0).alias("weight"), F.lit(0.0).alias("sum"))
    differing = F.aggregate(known, zero, lambda a, x: F.struct(
        (a["weight"] + x["weight"]).alias("weight"), (a["sum"] + x["weight"] * x["d"]).alias("sum")),
        lambda a: F.try_divide(a["sum"], a["weight"]))  # null if no level tells
    share = 1 - F.greatest(F.coalesce(differing, one[0] + other[0]), F.lit(1.0)) / (one[0] + other[0])
    return F.when(one == other, 1.0).otherwise(F.least(F.greatest(share, F.lit(0.0)), F.lit(0.999)))


def to_text(value: Column) -> Column:
    """The fingerprint as fixed-width hexadecimal digits."""
    return F.array_join(F.transform(value, lambda x: F.lpad(F.lower(F.hex(x)), 15, "0")), "")


def with_next_document(docs: DataFrame) -> DataFrame:
    """doc_id, text (null: empty), fingerprint, and both of the next lower doc_id (the lowest: of the highest).

    Documents are cut into ranges of doc_id, so that the texts are shuffled once and no task sorts them all. Where
    ids lie dense, ranges are cut again, so that gaps and outliers among the ids don't fill one range. The first
    document of each range is also sent to the range that needs it as its next.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    low, high, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    per_range = max(DOCUMENTS_PER_RANGE, n / MAX_RANGES)

    def place(low: Column, high: Column, parts: Column) -> Column:
        low, high = low.cast("double"), high.cast("double")
        width = F.greatest((high - low) / parts, F.lit(1.0))
        return F.coalesce(F.floor((F.col("doc_id").cast("double") - low) / width), F.lit(-1))

    docs = docs.withColumn("wide", place(F.lit(low), F.lit(high), F.lit(max(1, n // per_range))))
    dense = docs.groupBy("wide").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                     F.ceil(F.count("*") / per_range).alias("parts"))
    docs = docs.join(F.broadcast(dense), "wide") \
        .select("doc_id", "text", F.struct("wide", place(F.col("low"), F.col("high"), F.col("parts"))).alias("range"))
    heads = docs.groupBy("range").agg(F.max("doc_id").alias("head"))
    up = Window.orderBy("range")
    needed = heads.select("head", "range", F.coalesce(F.lead("range").over(up), F.min("range").over(
        up.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("needed_by"))
    first = docs.join(F.broadcast(needed.withColumnRenamed("range", "own")),  # a few times MAX_RANGES at most
                      (F.col("range") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("head"))) \
        .select("doc_id", "text", F.col("needed_by").alias("range"))
    rows = docs.withColumn("borrowed", F.lit(False)).unionByName(first.withColumn("borrowed", F.lit(True)))
    rows = with_fingerprint(rows, "text", "fingerprint")
    down = Window.partitionBy("range").orderBy("borrowed", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    following = F.lead(F.struct("text", "fingerprint")).over(down)
    return rows.withColumn("following", following).where("not borrowed").select(
        "doc_id", "text", "fingerprint", F.col("following.text").alias("next_text"),
        F.col("following.fingerprint").alias("next_fingerprint"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited copies whose second half comes from the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next, one row per
    input row. A null text counts as empty, which is one empty paragraph. Rows that repeat a doc_id follow each
    other; those without doc_id come last. Other columns of ``docs`` are ignored.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                      F.substring("next_text", F.lit(1), half))
    rows = with_next_document(docs).withColumn("n_chars", F.char_length("text").cast("long")) \
        .withColumn("edited", edited)
    rows = with_fingerprint(rows, "edited", "edited_fingerprint")
    rows = rows.withColumns({"near_edited": likeness(F.col("fingerprint"), F.col("edited_fingerprint")),
                             "near_next": likeness(F.col("fingerprint"), F.col("next_fingerprint"))})
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       *[to_text(F.col(c)).alias(c) for c in ("fingerprint", "edited_fingerprint")],
                       "near_edited", "near_next")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprint_edits(tables.read_documents(spark, data_dir))
