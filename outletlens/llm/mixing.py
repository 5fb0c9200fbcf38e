"""Mix sources to target weights along a curriculum that changes over training.

Every source has a target number of words and a weight schedule over training time (0 to 1). The integral
of the schedule, scaled to the target, is the source's cumulative demand. Documents of a source queue in a random but fixed
order, which repeats while the demand lasts; a copy that starts after w words of its source is due when the demand
reaches w, so inverting the demand gives its training position. The copies whose middle is due before training ends
are taken. Sorting them by position interleaves the sources as scheduled, and what the mix takes of a document is
counted in that sequence.

Only DataFrame functions are used. The queue of a source is cut into hash ranges, so that one source can
hold most of the corpus without meeting in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.functions.ordering import global_positions
from outletlens.llm import tables
from outletlens.session import cut_lineage

WEIGHT_CYCLE = 3  # sources weigh 1, 2, 3, 1, 2, 3, ... in order of their names
MAX_REPEATS = 3
QUEUE_RANGES = 4096
TUNING_STEPS = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, source_size, weight and target: all words shared by weight, none above its limit.

    The excess of sources above ``max_repeats`` times their size goes to the others by weight. The
    share per unit of weight only rises, and each step limits at least one more source, so the loop ends.
    """
    sources = global_positions(sized.groupBy("source").agg(F.sum("size").alias("source_size")), [("source", True)]) \
        .withColumn("weight", (F.col("position") - 1) % WEIGHT_CYCLE + 1).drop("position")
    sources = cut_lineage(sources)
    limit = F.col("source_size") * max_repeats
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (total or 0) / (weights or 1)
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        taken, free = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        share = ((total or 0) - (taken or 0)) / free if free else level
        if share <= level:
            break
        level = share
    return sources.withColumn("target", F.least(limit.cast("double"), F.lit(float(level)) * F.col("weight")))


def _due(share: Column, slope: Column) -> Column:
    """When a source has given this share of its target: up to 1 within training, above 1 if never.

    The schedule 1 + slope (2t - 1) has the integral t + slope (t^2 - t); this is its inverse.
    """
    within = F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))
    b = 1 - slope
    due = F.when(slope == 0, within).otherwise((F.sqrt(b * b + 4 * slope * within) - b) / (2 * slope))
    return F.when(share > 1, share).otherwise(F.least(due, F.lit(1.0)))


def mix_sources(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The training sequence, told by document: how often each is taken, when, and at which places.

    Returns doc_id, text_key (a hash of the text), source, size (words), source_size, target, taken (words, repeats counted), positions (one
    training time per copy) and places (each copy's number in the sequence, from 1), one row per input row. Heavier sources grow over training, lighter ones fade.
    Documents are taken whole. Null and blank texts have no words and are never taken; a null source
    is a source of its own, last in order. Rows that repeat a doc_id count each. Other columns of ``docs`` are ignored.
    """
    order = ["key", "doc_id", "size"]
    sized = cut_lineage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("text_key"))
        .withColumn("key", F.xxhash64("doc_id", "text_key"))
        .withColumn("range", F.shiftright("key", 52)))
    targets = cut_lineage(source_targets(sized, max_repeats))

    def beside(frame: DataFrame, side: DataFrame, *also: str) -> DataFrame:
        """Join on the source, where null equals null."""
        side = side.withColumnsRenamed({c: f"_{c}" for c in ("source", *also)})
        on = F.col("source").eqNullSafe(F.col("_source"))
        for c in also:
            on &= F.col(c) == F.col(f"_{c}")
        return frame.join(side, on, "left").drop("_source", *(f"_{c}" for c in also))

    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("source", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    queued = beside(sized.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0))), ranges, "range")
    queued = beside(queued, targets).withColumn("start", F.col("start") + F.col("ahead"))

    def when_due(words: Column) -> Column:
        """When each copy's word is due, which lies ``words`` into its pass over the source."""
        return F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda i: _due(
            (words + i * F.col("source_size")) / F.greatest("target", F.lit(1e-9)), F.col("slope")))

    queued = queued.withColumn("slope", (F.col("weight") - 2) / 2)
    in_time = F.size(F.filter(when_due(F.col("start") + F.col("size") / 2), lambda due: due <= 1))
    queued = cut_lineage(queued.withColumn("copies", F.when(F.col("size") == 0, 0).otherwise(in_time).cast("long"))
                         .drop("ahead", "range", "weight"))
    queued = _tune(queued, beside, max_repeats).withColumn("due", when_due(F.col("start")))

    row = ["doc_id", "text_key", "source", "size", "source_size", "target"]
    copies = queued.select(*row, "key", "start", F.explode(F.expr("slice(due, 1, int(copies))")).alias("due")) \
        .withColumn("position", F.least("due", F.lit(1.0))).drop("due")
    sequence = global_positions(copies, [("position", True), ("key", True), ("start", True)], "place")
    # Where a document's words start in its source tells rows with the same text and doc_id apart.
    taken = sequence.groupBy(*row, "key", "start").agg(
        F.sum("size").alias("taken"), F.sort_array(F.collect_list(F.struct("place", "position"))).alias("copies")) \
        .select(*row, "taken", F.col("copies.position").alias("positions"), F.col("copies.place").alias("places"))
    return taken.unionByName(queued.where("copies = 0").select(
        *row, F.lit(0).cast("long").alias("taken"), F.array().cast("array<double>").alias("positions"),
        F.array().cast("array<bigint>").alias("places")))


def _tune(queued: DataFrame, beside, max_repeats: int) -> DataFrame:
    """Take or leave one more document per source and step: the one that brings it nearest to its target."""
    for _ in range(TUNING_STEPS):
        gaps = queued.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
        sign = F.when(F.col("gap") > 0, 1).otherwise(-1)
        able = F.when(F.col("gap") > 0, F.col("copies") < max_repeats).otherwise(F.col("copies") > 0)
        rest = F.abs(F.abs("gap") - F.col("size"))
        best = beside(queued, gaps).where(able & (F.col("size") > 0) & (rest < F.abs("gap"))) \
            .groupBy("source").agg(F.min(F.struct(rest.alias("rest"), "key", "doc_id", "start", sign.alias("sign")))
                                   .alias("best")).select("source", "best")
        chosen = (F.col("start") == F.col("best.start")) & (F.col("key") == F.col("best.key")) & (F.col("size") > 0)
        queued = beside(queued, best).withColumn(
            "copies", F.col("copies") + F.when(chosen, F.col("best.sign")).otherwise(0)).drop("best")
        queued = cut_lineage(queued)
    return queued


def curriculum(docs: DataFrame) -> DataFrame:
    """The training sequence: all columns of the documents taken, once per copy, in the order of the mix.

    Rows that repeat a doc_id and its text each take the copies of one of them.
    """
    plan = mix_sources(docs).groupBy(F.xxhash64("doc_id", "text_key").alias("key"), "text_key") \
        .agg(F.sort_array(F.collect_list("places")).alias("repeats")).where("exists(repeats, x -> size(x) > 0)")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key")) \
        .withColumn("key", F.xxhash64(F.col("row.doc_id").cast("long"), "text_key"))
    taken = rows.join(plan, ["key", "text_key"])
    number = F.row_number().over(Window.partitionBy("key", "text_key").orderBy("key"))
    numbered = taken.where("size(repeats) = 1").withColumn("number", F.lit(1)) \
        .union(taken.where("size(repeats) > 1").withColumn("number", number))  # only repeated rows are shuffled for it
    return numbered.select("row", F.explode(F.col("repeats")[F.col("number") - 1]).alias("place")) \
        .orderBy("place").select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, and where they stand in the training sequence."""
    return mix_sources(tables.read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "positions", "places")
