"""Cleaning and audits of the raw monthly feed.

The feed holds many lines per outlet: one per month, plus corrections,
re-sent files and late lines. One flagship outlet can hold a large share of
all lines, so every step here either aggregates with map-side partial
aggregation (``max_by``, ``count``) or shuffles on keys that include the line
identity, never by outlet alone into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens import presets
from outletlens.functions import parsing
from outletlens.session import cut_lineage

LINE_ORDER = ["as_of", "loaded_at", "batch_id", "line_no"]
# An outlet with more lines than this has them spread over several tasks.
MANY_LINES = 100_000
LINE_SPREAD = 16
CLEANED_COLUMNS = [presets.KEY, *presets.TEXT_COLUMNS, *presets.MEASURES, "as_of", "source_id"]


# -- headers ---------------------------------------------------------------

def standardize_headers(headers: DataFrame) -> DataFrame:
    """Map each feed's raw header texts to standard names and flag collisions and mismatches."""
    expected = F.element_at(F.array(*[F.lit(c) for c in presets.FEED_COLUMNS]), F.col("position").cast("int"))
    std = headers.select(
        F.col("header_id").cast("long").alias("header_id"),
        F.col("source_id").cast("int").alias("source_id"),
        F.col("position").cast("int").alias("position"),
        parsing.standard_column_name(F.col("header_text")).alias("standard_name"),
    )
    w = Window.partitionBy("source_id", "standard_name")
    return std.select(
        "header_id", "source_id", "position", "standard_name",
        (F.count(F.lit(1)).over(w) > 1).alias("collides"),
        F.when((F.col("position") >= 1) & (F.col("position") <= len(presets.FEED_COLUMNS)), expected)
        .alias("expected_name"),
    ).withColumn("matches", F.coalesce(F.col("standard_name") == F.col("expected_name"), F.lit(False)))


# -- parsing ---------------------------------------------------------------

def parse_lines(raw: DataFrame) -> DataFrame:
    """Type every feed line, keeping every line, and count the unparsable measure cells."""
    keep = [
        F.col(presets.KEY).cast("long").alias(presets.KEY),
        F.col(presets.NAME).alias(presets.NAME),
        F.col("as_of").cast("date").alias("as_of"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
        F.col("batch_id").cast("long").alias("batch_id"),
        F.col("source_id").cast("int").alias("source_id"),
        F.col("line_no").cast("int").alias("line_no"),
    ]
    parsed = parsing.parse_text_columns(raw, presets.MEASURES, presets.CATEGORIES, keep)
    return parsed.select(presets.KEY, *presets.TEXT_COLUMNS, *presets.MEASURES, "as_of", "loaded_at",
                         "batch_id", "source_id", "line_no", "bad_cells")


def current_rows(parsed: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Keep, per outlet (and optional extra keys), the winning line.

    The winner has the latest as_of, then the latest loaded_at, the highest
    batch_id and the highest line_no. ``max_by`` aggregates map-side, so an
    outlet that was re-sent in every file costs no more than any other.
    """
    group_cols = group_cols or []
    payload = [c for c in CLEANED_COLUMNS if c not in (presets.KEY, *group_cols)]
    order = F.struct(*[F.col(c) for c in LINE_ORDER])
    picked = parsed.groupBy(presets.KEY, *group_cols).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), order).alias("w")
    )
    return picked.select(presets.KEY, *group_cols, *[F.col(f"w.{c}").alias(c) for c in payload]) \
        .select(*CLEANED_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines with at least one measure cell that could not be parsed."""
    return parsed.where(F.col("bad_cells") > 0)


# -- audits ----------------------------------------------------------------

def measure_quality_audit(cleaned: DataFrame) -> DataFrame:
    """Missing values per text and measure column of the cleaned table, 29 rows always."""
    audited = presets.TEXT_COLUMNS + presets.MEASURES
    agg = cleaned.agg(
        F.count(F.lit(1)).alias("outlets"),
        *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(audited)],
    )
    long = agg.select(
        "outlets",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
            for i, c in enumerate(audited)
        ])),
    )
    return long.select(
        "column_name",
        F.col("missing").cast("long").alias("missing"),
        F.col("outlets").cast("long").alias("outlets"),
        F.try_divide(F.col("missing").cast("double"), F.col("outlets").cast("double")).alias("missing_share"),
    )


def rate_range_audit(cleaned: DataFrame) -> DataFrame:
    """Per feed and rate column: range and whether the feed sends fractions or percentages."""
    agg = cleaned.groupBy("source_id").agg(
        *[F.min(c).alias(f"lo{i}") for i, c in enumerate(presets.RATE_COLUMNS)],
        *[F.max(c).alias(f"hi{i}") for i, c in enumerate(presets.RATE_COLUMNS)],
    )
    long = agg.select(
        "source_id",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("min_value"),
                     F.col(f"hi{i}").alias("max_value"))
            for i, c in enumerate(presets.RATE_COLUMNS)
        ])),
    )
    hi = F.col("max_value")
    verdict = (F.when(hi.isNull(), F.lit("no values"))
               .when(hi <= 1, F.lit("decimal"))
               .when(hi <= 100, F.lit("percent"))
               .otherwise(F.lit("unexpected")))
    return long.select(F.col("source_id").cast("int"), "column_name", "min_value", "max_value",
                       verdict.alias("verdict"))


def distinct_lines(raw: DataFrame, cols: list[str]) -> DataFrame:
    """One row per line identity (batch_id, line_no); repeated lines are identical."""
    return raw.select(*cols).dropDuplicates(["batch_id", "line_no"])


def month_corrections(raw: DataFrame) -> DataFrame:
    """Outlet-months sent more than once with different lines, and the winning line."""
    lines = distinct_lines(raw, [presets.KEY, "as_of", "batch_id", "line_no", "loaded_at", "source_id"])
    order = F.struct("loaded_at", "batch_id", "line_no")
    grouped = lines.groupBy(presets.KEY, "as_of").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("source_id").alias("sources"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.max_by(F.struct("batch_id", "line_no"), order).alias("w"),
    )
    return grouped.where(F.col("versions") >= 2).select(
        F.col(presets.KEY).cast("long"), "as_of",
        F.col("versions").cast("long"), F.col("sources").cast("long"),
        "first_loaded_at", "last_loaded_at",
        F.col("w.batch_id").cast("long").alias("winner_batch_id"),
        F.col("w.line_no").cast("int").alias("winner_line_no"),
    )


def late_feed_lines(raw: DataFrame) -> DataFrame:
    """Lines that arrived after a newer month of the same outlet had already arrived.

    Per outlet the months are summarised first (earliest arrival per month, at
    most one row per outlet-month), packed into one small sorted array per
    outlet, and joined back to the lines. The per-line test is then an array
    expression, so no outlet's lines are ever paired with each other. An outlet
    may hold a tenth of all lines. The lines of one with more than ``MANY_LINES``
    are spread over ``LINE_SPREAD`` tasks, each with a copy of the array.
    """
    lines = raw.select(presets.KEY, "as_of", "loaded_at", "batch_id", "line_no")
    months = lines.groupBy(presets.KEY, "as_of").agg(F.min("loaded_at").alias("first_loaded"),
                                                     F.count(F.lit(1)).alias("lines"))
    packed = cut_lineage(months.groupBy(presets.KEY).agg(
        F.sort_array(F.collect_list(F.struct("as_of", "first_loaded"))).alias("months"),
        (F.sum("lines") > MANY_LINES).alias("many")))
    copies = packed.select(presets.KEY, "months", F.explode(
        F.sequence(F.lit(0), F.when(F.col("many"), F.lit(LINE_SPREAD - 1)).otherwise(F.lit(0)))).alias("spread"))
    # There are at most as many such outlets as the feed has times MANY_LINES lines.
    spread = F.when(F.col("many"), F.pmod(F.xxhash64("batch_id", "line_no"), F.lit(LINE_SPREAD))).otherwise(F.lit(0))
    joined = lines.join(F.broadcast(packed.where("many").select(presets.KEY, "many")), presets.KEY, "left") \
        .withColumn("spread", spread.cast("int")).join(copies, on=[presets.KEY, "spread"], how="inner")
    later = F.filter("months", lambda m: m["as_of"] > F.col("as_of"))
    earlier_arrived = F.filter(later, lambda m: m["first_loaded"] < F.col("loaded_at"))
    flagged = joined.select(
        presets.KEY, "as_of", "loaded_at", "batch_id", "line_no",
        F.array_max(F.transform(earlier_arrived, lambda m: m["as_of"])).alias("newer_as_of"),
        F.array_min(F.transform(later, lambda m: m["first_loaded"])).alias("first_newer_loaded"),
    ).where(F.col("newer_as_of").isNotNull())
    lag = F.floor((F.unix_micros("loaded_at") - F.unix_micros("first_newer_loaded")) / F.lit(86_400_000_000))
    return flagged.dropDuplicates(["batch_id", "line_no"]).select(
        F.col("batch_id").cast("long"), F.col("line_no").cast("int"), F.col(presets.KEY).cast("long"),
        "as_of", "loaded_at", "newer_as_of", lag.cast("int").alias("lag_days"),
    )


def labelling_alignment_audit(cohorts: DataFrame, outlets: DataFrame) -> DataFrame:
    """Per stored labelling: coverage of the cleaned outlets, orphans, repeats, conflicts, clusters."""
    ids = outlets.select(presets.KEY).distinct().withColumn("known", F.lit(True))
    per_id = cohorts.groupBy("labelling", presets.KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cluster").alias("n_clusters"),
    )
    distinct_rows = cohorts.distinct().groupBy("labelling").agg(F.count(F.lit(1)).alias("distinct_rows"))
    marked = per_id.join(ids, on=presets.KEY, how="left")
    summary = marked.groupBy("labelling").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.col("known").isNotNull()).alias("covered"),
        F.count_if(F.col("known").isNull()).alias("orphans"),
        F.sum("rows").alias("rows"),
        F.count_if(F.col("n_clusters") > 1).alias("conflicting_ids"),
    )
    covered_clusters = cohorts.join(ids, on=presets.KEY, how="inner") \
        .groupBy("labelling").agg(F.count_distinct("cluster").alias("clusters"))
    n_outlets = ids.count()
    out = summary.join(distinct_rows, "labelling", "left").join(covered_clusters, "labelling", "left")
    unlabelled = F.lit(n_outlets) - F.col("covered")
    clusters = F.coalesce(F.col("clusters"), F.lit(0))
    return out.select(
        "labelling",
        F.col("labelled").cast("long"),
        F.col("covered").cast("long"),
        unlabelled.cast("long").alias("unlabelled"),
        F.col("orphans").cast("long"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.col("conflicting_ids").cast("long"),
        clusters.cast("long").alias("clusters"),
        ((unlabelled == 0) & (F.col("conflicting_ids") == 0) & (clusters >= 2)).alias("usable"),
    )
