"""Exact, linearly interpolated percentiles that scale past one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one buffer, so a global percentile over a very large table ends in one task
holding the whole column. Here the work is split in two passes:

1. ``percentile_approx`` (a mergeable GK sketch with map-side partial
   aggregation) gives, for each requested percentile, a narrow bracket of
   values that must hold the two order statistics around the exact rank.
2. The values below each bracket are counted, and the values inside it (a few
   per ten thousand rows, counted per distinct value so that ties cost nothing)
   reach the final step, a small window that reads off the order statistics.

If a bracket ever misses its ranks, that percentile is computed again with a
wider one, at last from the minimum to the maximum, so the answer is always exact.

The interpolation is ``v[lo] + (v[hi] - v[lo]) * (pos - lo)`` with
``pos = (n - 1) * p``, the linear method of NumPy and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rank error of the sketch, as a fraction of the row count.
DEFAULT_RELATIVE_ERROR = 1e-4
# How many sketch errors the bracket reaches on each side, and how much further after a miss.
BRACKET_WIDTH = 3.0
WIDEN = 30.0
# Above this many groups the bracket table is shuffle-joined instead of broadcast.
MAX_BROADCAST_GROUPS = 200_000

QuantileSpec = tuple[str, str, float]  # (output name, column, percentile in [0, 1])


def _bracket_points(p: float, reach: float) -> tuple[float, float]:
    return max(0.0, p - reach), min(1.0, p + reach)


def exact_quantiles(
    df: DataFrame,
    specs: Sequence[QuantileSpec],
    group_cols: Sequence[str] = (),
    relative_error: float = DEFAULT_RELATIVE_ERROR,
    bracket_width: float = BRACKET_WIDTH,
    _as_dict: bool = False,
) -> DataFrame:
    """Exact percentiles of several columns, optionally per group.

    Returns one row per group with one double column per spec name (null when
    the column has no non-null, non-NaN value in the group).
    """
    group_cols = list(group_cols)
    columns = sorted({c for _, c, _ in specs})
    accuracy = int(math.ceil(1.0 / relative_error))
    xs = {c: F.col(c).cast("double") for c in columns}
    valid = {c: xs[c].isNotNull() & ~F.isnan(xs[c]) for c in columns}

    # Pass 1: counts and one sketch per column giving every bracket of its specs.
    stat_exprs = []
    for c in columns:
        stat_exprs.append(F.count(F.when(valid[c], F.lit(1))).alias(f"n__{c}"))
    points: dict[str, list[float]] = {c: [] for c in columns}
    where: dict[int, tuple[str, int, int]] = {}
    for i, (_, c, p) in enumerate(specs):
        lo, hi = _bracket_points(p, bracket_width * relative_error)
        where[i] = (c, len(points[c]), len(points[c]) + 1)
        points[c] += [lo, hi]
    for j, c in enumerate(columns):
        stat_exprs.append(
            F.percentile_approx(F.when(valid[c], xs[c]), F.array(*[F.lit(v) for v in points[c]]), accuracy)
            .alias(f"sk__{j}")
        )
    base = df.select(*group_cols, *[F.when(valid[c], xs[c]).alias(c) for c in columns])
    sketches = base.groupBy(*group_cols).agg(*stat_exprs) if group_cols else base.agg(*stat_exprs)
    col_index = {c: j for j, c in enumerate(columns)}
    stats = sketches.select(
        *group_cols, *[F.col(f"n__{c}") for c in columns],
        *[F.array(F.col(f"sk__{col_index[c]}")[a], F.col(f"sk__{col_index[c]}")[b]).alias(f"b__{i}")
          for i, (c, a, b) in where.items()],
    )
    if group_cols:
        stats = stats.persist()

    # Per spec: target position and bracket.
    spec_rows = []
    for i, (_, c, p) in enumerate(specs):
        n = F.col(f"n__{c}")
        pos = (n - F.lit(1)).cast("double") * F.lit(float(p))
        spec_rows.append(
            F.struct(
                F.lit(i).alias("sid"),
                pos.alias("pos"),
                F.floor(pos).alias("r0"),
                F.ceil(pos).alias("r1"),
                F.col(f"b__{i}")[0].alias("lo"),
                F.col(f"b__{i}")[1].alias("hi"),
            )
        )
    brackets = stats.select(*group_cols, F.inline(F.array(*spec_rows)))

    # Pass 2: per spec, count the values below the bracket, and each distinct value inside it.
    wide_brackets = stats.select(
        *group_cols,
        *[F.col(f"b__{i}")[0].alias(f"lo__{i}") for i in range(len(specs))],
        *[F.col(f"b__{i}")[1].alias(f"hi__{i}") for i in range(len(specs))],
    )
    if not group_cols:
        # One group: the brackets are a handful of numbers, inlined as literals.
        lit_row = wide_brackets.collect()[0]
        lows = [lit_row[f"lo__{i}"] for i in range(len(specs))]
        highs = [lit_row[f"hi__{i}"] for i in range(len(specs))]
        lo_cols = [F.lit(v).cast("double") for v in lows]
        hi_cols = [F.lit(v).cast("double") for v in highs]
        joined = base
    else:
        # One bracket row per group; the group count is checked before broadcasting.
        n_groups = wide_brackets.count()
        right = F.broadcast(wide_brackets) if n_groups <= MAX_BROADCAST_GROUPS else wide_brackets
        joined = base.join(right, on=group_cols, how="inner")
        lo_cols = [F.col(f"lo__{i}") for i in range(len(specs))]
        hi_cols = [F.col(f"hi__{i}") for i in range(len(specs))]

    items, below = [], []
    for i, (_, c, _) in enumerate(specs):
        x = F.col(c)
        items.append(F.when((x >= lo_cols[i]) & (x <= hi_cols[i]), F.struct(F.lit(i).alias("sid"), x.alias("key"))))
        below.append(F.count_if(x < lo_cols[i]).alias(f"below__{i}"))
    inside = joined.select(*group_cols, F.explode(F.array_compact(F.array(*items))).alias("it")) \
        .groupBy(*group_cols, F.col("it.sid").alias("sid"), F.col("it.key").alias("key")) \
        .agg(F.count(F.lit(1)).alias("cnt"))
    # The count below a bracket goes ahead of its values, with a null key.
    counts = joined.groupBy(*group_cols).agg(*below).select(*group_cols, F.inline(F.array(*[
        F.struct(F.lit(i).alias("sid"), F.lit(None).cast("double").alias("key"), F.col(f"below__{i}").alias("cnt"))
        for i in range(len(specs))]))).where("cnt > 0").unionByName(inside)

    w = Window.partitionBy(*group_cols, "sid").orderBy(F.col("key").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("cum", F.sum("cnt").over(w)) \
        .join(brackets, on=[*group_cols, "sid"], how="inner")
    picked = ranked.groupBy(*group_cols, "sid").agg(
        F.first("pos").alias("pos"),
        F.first("r0").alias("r0"),
        F.first("r1").alias("r1"),
        F.coalesce(F.max(F.when(F.col("key").isNull(), F.col("cnt"))), F.lit(0)).alias("below"),
        F.max("cum").alias("total"),
        F.min(F.when(F.col("key").isNotNull() & (F.col("cum") > F.col("r0")), F.col("key"))).alias("v0"),
        F.min(F.when(F.col("key").isNotNull() & (F.col("cum") > F.col("r1")), F.col("key"))).alias("v1"),
    )
    ok = (F.col("below") <= F.col("r0")) & (F.col("total") > F.col("r1")) \
        & F.col("v0").isNotNull() & F.col("v1").isNotNull()
    value = F.col("v0") + (F.col("v1") - F.col("v0")) * (F.col("pos") - F.col("r0"))
    resolved = picked.select(*group_cols, "sid", F.when(ok, value).alias("value"), ok.alias("ok"))

    # A group whose column is empty has no row at all; its value is null.
    name_of = {i: name for i, (name, _, _) in enumerate(specs)}
    wider = max(bracket_width, 1.0) * WIDEN
    spark = df.sparkSession
    if not group_cols:
        # One row per spec: small enough to read on the driver.
        rows = resolved.collect()
        failed = {r["sid"] for r in rows if not r["ok"]}
        values = {name: None for name, _, _ in specs}
        for r in rows:
            values[name_of[r["sid"]]] = r["value"]
        if failed:
            values |= exact_quantiles(base, [specs[i] for i in sorted(failed)], (), relative_error, wider, _as_dict=True)
        if _as_dict:
            return values
        return spark.createDataFrame([tuple(values[name] for name, _, _ in specs)],
                                     ", ".join(f"`{name}` double" for name, _, _ in specs))

    resolved = resolved.persist()
    failed = {r["sid"] for r in resolved.where(~F.col("ok")).select("sid").distinct().collect()}
    long = resolved.select(*group_cols, "sid", "value")
    if failed:
        again = exact_quantiles(base, [specs[i] for i in sorted(failed)], group_cols, relative_error, wider)
        repaired = again.select(*group_cols, F.inline(F.array(*[
            F.struct(F.lit(i).alias("sid"), F.col(f"`{name_of[i]}`").alias("value")) for i in sorted(failed)
        ])))
        long = long.where(~F.col("sid").isin(*failed)).unionByName(repaired)
    wide = long.groupBy(*group_cols).pivot("sid", list(range(len(specs)))).agg(F.first("value"))
    wide = wide.select(*group_cols, *[F.col(str(i)).alias(name_of[i]) for i in range(len(specs))])
    groups = stats.select(*group_cols)
    return groups.join(wide, on=group_cols, how="left")


def exact_quantile_values(
    df: DataFrame, specs: Sequence[QuantileSpec], relative_error: float = DEFAULT_RELATIVE_ERROR
) -> dict[str, float | None]:
    """Global exact percentiles as a small dict on the driver."""
    return exact_quantiles(df, specs, (), relative_error, _as_dict=True)
