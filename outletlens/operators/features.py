"""The scaled numeric feature matrix, its fitted state, and applying a saved state.

Fitting is a pair of single-pass aggregates (skewness, then means and
population deviations after the log step) plus the distinct levels of three
category columns. The state is a small table; applying it is one projection,
so new or changed outlets are transformed without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens import presets

@dataclass(frozen=True)
class FeatureState:
    """What ``build_feature_matrix`` learned: logged columns, moments and category levels."""

    measures: tuple[str, ...]
    logged: tuple[str, ...]
    means: dict[str, float | None]
    deviations: dict[str, float | None]
    levels: dict[str, tuple[str | None, ...]]  # all levels per category, null first, ascending

    def feature_names(self) -> list[str]:
        names = list(self.measures)
        for c in presets.CATEGORIES:
            names += [f"{c}_{'None' if v is None else v}" for v in self.levels[c][1:]]
        return names


def complete_rows(cleaned: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Cleaned rows whose measures are all present (the rows the matrix is fitted on)."""
    measures = measures or presets.MEASURES
    cond = F.lit(True)
    for m in measures:
        cond = cond & F.col(m).isNotNull() & ~F.isnan(F.col(m).cast("double"))
    return cleaned.where(cond)


def skewness_table(rows: DataFrame, candidates: list[str] | None = None) -> DataFrame:
    """Population skewness per log candidate and whether it is logged (|skew| > 1)."""
    candidates = candidates or presets.LOG_CANDIDATES
    agg = rows.agg(*[F.skewness(F.col(c).cast("double")).alias(c) for c in candidates])
    long = agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("skewness")) for c in candidates
    ])))
    sk = F.when(F.isnan("skewness"), F.lit(None).cast("double")).otherwise(F.col("skewness"))
    return long.select("column_name", sk.alias("skewness"),
                       F.coalesce(F.abs(sk) > F.lit(presets.SKEW_LIMIT), F.lit(False)).alias("logged"))


def _logged_value(name: str, logged: tuple[str, ...]) -> Column:
    x = F.col(name).cast("double")
    return F.log1p(x) if name in logged else x


def fit_feature_state(rows: DataFrame) -> FeatureState:
    """Fit the state on complete rows: skewness, then moments after the log step, then levels."""
    measures = tuple(presets.MEASURES)
    sk = skewness_table(rows).collect()
    logged = tuple(r["column_name"] for r in sk if r["logged"])
    moment_row = rows.agg(
        *[F.avg(_logged_value(m, logged)).alias(f"m{i}") for i, m in enumerate(measures)],
        *[F.stddev_pop(_logged_value(m, logged)).alias(f"s{i}") for i, m in enumerate(measures)],
    ).collect()[0]
    means = {m: moment_row[f"m{i}"] for i, m in enumerate(measures)}
    devs = {m: moment_row[f"s{i}"] for i, m in enumerate(measures)}
    levels = {}
    for c in presets.CATEGORIES:
        values = [r[c] for r in rows.select(c).distinct().collect()]
        levels[c] = tuple([None] * (None in values) + sorted(v for v in values if v is not None))
    return FeatureState(measures, logged, means, devs, levels)


def feature_columns(state: FeatureState) -> list[Column]:
    """Scaled measures in input order, then one indicator per kept level."""
    cols = []
    for m in state.measures:
        mean, dev = state.means[m], state.deviations[m]
        x = _logged_value(m, state.logged)
        if mean is None or dev is None or dev == 0:
            cols.append(F.lit(0.0))
        else:
            cols.append((x - F.lit(mean)) / F.lit(dev))
    for c in presets.CATEGORIES:
        for v in state.levels[c][1:]:
            hit = F.col(c).isNull() if v is None else F.coalesce(F.col(c) == F.lit(v), F.lit(False))
            cols.append(F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)))
    return cols


def apply_feature_state(cleaned: DataFrame, state: FeatureState) -> DataFrame:
    """Matrix rows (restaurantid, features) for complete outlets, with no statistic recomputed."""
    rows = complete_rows(cleaned, list(state.measures))
    return rows.select(F.col(presets.KEY).cast("long").alias(presets.KEY),
                       F.array(*feature_columns(state)).alias("features"))


# -- the state as a table ---------------------------------------------------------------

STATE_SCHEMA = ("source_column string, level string, kind string, position int, logged boolean, "
                "mean double, deviation double")


def state_table(spark: SparkSession, state: FeatureState) -> DataFrame:
    """The fitted state as rows: one per measure, one per category level (null first level kept, unpositioned)."""
    rows = []
    for i, m in enumerate(state.measures):
        rows.append((m, None, "measure", i + 1, m in state.logged, state.means[m], state.deviations[m]))
    pos = len(state.measures)
    for c in presets.CATEGORIES:
        for j, v in enumerate(state.levels[c]):
            if j == 0:
                rows.append((c, v, "indicator", None, False, None, None))
            else:
                pos += 1
                rows.append((c, v, "indicator", pos, False, None, None))
    return spark.createDataFrame(rows, STATE_SCHEMA)


def state_from_table(table: DataFrame) -> FeatureState:
    """Read a saved state back (the state table is small: measures plus category levels)."""
    rows = table.collect()
    measures = sorted((r for r in rows if r["kind"] == "measure"), key=lambda r: r["position"])
    levels: dict[str, list[tuple[int, str | None]]] = {c: [] for c in presets.CATEGORIES}
    for r in rows:
        if r["kind"] == "indicator":
            levels[r["source_column"]].append((-1 if r["position"] is None else r["position"], r["level"]))
    return FeatureState(
        measures=tuple(r["source_column"] for r in measures),
        logged=tuple(r["source_column"] for r in measures if r["logged"]),
        means={r["source_column"]: r["mean"] for r in measures},
        deviations={r["source_column"]: r["deviation"] for r in measures},
        levels={c: tuple(v for _, v in sorted(levels[c], key=lambda t: t[0])) for c in presets.CATEGORIES},
    )
