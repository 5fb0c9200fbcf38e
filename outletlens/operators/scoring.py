"""Growth Potential Index: robust normalisation, weighted score, band and dense rank.

All percentiles the index and the action rules need are computed in one shared
pass (``portfolio_bounds``); applying them is a single projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletlens import presets
from outletlens.functions.quantiles import exact_quantile_values, exact_quantiles
from outletlens.functions.stats import round_half_even

NEUTRAL = 0.5


def _q_name(kpi: str, p: float) -> str:
    return f"{kpi}__p{int(round(p * 100)):02d}"


def gpi_quantile_specs() -> list[tuple[str, str, float]]:
    specs = []
    for _, kpi, transform, _ in presets.GPI_COMPONENTS:
        specs.append((_q_name(kpi, presets.GPI_LOWER_Q), kpi, presets.GPI_LOWER_Q))
        if transform == "balanced":
            specs.append((_q_name(kpi, presets.GPI_TARGET_Q), kpi, presets.GPI_TARGET_Q))
        specs.append((_q_name(kpi, presets.GPI_UPPER_Q), kpi, presets.GPI_UPPER_Q))
    return specs


def threshold_specs() -> list[tuple[str, str, float]]:
    return [(name, kpi, p) for name, kpi, p in presets.ACTION_THRESHOLDS]


def portfolio_bounds(featured: DataFrame, approximate: bool = False,
                     relative_error: float = 1e-3) -> dict[str, float | None]:
    """Every percentile of the index and of the action rules, from one shared computation.

    ``approximate=True`` uses ``percentile_approx`` (a value of the column whose
    rank is within ``relative_error * n`` of the exact one) instead of exact
    interpolated percentiles.
    """
    specs = gpi_quantile_specs() + threshold_specs()
    if not approximate:
        return exact_quantile_values(featured, specs)
    accuracy = int(1.0 / relative_error)
    by_col: dict[str, list[tuple[str, float]]] = {}
    for name, col, p in specs:
        by_col.setdefault(col, []).append((name, p))
    exprs = []
    for col, items in by_col.items():
        x = F.col(col).cast("double")
        exprs.append(F.percentile_approx(F.when(~F.isnan(x), x), [p for _, p in items], accuracy).alias(col))
    row = featured.agg(*exprs).collect()[0]
    out: dict[str, float | None] = {}
    for col, items in by_col.items():
        vals = row[col]
        for j, (name, _) in enumerate(items):
            out[name] = None if vals is None else vals[j]
    return out


def _degenerate(lo: float | None, hi: float | None) -> bool:
    return lo is None or hi is None or abs(hi - lo) <= 1e-8 + 1e-5 * abs(lo)


def _norm(x: Column, transform: str, lo: float | None, t: float | None, hi: float | None) -> Column:
    if _degenerate(lo, hi):
        return F.lit(NEUTRAL)
    clipped = F.least(F.greatest(x, F.lit(lo)), F.lit(hi))
    if transform == "balanced":
        denom = max(abs(t - lo), abs(hi - t))
        if denom <= 1e-8:
            return F.lit(NEUTRAL)
        value = F.least(F.greatest(F.lit(1.0) - F.abs(clipped - F.lit(t)) / F.lit(denom), F.lit(0.0)),
                        F.lit(1.0))
    else:
        value = (clipped - F.lit(lo)) / F.lit(hi - lo)
        if transform == "minmax_inverted":
            value = F.lit(1.0) - value
    return F.when(x.isNull() | F.isnan(x), F.lit(NEUTRAL)).otherwise(value)


def growth_band(score: Column) -> Column:
    return (F.when(score >= presets.BAND_HIGH_FROM, F.lit(presets.BAND_HIGH))
            .when(score >= presets.BAND_MODERATE_FROM, F.lit(presets.BAND_MODERATE))
            .otherwise(F.lit(presets.BAND_CAUTION)))


def _norm_columns(x: Column, transform: str, lo: Column, t: Column | None, hi: Column) -> Column:
    """The same normalisation with bounds held in columns (one set per group)."""
    degenerate = lo.isNull() | hi.isNull() | (F.abs(hi - lo) <= F.lit(1e-8) + F.lit(1e-5) * F.abs(lo))
    clipped = F.least(F.greatest(x, lo), hi)
    if transform == "balanced":
        denom = F.greatest(F.abs(t - lo), F.abs(hi - t))
        value = F.least(F.greatest(F.lit(1.0) - F.abs(clipped - t) / denom, F.lit(0.0)), F.lit(1.0))
        degenerate = degenerate | (denom <= F.lit(1e-8))
    else:
        value = (clipped - lo) / (hi - lo)
        if transform == "minmax_inverted":
            value = F.lit(1.0) - value
    return F.when(degenerate | x.isNull() | F.isnan(x), F.lit(NEUTRAL)).otherwise(value)


def _weighted_score(df: DataFrame, norms: dict[str, Column]) -> DataFrame:
    with_norms = df.withColumns(norms)
    weighted = None
    for out, _, _, w in presets.GPI_COMPONENTS:
        term = F.lit(w) * F.col(out)
        weighted = term if weighted is None else weighted + term
    raw = weighted * F.lit(100.0)
    score = round_half_even(F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)), 2)
    return with_norms.withColumn("gpi_score", score).withColumn("gpi_band", growth_band(F.col("gpi_score")))


def growth_index(featured: DataFrame, bounds: dict[str, float | None]) -> DataFrame:
    """Add the seven normalised components, ``gpi_score`` and ``gpi_band`` (one set of bounds)."""
    norms = {}
    for out, kpi, transform, _ in presets.GPI_COMPONENTS:
        lo = bounds[_q_name(kpi, presets.GPI_LOWER_Q)]
        hi = bounds[_q_name(kpi, presets.GPI_UPPER_Q)]
        t = bounds.get(_q_name(kpi, presets.GPI_TARGET_Q))
        norms[out] = _norm(F.col(kpi).cast("double"), transform, lo, t, hi)
    return _weighted_score(featured, norms)


def growth_index_grouped(featured: DataFrame, group_cols: list[str], max_broadcast_groups: int = 100_000
                         ) -> DataFrame:
    """The index computed separately within each group (every percentile taken over the group only).

    The per-group bounds are one row per group; they are broadcast when the
    group count is within ``max_broadcast_groups`` and shuffle-joined otherwise.
    """
    bounds = exact_quantiles(featured, gpi_quantile_specs(), group_cols)
    n_groups = bounds.count()
    right = F.broadcast(bounds) if n_groups <= max_broadcast_groups else bounds
    joined = featured.join(right, on=group_cols, how="left")
    norms = {}
    for out, kpi, transform, _ in presets.GPI_COMPONENTS:
        lo = F.col(_q_name(kpi, presets.GPI_LOWER_Q))
        hi = F.col(_q_name(kpi, presets.GPI_UPPER_Q))
        t = F.col(_q_name(kpi, presets.GPI_TARGET_Q)) if transform == "balanced" else None
        norms[out] = _norm_columns(F.col(kpi).cast("double"), transform, lo, t, hi)
    scored = _weighted_score(joined, norms)
    return scored.select(*featured.columns, *norms.keys(), "gpi_score", "gpi_band")


def dense_score_rank(scored: DataFrame, score_col: str = "gpi_score", rank_col: str = "gpi_rank") -> DataFrame:
    """Dense rank of the score, highest first, without a global window over all rows.

    The distinct scores are ranked instead (a score has 2 decimals in [0, 100],
    so there are at most 10,001 of them) and joined back by broadcast.
    """
    distinct = scored.select(score_col).where(F.col(score_col).isNotNull()).distinct()
    ranks = distinct.select(
        score_col, F.dense_rank().over(Window.orderBy(F.col(score_col).desc())).cast("int").alias(rank_col)
    )
    return scored.join(F.broadcast(ranks), on=score_col, how="left")


def score_table(featured: DataFrame, bounds: dict[str, float | None]) -> DataFrame:
    """The scored table: featured columns, components, score, band and dense rank."""
    scored = dense_score_rank(growth_index(featured, bounds))
    return scored.select(*featured.columns, *[c for c, _, _, _ in presets.GPI_COMPONENTS],
                         "gpi_score", "gpi_band", "gpi_rank")
