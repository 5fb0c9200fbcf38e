"""What past months say about the growth index and the recommended actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens import presets
from outletlens.functions.ordering import mean_ranks
from outletlens.functions.quantiles import exact_quantiles
from outletlens.functions.stats import round_half_even
from outletlens.operators import actions, cleaning, kpis, scoring
from outletlens.session import cut_lineage

KEY = presets.KEY
HORIZONS = (1, 3, 6)  # months
ALL_BANDS = "All"


def profit_changes(scores: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """How each outlet's profit changed some calendar months after each scored month, as far as both months are known.

    Returns one row for the band of the earlier month and one for all bands: horizon_months, gpi_band, gpi_score and change.
    """
    known = scores.where("total_net_profit is not null")
    later = known.select(KEY, "as_of", F.col("total_net_profit").alias("later_profit"))
    earlier = known.withColumn("horizon_months", F.explode(F.array(*map(F.lit, horizons)))).select(
        KEY, "horizon_months", F.add_months("as_of", F.col("horizon_months")).alias("as_of"), "gpi_score", "gpi_band",
        "total_net_profit")
    change = round_half_even(F.col("later_profit") - F.col("total_net_profit"), 2)
    return earlier.join(later, [KEY, "as_of"]).select(
        "horizon_months", F.explode(F.array("gpi_band", F.lit(ALL_BANDS))).alias("gpi_band"), "gpi_score", change.alias("change"))


def growth_index_backtest(scores: DataFrame) -> DataFrame:
    """Profit change by horizon and band, and its rank correlation with the score (null where either is constant)."""
    groups = ["horizon_months", "gpi_band"]
    pairs = cut_lineage(profit_changes(scores))
    ranked = pairs.join(mean_ranks(pairs, groups, "gpi_score", "score_rank"), [*groups, "gpi_score"]) \
        .join(mean_ranks(pairs, groups, "change", "change_rank"), [*groups, "change"])
    varied = (F.min("score_rank") < F.max("score_rank")) & (F.min("change_rank") < F.max("change_rank"))
    summary = ranked.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("change").alias("avg_profit_change"),
        F.avg((F.col("change") > 0).cast("double")).alias("improved_share"),
        F.when(varied, F.corr("score_rank", "change_rank")).alias("score_correlation"))
    medians = exact_quantiles(pairs, [("median_profit_change", "change", 0.5)], groups)
    return summary.join(medians, groups).select(*groups, "pairs", "avg_profit_change", "median_profit_change", "improved_share",
                                                "score_correlation")


def recommendation_confidence(parsed: DataFrame, final: DataFrame, bounds: dict[str, float | None]) -> DataFrame:
    """How many of an outlet's earlier months lead to its current action, by today's percentiles, means and archetypes.

    ``final`` has the current actions, and ``bounds`` the percentiles behind them.
    """
    months = cut_lineage(cleaning.current_rows(parsed, group_cols=["as_of"]))
    featured = kpis.operating_kpis(months, frozen=kpis.quality_statistics(final))
    current = final.select(KEY, F.col("as_of").alias("latest"), "cluster_label_name",
                           F.col("strategy_recommendation").alias("current_action"))
    past = scoring.growth_index(featured, bounds).join(current, KEY).where(F.col("as_of") < F.col("latest"))
    thresholds = {name: bounds[name] for name, _, _ in presets.ACTION_THRESHOLDS}
    agrees = F.col("strategy_recommendation") == F.col("current_action")
    counts = actions.recommend(past, thresholds).groupBy(KEY).agg(
        F.count(F.lit(1)).cast("int").alias("earlier_months"), F.count_if(agrees).cast("int").alias("agreeing_months"))
    earlier, agreeing = (F.coalesce(c, F.lit(0)) for c in ("earlier_months", "agreeing_months"))
    return final.select(KEY, "strategy_recommendation").join(counts, KEY, "left").select(
        KEY, "strategy_recommendation", earlier.alias("earlier_months"), agreeing.alias("agreeing_months"),
        F.try_divide(F.col("agreeing_months"), F.col("earlier_months")).alias("confidence"))
