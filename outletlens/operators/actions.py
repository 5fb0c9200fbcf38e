"""Strategy actions: eleven ordered rules over band, archetype and KPI percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens import presets


def _lit(v: float | None) -> Column:
    return F.lit(v).cast("double")


def recommend(scored: DataFrame, thresholds: dict[str, float | None],
              archetype_col: str = "cluster_label_name") -> DataFrame:
    """Add ``strategy_recommendation`` and ``recommendation_reason``.

    The first matching rule wins. A comparison with a null value (or a null
    threshold) is false, so it never fires a rule. Archetype names compare
    exactly.
    """
    t = {k: _lit(v) for k, v in thresholds.items()}

    def true(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    cost, quality = F.col("cost_discipline_score"), F.col("revenue_quality_score")
    agg, mix = F.col("aggregator_dependence"), F.col("delivery_revenue_mix")
    instore, headroom = F.col("instore_reliance"), F.col("expansion_headroom")
    arch = F.col(archetype_col)
    band = F.col("gpi_band")
    score_text = F.format_number(F.col("gpi_score"), 1)

    def reason(text: str) -> Column:
        return F.concat(band, F.lit(" (score "), score_text, F.lit("): "), F.lit(text))

    high, moderate = band == presets.BAND_HIGH, band == presets.BAND_MODERATE
    rules = [
        (high & true((arch == presets.ARCH_PROFIT_LEADERS) & (cost >= t["cost_p65"]) & (quality >= t["quality_p65"])
                     & (agg <= t["agg_p70"])),
         presets.ACTION_SCALE, "profit leader with strong cost discipline, revenue quality and contained aggregator use."),
        (high & (true(arch == presets.ARCH_HIGH_GROWTH_HIGH_RISK) | true(cost < t["cost_p35"])
                 | true(agg > t["agg_p85"])),
         presets.ACTION_EXPAND, "strong potential, but risk signals in archetype, costs or aggregator reliance."),
        (high & true((agg > t["agg_p70"]) & (mix > t["mix_p70"]) & (instore < t["instore_p30"])),
         presets.ACTION_REBALANCE, "high potential held back by heavy aggregator and delivery reliance."),
        (high, presets.ACTION_SCALE, "high potential with no blocking risk signal."),
        (moderate & (true(arch == presets.ARCH_AGGREGATOR_DEPENDENT)
                     | true((agg > t["agg_p70"]) & (mix > t["mix_p70"]))),
         presets.ACTION_REBALANCE, "margin is diluted by aggregator-heavy delivery revenue."),
        (moderate & (true(cost < t["cost_p35"]) | true(quality < t["quality_p35"])),
         presets.ACTION_OPTIMIZE, "cost discipline or revenue quality trails the portfolio."),
        (moderate & true(headroom > t["headroom_p70"]),
         presets.ACTION_EXPAND, "room to grow the delivery area relative to current volume."),
        (moderate, presets.ACTION_OPTIMIZE, "solid base; improve efficiency before scaling."),
        (true(cost < t["cost_p35"]) | true(quality < t["quality_p35"])
         | true(arch == presets.ARCH_HIGH_GROWTH_HIGH_RISK),
         presets.ACTION_STABILIZE, "weak cost or revenue quality signals need fixing first."),
        (true(agg > t["agg_p70"]), presets.ACTION_REBALANCE, "low potential with high aggregator dependence."),
        (F.lit(True), presets.ACTION_OPTIMIZE, "low potential; focus on operating efficiency."),
    ]
    chain = None
    for cond, action, text in rules:
        value = F.struct(F.lit(action).alias("a"), reason(text).alias("r"))
        chain = F.when(cond, value) if chain is None else chain.when(cond, value)
    decided = scored.withColumn("__decision", chain)
    return decided.withColumn("strategy_recommendation", F.col("__decision.a")) \
        .withColumn("recommendation_reason", F.col("__decision.r")).drop("__decision")

