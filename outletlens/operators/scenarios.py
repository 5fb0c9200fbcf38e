"""What a cost shock, more demand or a shift between channels would do to every outlet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens import presets
from outletlens.operators import actions, kpis, scoring

KEY = presets.KEY
CHANNELS = ["instore", "ubereats", "doordash", "selfdelivery"]
AGGREGATORS = ["ubereats", "doordash"]
BASE = "base"
COST_RISE = 1.1  # factor on both cost rates
DEMAND_RISE = 1.1  # factor on orders, revenue and profit
SHIFTED_SHARE = 0.1  # of the aggregators' business, to own delivery


def _revenue(channel: str) -> Column:
    return F.col(f"{channel}revenue")


def _profit(channel: str) -> Column:
    return F.col(f"{channel}netprofit")


def scenario_changes() -> dict[str, dict[str, Column]]:
    """The measures that each scenario changes, from the measures as they are."""
    costs = {c: F.col(c) * COST_RISE for c in ("cogsrate", "opexrate")}
    rise = (costs["cogsrate"] + costs["opexrate"]) - (F.col("cogsrate") + F.col("opexrate"))
    grown = ["monthlyorders", *[f"{c}revenue" for c in CHANNELS], *[f"{c}netprofit" for c in CHANNELS]]
    moved_revenue = sum((_revenue(c) * SHIFTED_SHARE for c in AGGREGATORS), F.lit(0.0))
    moved_profit = sum((_profit(c) * SHIFTED_SHARE for c in AGGREGATORS), F.lit(0.0))
    shift = {c: F.col(c) * (1 - SHIFTED_SHARE) for c in ("ue_share", "dd_share")}
    for c in AGGREGATORS:
        shift |= {f"{c}revenue": _revenue(c) * (1 - SHIFTED_SHARE), f"{c}netprofit": _profit(c) * (1 - SHIFTED_SHARE)}
    # Orders that no longer go through an aggregator save its commission.
    shift |= {"selfdeliveryrevenue": _revenue("selfdelivery") + moved_revenue,
              "selfdeliverynetprofit": _profit("selfdelivery") + moved_profit + F.col("commissionrate") * moved_revenue}
    return {
        BASE: {},
        "cost_shock": costs | {f"{c}netprofit": _profit(c) - rise * _revenue(c) for c in CHANNELS},
        "demand_growth": {c: F.col(c) * DEMAND_RISE for c in grown},
        "channel_shift": shift,
    }


def simulate(final: DataFrame, bounds: dict[str, float | None]) -> DataFrame:
    """Profit, growth index and action of every outlet under each scenario.

    ``final`` is the table of current actions and ``bounds`` the percentiles behind it. Outlets are measured against
    the portfolio as it is: percentiles, means, archetypes and the mix of delivery revenue don't move with a scenario.
    """
    changes = scenario_changes()
    measures = {}
    for m in presets.MEASURES:
        value = F.col(m).cast("double")
        for scenario, changed in changes.items():
            if m in changed:
                value = F.when(F.col("scenario") == scenario, changed[m]).otherwise(value)
        measures[m] = value.alias(m)
    kept = {"base_action": "strategy_recommendation", "base_mix": "delivery_revenue_mix", "archetype": "cluster_label_name"}
    rows = final.withColumn("scenario", F.explode(F.array(*map(F.lit, changes)))).select(
        KEY, "scenario", *measures.values(), *[F.col(c).alias(name) for name, c in kept.items()])
    featured = kpis.operating_kpis(rows, frozen=kpis.quality_statistics(final)).withColumn("delivery_revenue_mix", F.col("base_mix"))
    thresholds = {name: bounds[name] for name, _, _ in presets.ACTION_THRESHOLDS}
    decided = actions.recommend(scoring.growth_index(featured, bounds), thresholds, archetype_col="archetype")
    return decided.select(KEY, "scenario", "total_net_profit", "gpi_score", "gpi_band", "strategy_recommendation",
                          (F.col("strategy_recommendation") != F.col("base_action")).alias("action_changed"))
