"""The nine operating KPIs of each outlet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens import presets


# Above this many groups, per-group statistics are shuffle-joined instead of broadcast.
MAX_BROADCAST_GROUPS = 100_000


def _sum_in_order(cols: list[str]) -> Column:
    """a + b + c + d, added left to right; null if any term is null."""
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total


def quality_statistics(featured: DataFrame) -> dict[str, float | None]:
    """Mean and deviation behind ``revenue_quality_score``, from a table that has the KPIs."""
    x = F.col("aov") * F.col("total_net_profit")
    return featured.agg(F.avg(x).alias("mean"), F.stddev_pop(x).alias("sd")).first().asDict()


def operating_kpis(cleaned: DataFrame, group_cols: list[str] | None = None,
                   frozen: dict[str, float | None] | None = None) -> DataFrame:
    """Add the KPIs to every cleaned row.

    ``revenue_quality_score`` needs the population mean and deviation of
    ``aov * total_net_profit`` over the whole table (or over each group of
    ``group_cols``); they come from one partially aggregated pass, or from another table as ``frozen``.
    """
    revenue = ["instorerevenue", "ubereatsrevenue", "doordashrevenue", "selfdeliveryrevenue"]
    profit = ["instorenetprofit", "ubereatsnetprofit", "doordashnetprofit", "selfdeliverynetprofit"]
    total_revenue = _sum_in_order(revenue)
    delivery = _sum_in_order(revenue[1:])
    orders = F.col("monthlyorders")
    with_totals = cleaned.withColumns({
        "scale_score": orders * F.col("growthfactor"),
        "cost_discipline_score": F.lit(1.0) - (F.col("cogsrate") + F.col("opexrate")),
        "aggregator_dependence": F.col("ue_share") + F.col("dd_share"),
        "expansion_headroom": F.when(orders == 0, F.lit(0.0))
        .otherwise(F.try_divide(F.col("deliveryradiuskm"), orders.cast("double"))),
        "total_revenue": total_revenue,
        "total_net_profit": _sum_in_order(profit),
    })
    with_totals = with_totals.withColumns({
        "delivery_revenue_mix": F.when(
            F.col("total_revenue").isNull() | (F.col("total_revenue") == 0), F.lit(0.0)
        ).otherwise(F.try_divide(delivery, F.col("total_revenue"))),
        "instore_reliance": F.col("instoreshare"),
    })
    x = F.col("aov") * F.col("total_net_profit")
    if group_cols:
        # One statistics row per group (e.g. per month), broadcast back when the group count allows.
        stats = with_totals.groupBy(*group_cols).agg(F.avg(x).alias("__rq_mean"), F.stddev_pop(x).alias("__rq_sd"))
        right = F.broadcast(stats) if stats.count() <= MAX_BROADCAST_GROUPS else stats
        with_totals = with_totals.join(right, on=group_cols, how="left")
        mean_c, sd_c = F.col("__rq_mean"), F.col("__rq_sd")
        quality = F.when(sd_c == 0, F.when(x.isNotNull(), F.lit(0.0))).otherwise((x - mean_c) / sd_c)
    else:
        stats = frozen or quality_statistics(with_totals)
        mean, sd = stats["mean"], stats["sd"]
        if mean is None:
            quality = F.lit(None).cast("double")
        elif sd == 0:
            quality = F.when(x.isNotNull(), F.lit(0.0))
        else:
            quality = (x - F.lit(mean)) / F.lit(sd)
    featured = with_totals.withColumn("revenue_quality_score", quality)
    base_cols = [c for c in cleaned.columns if c not in presets.KPIS]
    return featured.select(*base_cols, *presets.KPIS)
