"""Forecast next month's profit of every outlet, and what the same forecasts would have said before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens import presets

KEY = presets.KEY


def forecast_profit(months: DataFrame) -> DataFrame:
    """Forecasts for every month of an outlet after its first one, and for the calendar month after its latest.

    ``months`` has total_net_profit, once per outlet and month; months without it are left out. An outlet's months vary
    around a level of its own, so the forecast is the mean of all its earlier months. It uses no later figures.
    """
    known = months.where("total_net_profit is not null").select(KEY, "as_of", F.col("total_net_profit").alias("actual_profit"))
    upcoming = known.groupBy(KEY).agg(F.add_months(F.trunc(F.max("as_of"), "month"), 1).alias("as_of")) \
        .withColumn("actual_profit", F.lit(None).cast("double"))
    by_month = Window.partitionBy(KEY).orderBy("as_of")  # at most one row per month
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    return known.unionByName(upcoming).select(
        KEY, "as_of", F.lag("actual_profit").over(by_month).alias("last_profit"),
        F.avg("actual_profit").over(earlier).alias("forecast"), "actual_profit").where("forecast is not null")
