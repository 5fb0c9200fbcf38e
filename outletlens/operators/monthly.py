"""Month-by-month scoring: every month of the feed scored on its own.

For each month the winning line per outlet is chosen among that month's
lines only, and every statistic (the quality z-score, the index percentiles)
is taken over that month's outlets. All of it runs as grouped aggregates keyed
by month, so there is one pass for all months rather than one job per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens import presets, session
from outletlens.functions.quantiles import exact_quantiles
from outletlens.operators import cleaning, kpis, scoring


def monthly_scores(parsed: DataFrame) -> DataFrame:
    """One scored row per (outlet, month) with a line for that month."""
    current = session.cut_lineage(cleaning.current_rows(parsed, group_cols=["as_of"]))
    featured = session.cut_lineage(kpis.operating_kpis(current, group_cols=["as_of"]))
    return scoring.growth_index_grouped(featured, ["as_of"])


def monthly_portfolio_cards(scores: DataFrame) -> DataFrame:
    cards = scores.groupBy("as_of").agg(
        F.count(F.lit(1)).cast("long").alias("outlets"),
        F.avg("gpi_score").alias("avg_gpi_score"),
        F.count_if(F.col("gpi_band") == presets.BAND_HIGH).cast("long").alias("high_potential_count"),
        F.count_if(F.col("gpi_band") == presets.BAND_CAUTION).cast("long").alias("caution_zone_count"),
        F.avg("total_revenue").alias("avg_total_revenue"),
        F.avg("total_net_profit").alias("avg_total_net_profit"),
    )
    medians = exact_quantiles(scores, [("median_gpi_score", "gpi_score", 0.5)], ["as_of"])
    return cards.join(medians, "as_of", "left").select(
        "as_of", "outlets", "avg_gpi_score", "median_gpi_score", "high_potential_count", "caution_zone_count",
        "avg_total_revenue", "avg_total_net_profit",
    ).orderBy("as_of")


def band_migration(scores: DataFrame) -> DataFrame:
    """Outlets by (band in the previous calendar month, band in this month)."""
    now = scores.select(presets.KEY, "as_of", F.col("gpi_band").alias("to_band"))
    before = scores.select(presets.KEY, F.add_months(F.col("as_of"), 1).alias("as_of"),
                           F.col("gpi_band").alias("from_band"))
    pairs = now.join(before, on=[presets.KEY, "as_of"], how="inner")
    return pairs.groupBy("as_of", "from_band", "to_band").agg(F.count(F.lit(1)).cast("long").alias("outlets"))


def outlet_score_history(scores: DataFrame) -> DataFrame:
    """Each outlet's monthly score with the change since its previous scored month.

    The window is per outlet over its scored months, at most one row per
    calendar month, so even an outlet re-sent in every file stays small.
    """
    w = Window.partitionBy(presets.KEY).orderBy("as_of")
    prev_as_of = F.lag("as_of").over(w)
    prev_score = F.lag("gpi_score").over(w)
    return scores.select(
        F.col(presets.KEY).cast("long"), "as_of", "gpi_score", "gpi_band",
        prev_as_of.alias("previous_as_of"), (F.col("gpi_score") - prev_score).alias("score_change"),
    )
