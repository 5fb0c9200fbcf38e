"""Compare two releases of the portfolio: whose scores and actions changed, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens import presets
from outletlens.functions.stats import round_half_even
from outletlens.operators import kpis, scoring
from outletlens.operators.cleaning import LINE_ORDER

KEY = presets.KEY


def feed_changes(parsed: DataFrame, earlier: DataFrame) -> DataFrame:
    """How the line that counts for each outlet changed between two states of the feed: restaurantid and feed_change."""
    now, before = (lines.groupBy(KEY).agg(F.max(F.struct(*LINE_ORDER)).alias(name))
                   for lines, name in ((parsed, "now"), (earlier, "before")))
    same_line = (F.col("now.batch_id") == F.col("before.batch_id")) & (F.col("now.line_no") == F.col("before.line_no"))
    change = F.when(F.col("before").isNull(), "new").when(F.col("now.as_of") != F.col("before.as_of"), "new month") \
        .when(~same_line, "corrected").otherwise("none")
    return now.join(before, KEY, "left").select(KEY, change.alias("feed_change"))


def compare_releases(final: DataFrame, previous: DataFrame, changes: DataFrame, previous_bounds: dict[str, float | None]) -> DataFrame:
    """Both releases side by side, with the change of each score split by its cause.

    The outlet's own part is what its current figures would have scored in the previous portfolio, less its previous score. The
    rest comes from the portfolio that it is measured against. ``changes`` is the result of ``feed_changes``.
    """
    figures = final.select(KEY, *presets.MEASURES)
    then = scoring.growth_index(kpis.operating_kpis(figures, frozen=kpis.quality_statistics(previous)), previous_bounds) \
        .select(KEY, F.col("gpi_score").alias("score_then"))
    compared = ["gpi_score", "gpi_band", "strategy_recommendation"]
    joined = final.select(KEY, *compared).join(changes, KEY).join(then, KEY) \
        .join(previous.select(KEY, *[F.col(c).alias(f"previous_{c}") for c in compared]), KEY, "left")
    own = F.when(F.col("feed_change") == "none", 0.0).otherwise(
        round_half_even(F.col("score_then") - F.col("previous_gpi_score"), 2))
    return joined.withColumn("own_change", F.when(F.col("feed_change") != "new", own)).select(
        KEY, "feed_change", "gpi_score", "previous_gpi_score", "own_change",
        round_half_even(F.col("gpi_score") - F.col("previous_gpi_score") - F.col("own_change"), 2).alias("portfolio_change"),
        "gpi_band", "previous_gpi_band", "strategy_recommendation", "previous_strategy_recommendation",
        (F.col("strategy_recommendation") != F.col("previous_strategy_recommendation")).alias("action_changed"))
