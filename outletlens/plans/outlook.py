"""Jobs that look ahead or fill gaps: completed measures, placed outlets, scenarios, releases and forecasts."""

from __future__ import annotations

import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens import presets
from outletlens.operators import actions, cleaning, completion, forecast, kpis, placement, releases, scenarios
from outletlens.plans.comparisons import HarmonizedRun
from outletlens.plans.stages import PortfolioRun

KEY = presets.KEY
RELEASE_CUTOFF = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)  # the previous release has lines loaded before


def _monthly_lines(run: PortfolioRun) -> DataFrame:
    """The line that counts for each outlet and month."""
    return run.store("monthly_lines", lambda: cleaning.current_rows(run.parsed, group_cols=["as_of"]))


class CompletedRun(PortfolioRun):
    """The portfolio's stages on the table with filled measures instead of the cleaned one."""

    @classmethod
    def beside(cls, run: PortfolioRun) -> "CompletedRun":
        return cls(run.spark, run.data_dir, labelling=run.labelling, run_dir=run.stage_path("completed_run"))

    @cached_property
    def cleaned(self) -> DataFrame:
        run = PortfolioRun.for_data(self.spark, self.data_dir, self.labelling)
        return self.store("completed", lambda: completion.complete_measures(HarmonizedRun.beside(run).cleaned, _monthly_lines(run)))


class EarlierRelease(PortfolioRun):
    """The portfolio as it was when only lines loaded before a moment were there."""

    def __init__(self, run: PortfolioRun, loaded_before: datetime.datetime):
        super().__init__(run.spark, run.data_dir, labelling=run.labelling,
                         run_dir=run.stage_path(f"release_{int(loaded_before.timestamp())}"))
        self.parsed = run.parsed.where(F.col("loaded_at") < F.timestamp_seconds(F.lit(int(loaded_before.timestamp()))))


def complete_outlet_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the harmonised table with its missing measures filled, and count each outlet's filled values by source."""
    completed = CompletedRun.beside(PortfolioRun.for_data(spark, data_dir)).cleaned
    return completed.select(KEY, *presets.MEASURES, *completion.SOURCES)


def place_unlabelled_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlets that the clustering run missed: their nearest cluster, its archetype, and the action that follows from it."""
    run = PortfolioRun.for_data(spark, data_dir)
    placed = placement.place_in_clusters(CompletedRun.beside(run).pc_scores, run.labels())
    names = run.archetypes().select(F.col("cluster_id").alias("cluster"), "cluster_label_name")
    previous = run.final().drop("cluster_label_name", "recommendation_reason") \
        .withColumnRenamed("strategy_recommendation", "previous_strategy_recommendation")
    decided = actions.recommend(placed.join(names, "cluster", "left").join(previous, KEY), run.thresholds)
    return decided.select(KEY, "cluster", "distance", "cluster_label_name", "strategy_recommendation",
                          "previous_strategy_recommendation")


def simulate_strategy_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """How profit, growth index and action of every outlet respond to a cost shock, demand growth and a channel shift."""
    run = HarmonizedRun.beside(PortfolioRun.for_data(spark, data_dir))
    return scenarios.simulate(run.final(), run.bounds)


def compare_portfolio_releases(spark: SparkSession, data_dir: str, loaded_before: datetime.datetime = RELEASE_CUTOFF) -> DataFrame:
    """Which scores and actions changed since the release of ``loaded_before``, by the outlet's own figures or by the portfolio."""
    run = PortfolioRun.for_data(spark, data_dir)
    earlier = EarlierRelease(run, loaded_before)
    return releases.compare_releases(run.final(), earlier.final(), releases.feed_changes(run.parsed, earlier.parsed), earlier.bounds)


def forecast_outlet_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outlet's expected net profit for its next month, beside what the same rule expected for past months."""
    lines = _monthly_lines(PortfolioRun.for_data(spark, data_dir))
    no_statistics = {"mean": None, "sd": None}  # only the quality score would need them
    return forecast.forecast_profit(kpis.operating_kpis(lines, frozen=no_statistics))
