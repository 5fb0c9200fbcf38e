"""Jobs: each takes a SparkSession and a data folder and returns its result DataFrame.

A data folder holds the input tables as ``<table>.parquet``. Jobs that the
pipeline defines as writing a table write it under a fresh run folder inside
``spark.checkpoint.dir`` and return the table read back from there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from outletlens import presets, session
from outletlens.operators import (
    cleaning, embedding, features, metrics, monthly, portfolio, profiles, reduction, scoring, views,
)
from outletlens.plans import stages
from outletlens.plans.stages import PortfolioRun
from outletlens.sources import tables
from outletlens.streaming import feed


def _run(spark: SparkSession, data_dir: str, labelling: str = presets.DEFAULT_LABELLING) -> PortfolioRun:
    return PortfolioRun.for_data(spark, data_dir, labelling=labelling)


# -- ingest and audits -------------------------------------------------------

def ingest_outlet_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed -> one clean, typed, current row per outlet (the cleaned table).

    Also writes, beside the cleaned table: the header mapping of every feed,
    the measure quality audit, the rate range audit, and a quarantine of the
    lines whose measure text could not be parsed. Re-running gives the same
    table, because the winning line per outlet is a total order.
    """
    run = _run(spark, data_dir)
    cleaned = run.cleaned
    run.store("feed_headers_standardized", run.header_audit)
    run.store("measure_quality_audit", cleaning.measure_quality_audit(cleaned))
    run.store("rate_range_audit", cleaning.rate_range_audit(cleaned))
    run.store("quarantined_lines", cleaning.quarantined_lines(run.parsed))
    return cleaned


def standardize_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).header_audit


def parse_outlet_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).parsed


def measure_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.measure_quality_audit(_run(spark, data_dir).cleaned)


def rate_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rate_range_audit(_run(spark, data_dir).cleaned)


def labelling_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return cleaning.labelling_alignment_audit(run.cohorts, run.cleaned)


def month_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.month_corrections(_run(spark, data_dir).raw)


def late_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.late_feed_lines(_run(spark, data_dir).raw)


# -- KPIs, index and actions ---------------------------------------------------

def engineer_outlet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with the nine operating KPIs (the featured table), written and read back."""
    run = _run(spark, data_dir)
    return run.store("featured", run.featured)


def score_growth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth Potential Index, band and dense rank per outlet; writes the full scored table."""
    scored = _run(spark, data_dir).scored
    return scored.select(presets.KEY, *[c for c, _, _, _ in presets.GPI_COMPONENTS], "gpi_score", "gpi_band",
                         "gpi_rank")


def approximate_growth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index with sketch percentiles, for tables too large for exact ones."""
    run = _run(spark, data_dir)
    bounds = scoring.portfolio_bounds(run.featured, approximate=True, relative_error=1e-4)
    scored = scoring.dense_score_rank(scoring.growth_index(run.featured, bounds))
    return scored.select(presets.KEY, "gpi_score", "gpi_band", "gpi_rank")


def action_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _run(spark, data_dir).thresholds
    names = [n for n, _, _ in presets.ACTION_THRESHOLDS]
    return spark.createDataFrame([tuple(t[n] for n in names)], ", ".join(f"{n} double" for n in names))


def recommend_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One strategy action and reason per outlet; writes the final table."""
    final = _run(spark, data_dir).final()
    return final.select(presets.KEY, "gpi_score", "gpi_band", "cluster_label_name", "strategy_recommendation",
                        "recommendation_reason")


# -- profiles and archetypes -----------------------------------------------------

def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).profile()


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return profiles.cluster_sizes(profiles.labelled_rows(run.featured, run.labels()))


def distinguishing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.distinguishing_metrics(_run(spark, data_dir).profile())


def cluster_kpi_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.cluster_kpi_matrix(_run(spark, data_dir).profile())


def cluster_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).archetypes()


# -- portfolio summaries ----------------------------------------------------------

def band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.band_summary(_run(spark, data_dir).scored)


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.band_distribution(_run(spark, data_dir).scored)


def action_band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.action_band_crosstab(_run(spark, data_dir).final())


def action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.action_summary(_run(spark, data_dir).final())


def action_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.action_playbook(_run(spark, data_dir).final())


def portfolio_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.portfolio_cards(_run(spark, data_dir).final())


def cluster_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return portfolio.cluster_rollup(run.final(), run.archetypes())


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.value_distribution(_run(spark, data_dir).final())


def top_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.top_outlets(_run(spark, data_dir).final())


def dimension_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.dimension_drilldown(_run(spark, data_dir).final())


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.facet_values(_run(spark, data_dir).final())


def outlet_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.outlet_detail(_run(spark, data_dir).final())


def revenue_profit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.revenue_profit_points(_run(spark, data_dir).final())


# -- saved views --------------------------------------------------------------------

def saved_view_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return views.saved_view_matches(run.saved_views, run.final())


def saved_view_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return views.saved_view_cards(run.saved_views, run.final())


def risk_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return views.risk_counters(run.saved_views, run.final())


def archetype_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return views.archetype_cards(run.saved_views, run.final(), run.archetypes())


def saved_view_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return views.saved_view_leaderboard(run.saved_views, run.final())


# -- month by month ---------------------------------------------------------------------

def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).monthly_scores


def monthly_portfolio_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_portfolio_cards(_monthly(spark, data_dir))


def band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.band_migration(_monthly(spark, data_dir))


def outlet_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.outlet_score_history(_monthly(spark, data_dir))


# -- feature matrix and components ------------------------------------------------------

def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled matrix of complete outlets; writes the fitted state and how many outlets were left out."""
    run = _run(spark, data_dir)
    run.state_table  # written beside the matrix
    left_out = run.cleaned.count() - run.complete.count()
    run.store("feature_matrix_left_out", spark.createDataFrame([(int(left_out),)], "outlets_left_out bigint"))
    return run.matrix


def apply_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix rows from the saved state: the state is read back from its table, never refitted."""
    run = _run(spark, data_dir)
    saved = run.state_table  # the written state table, read back from its file
    return features.apply_feature_state(run.cleaned, features.state_from_table(saved))


def skewed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.skewness_table(_run(spark, data_dir).complete)


def feature_model_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).state_table


def reduce_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten PC scores per outlet; writes the variance ratios and the loadings."""
    run = _run(spark, data_dir)
    run.store("pca_variance", reduction.variance_table(spark, run.pca))
    run.store("pca_loadings", reduction.loadings_table(spark, run.pca))
    return run.pc_scores


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduction.variance_table(spark, _run(spark, data_dir).pca)


def pca_top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduction.top_loadings(reduction.loadings_table(spark, _run(spark, data_dir).pca))


def pca_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduction.themes(reduction.loadings_table(spark, _run(spark, data_dir).pca))


# -- quality of stored labellings ------------------------------------------------------------

def _dispersion(spark: SparkSession, data_dir: str):
    run = _run(spark, data_dir)
    names = run.labelling_names
    stats = metrics.cluster_stats(run.points(names))
    return names, stats, metrics.dispersion_metrics(stats, len(names))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    res = metrics.silhouette_summary(run.points(), run.labelling_names)
    return metrics.to_frame(spark, res[["labelling", "rows", "clusters", "silhouette"]],
                            "labelling string, rows bigint, clusters bigint, silhouette double")


def approximate_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    res = metrics.silhouette_summary(run.points(), run.labelling_names,
                                     sample_rows=metrics.SILHOUETTE_SAMPLE_ROWS)
    res = res.rename(columns={"silhouette": "silhouette_estimate"})
    return metrics.to_frame(spark, res[["labelling", "rows", "sample_rows", "silhouette_estimate", "exact"]],
                            "labelling string, rows bigint, sample_rows bigint, silhouette_estimate double, "
                            "exact boolean")


def calinski_harabasz_index(spark: SparkSession, data_dir: str) -> DataFrame:
    names, _, recs = _dispersion(spark, data_dir)
    return spark.createDataFrame([(names[r["j"]], r["clusters"], r["calinski_harabasz"]) for r in recs],
                                 "labelling string, clusters bigint, calinski_harabasz double")


def davies_bouldin_index(spark: SparkSession, data_dir: str) -> DataFrame:
    names, _, recs = _dispersion(spark, data_dir)
    return spark.createDataFrame([(names[r["j"]], r["clusters"], r["davies_bouldin"]) for r in recs],
                                 "labelling string, clusters bigint, davies_bouldin double")


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    names, stats, recs = _dispersion(spark, data_dir)
    totals = {r["j"]: r["inertia"] for r in recs}
    rows = [(names[int(r.j)], int(r.cluster), int(r.size), float(r.inertia), totals[int(r.j)])
            for r in stats.itertuples(index=False)]
    return spark.createDataFrame(rows, "labelling string, cluster int, size bigint, inertia double, "
                                       "total_inertia double")


def adjusted_rand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.adjusted_rand(metrics.contingency(_run(spark, data_dir).all_labels))


def normalized_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.normalized_mutual_info(metrics.contingency(_run(spark, data_dir).all_labels))


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    res = metrics.centroid_shift(run.points(), run.labelling_names)
    return metrics.to_frame(spark, res, "labelling_a string, labelling_b string, matched_pairs bigint, "
                                        "centroid_shift double")


# -- streaming -----------------------------------------------------------------------------

def stream_outlet_feed(spark: SparkSession, data_dir: str, stream_name: str = "outlet_feed") -> DataFrame:
    """Read the feed files that arrived since the last call, and return the current table they are merged into.

    The table and the stream's checkpoint belong to the feed's path and the stream's name.
    """
    feed_path = tables.table_path(spark, data_dir, tables.FIGURES)
    place = hashlib.sha256(f"{feed_path}\n{stream_name}".encode()).hexdigest()[:20]
    home = session.named_run_dir(spark, f"{stages.RUN_NAMESPACE}-stream-{place}")
    feed.start_feed_stream(spark, feed_path, f"{home}/table", f"{home}/checkpoint").awaitTermination()
    return feed.current_table(spark, f"{home}/table")


# -- embedding ---------------------------------------------------------------------------------

def neighbor_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two coordinates per outlet that keep each outlet near its nearest neighbours in the matrix."""
    run = _run(spark, data_dir)
    return run.store("embedding", lambda: embedding.neighbour_layout(run.matrix))
