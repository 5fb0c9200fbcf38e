"""Feature matrix, components and clustering jobs against NumPy and against each other."""

from __future__ import annotations

import numpy as np
import pytest

from outletlens import presets
from outletlens.plans import clustering, jobs
from outletlens.plans.stages import PortfolioRun


@pytest.fixture(scope="module")
def tiny_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


def _matrix(frame) -> np.ndarray:
    return np.vstack(frame.orderBy(presets.KEY).toPandas()["features"])


def test_matrix_and_components_match_numpy(spark, tiny_dir):
    rows = PortfolioRun.for_data(spark, tiny_dir).cleaned.toPandas().dropna(subset=presets.MEASURES) \
        .sort_values(presets.KEY)
    columns = []
    for name in presets.MEASURES:
        x = rows[name].to_numpy(float)
        spread = x.std()
        if name in presets.LOG_CANDIDATES and spread and abs(((x - x.mean()) ** 3).mean() / spread ** 3) > 1:
            x = np.log1p(x)
        columns.append((x - x.mean()) / x.std() if x.std() else x * 0)
    for name in presets.CATEGORIES:
        values = [None if v != v else v for v in rows[name]]
        levels = [None] * (None in values) + sorted({v for v in values if v is not None})
        columns += [np.array([float(v == level) for v in values]) for level in levels[1:]]
    expected = np.column_stack(columns)
    assert np.allclose(_matrix(jobs.build_feature_matrix(spark, tiny_dir)), expected)
    assert np.allclose(_matrix(jobs.apply_feature_model(spark, tiny_dir)), expected)

    centred = expected - expected.mean(0)
    _, strength, axes = np.linalg.svd(centred, full_matrices=False)
    share = strength ** 2 / (strength ** 2).sum()
    variance = jobs.pca_variance(spark, tiny_dir).orderBy("component").toPandas()
    assert np.allclose(variance["explained_variance_ratio"], share[:10])
    scores = jobs.reduce_dimensions(spark, tiny_dir).orderBy(presets.KEY).toPandas()
    assert np.allclose(np.abs(scores["pc1"]), np.abs(centred @ axes[0]))


def test_sweep_and_comparison_pick_the_best(spark, tiny_dir):
    sweep = clustering.kmeans_sweep(spark, tiny_dir).toPandas()
    assert sweep["k"].tolist() == presets.K_RANGE
    assert sweep.loc[sweep["selected"], "silhouette"].tolist() == [sweep["silhouette"].max()]
    table = clustering.k_comparison(spark, tiny_dir).toPandas().set_index("k")
    assert table["best_k_silhouette"].iloc[0] == table["silhouette_score"].idxmax()
    assert table["best_k_calinski_harabasz"].iloc[0] == table["calinski_harabasz_score"].idxmax()
    assert table["best_k_davies_bouldin"].iloc[0] == table["davies_bouldin_score"].idxmin()


def test_selected_method_decides_the_clustered_table(spark, tiny_dir):
    choice = clustering.select_method(spark, tiny_dir).first()
    ward_wins = choice.ward_silhouette > choice.kmeans_silhouette
    assert choice.selected_labelling == (presets.WARD_LABELLING if ward_wins else presets.KMEANS_LABELLING)
    column = "hierarchical_cluster" if ward_wins else "kmeans_cluster"
    table = clustering.clustered_outlets(spark, tiny_dir)
    assert table.where(f"not (selected_cluster <=> {column})").count() == 0
    assert table.count() == PortfolioRun.for_data(spark, tiny_dir).cleaned.count()


def test_density_summary_counts_the_labels(spark, tiny_dir):
    labels = clustering.dbscan_assign(spark, tiny_dir).toPandas()["cluster"]
    summary = clustering.dbscan_summary(spark, tiny_dir).first()
    assert (summary.clusters, summary.noise) == (labels[labels >= 0].nunique(), (labels == -1).sum())


def test_stability_runs_compare_with_the_baseline(spark, tiny_dir):
    seeds = clustering.seed_stability(spark, tiny_dir).toPandas()
    parts = clustering.subsample_stability(spark, tiny_dir).toPandas()
    assert len(seeds) == len(presets.STABILITY_SEEDS) and len(parts) == presets.SUBSAMPLE_RUNS
    assert seeds["ari"][0] == pytest.approx(1.0) and seeds["centroid_shift"][0] == pytest.approx(0.0)
    summary = clustering.stability_summary(spark, tiny_dir).toPandas().set_index(["scope", "metric"])
    assert summary.loc[("seed_rerun_vs_baseline", "ari"), "mean"] == pytest.approx(seeds["ari"].mean())
    assert summary.loc[("pooled", "nmi"), "runs"] == len(seeds) + len(parts)
