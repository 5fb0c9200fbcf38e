"""Cluster metrics and clustering algorithms on small points built here, against worked values."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from outletlens.operators import  metrics

POINTS = [0.0, 1.0, 4.0, 5.0, 11.0]
LABELS = [0, 0, 1, 1, 2]


@pytest.fixture()
def points(spark):
    rows = [(i + 1, [x], [lab]) for i, (x, lab) in enumerate(zip(POINTS, LABELS))]
    return spark.createDataFrame(rows, "restaurantid long, features array<double>, labels array<int>")


def test_silhouette_and_dispersion(points):
    sil = metrics.silhouette_summary(points, ["l"], block_rows=2)
    assert sil["silhouette"].iloc[0] == pytest.approx(0.596825, abs=1e-6)
    d = metrics.dispersion_metrics(metrics.cluster_stats(points), 1)[0]
    assert d["calinski_harabasz"] == pytest.approx(73.8)
    assert d["davies_bouldin"] == pytest.approx(0.192308, abs=1e-6)
    assert d["inertia"] == pytest.approx(1.0)


def test_sampled_silhouette_is_exact_when_all_rows_fit(points):
    sil = metrics.silhouette_summary(points, ["l"], sample_rows=100)
    assert bool(sil["exact"].iloc[0]) and sil["silhouette"].iloc[0] == pytest.approx(0.596825, abs=1e-6)


def _dbscan_by_hand(x: np.ndarray, eps: float, min_points: int) -> list[int]:
    near = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2)) <= eps
    core = near.sum(1) >= min_points
    label = np.full(len(x), -1)
    number = 0
    for i in np.flatnonzero(core):
        if label[i] >= 0:
            continue
        todo = [i]
        while todo:
            k = todo.pop()
            if label[k] < 0:
                label[k] = number
                todo.extend(np.flatnonzero(near[k] & core & (label < 0)))
        number += 1
    return [int(label[i]) if core[i] else min((int(c) for c in label[near[i] & core]), default=-1)
            for i in range(len(x))]


def _silhouette_by_hand(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    dist = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    values = []
    for i, own in enumerate(labels):
        size = (labels == own).sum()
        a = dist[i][labels == own].sum() / max(1, size - 1)
        b = min(dist[i][labels == c].mean() for c in set(labels) - {own})
        values.append(0.0 if size == 1 else (b - a) / max(a, b))
    return np.array(values)


def test_the_estimated_silhouette_keeps_all_cores_busy(spark):
    # Made-up points in one partition.
    df = spark.range(100).selectExpr("id AS restaurantid", "array(double(id)) AS features", "array(int(id % 2)) AS labels")
    sizes = pd.DataFrame({"j": [0, 0], "cluster": [0, 1], "rows": [50, 50]})
    sums = metrics.sampled_silhouette_sums(df.coalesce(1), metrics._Clusters(sizes, 1), 100, 42)
    assert sums.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_distance_sums_of_all_clusters_travel_in_one_row(spark):
    # Made-up points in 50 clusters.
    df = spark.createDataFrame([(i, [float(i)], [i % 50]) for i in range(500)],
                               "restaurantid long, features array<double>, labels array<int>")
    sizes = df.selectExpr("0 AS j", "labels[0] AS cluster").groupBy("j", "cluster").agg(F.count("*").alias("rows"))
    sums = metrics.silhouette_sums(df, metrics._Clusters(sizes.toPandas(), 1))
    met = sums.groupBy("restaurantid").count().agg(F.min("count"), F.max("count")).first()
    assert met[0] == met[1] < 50  # once per block, not once per cluster


def test_sampled_silhouette_scores_small_labellings_in_full(spark):
    # Made-up points; the second labelling covers a tenth of them.
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(0, 1, size=(600, 3)), rng.normal(2, 1, size=(600, 3))])
    large = np.repeat([0, 1], 600)
    covered = np.arange(1200) % 10 == 0
    df = spark.createDataFrame(
        [(i, [float(v) for v in p], [int(c), int(c) if few else None])
         for i, (p, c, few) in enumerate(zip(x, large, covered))],
        "restaurantid long, features array<double>, labels array<int>")
    exact = metrics.silhouette_summary(df, ["large", "small"], block_rows=100)
    estimate = metrics.silhouette_summary(df, ["large", "small"], sample_rows=300)
    by_hand = [_silhouette_by_hand(x, large).mean(), _silhouette_by_hand(x[covered], large[covered]).mean()]
    assert exact["silhouette"].tolist() == pytest.approx(by_hand)
    assert estimate["exact"].tolist() == [False, True] and estimate["sample_rows"][1] == 120
    assert 300 <= estimate["sample_rows"][0] < 600
    assert estimate["silhouette"][1] == pytest.approx(by_hand[1])
    assert estimate["silhouette"][0] == pytest.approx(by_hand[0], abs=0.05)


def test_ari_nmi(spark):
    a = [0, 0, 0, 1, 1, 1]
    b = [0, 0, 1, 1, 2, 2]
    rows = [("a", i, x) for i, x in enumerate(a)] + [("b", i, x) for i, x in enumerate(b)]
    labels = spark.createDataFrame(rows, "labelling string, restaurantid long, cluster int")
    cont = metrics.contingency(labels)
    assert metrics.adjusted_rand(cont).first()["ari"] == pytest.approx(0.242424, abs=1e-6)
    assert metrics.normalized_mutual_info(cont).first()["nmi"] == pytest.approx(0.515804, abs=1e-6)


def test_best_matching_beats_greedy():
    cost = np.abs(np.array([[0.0], [3.0]]) - np.array([[2.0, 5.0]]))
    match = metrics.min_cost_matching(cost)
    assert np.mean([cost[i, j] for i, j in match]) == pytest.approx(2.0)
