"""Clustering jobs: fresh k-means, Ward and density fits, method selection and evaluation.

All fits run on Spark through the batched k-means engine, the Ward leaf
reduction and the DBSCAN joins; every evaluation is one of the distributed
metrics. Results that several jobs share (the sweep, the Ward tree, the
baseline fit) are computed once per run and kept on it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens import presets
from outletlens.operators import dbscan, kmeans, metrics, profiles, ward
from outletlens.plans.stages import PortfolioRun
from outletlens.session import cut_lineage

KEY = presets.KEY


def _cache(run: PortfolioRun, name: str, build):
    store = run.__dict__.setdefault("_clustering_cache", {})
    if name not in store:
        store[name] = build()
    return store[name]


def _estimated_silhouettes(points_matrix: DataFrame, labels_long: DataFrame, names: list[str]) -> pd.DataFrame:
    return metrics.silhouette_summary(metrics.make_points(points_matrix, labels_long, names), names,
                                      sample_rows=metrics.SILHOUETTE_SAMPLE_ROWS)


# -- k-means sweep on the principal components --------------------------------------------

def sweep(run: PortfolioRun) -> dict:
    """k-means on the PC scores for every k in the range; the highest silhouette wins (smaller k on a tie)."""
    def build():
        runs = [kmeans.KMeansRun(f"kmeans_k{k}", k, 42) for k in presets.K_RANGE]
        fit = kmeans.fit_runs(run.pc_matrix, runs)
        labels = run.store("sweep_labels", lambda: kmeans.assign_labels(run.pc_matrix, fit.centers))
        sil = _estimated_silhouettes(run.pc_matrix, labels, [r.name for r in runs])
        table = []
        for r in runs:
            s = sil[sil["labelling"] == r.name]["silhouette"].iloc[0]
            table.append((r.k, fit.inertia[r.name], None if pd.isna(s) else float(s)))
        valid = [t for t in table if t[2] is not None]
        best = max(valid, key=lambda t: (t[2], -t[0]))[0] if valid else presets.K_RANGE[0]
        return {"table": table, "best_k": best, "labels": labels, "fit": fit}
    return _cache(run, "sweep", build)


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sweep(PortfolioRun.for_data(spark, data_dir))
    return spark.createDataFrame([(k, inertia, sil, k == s["best_k"]) for k, inertia, sil in s["table"]],
                                 "k int, inertia double, silhouette double, selected boolean")


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """k-means with 20 starts on the PC scores; clusters numbered by smallest member key."""
    run = PortfolioRun.for_data(spark, data_dir)
    fit = kmeans.fit_runs(run.pc_matrix, [kmeans.KMeansRun("kmeans", k, seed)])
    return kmeans.assign_labels(run.pc_matrix, fit.centers).select(KEY, "cluster")


# -- Ward ------------------------------------------------------------------------------------

def ward_fit(run: PortfolioRun):
    return _cache(run, "ward", lambda: ward.fit_ward(run.pc_matrix))


def ward_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward on the PC scores, cut at the sweep's chosen number of clusters."""
    run = PortfolioRun.for_data(spark, data_dir)
    tree, leaves, mapping = ward_fit(run)
    k = sweep(run)["best_k"]
    return ward.ward_labels(spark, tree, leaves, mapping, k).select(KEY, "cluster")


def ward_merge_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    run = PortfolioRun.for_data(spark, data_dir)
    tree, _, _ = ward_fit(run)
    return ward.merge_table(spark, tree)


# -- density -------------------------------------------------------------------------------------

def density_labels(run: PortfolioRun) -> DataFrame:
    def build():
        pcs = [f"pc{j + 1}" for j in range(run.pca.n_components)]
        pts = run.matrix.join(run.pc_scores.select(KEY, *pcs), KEY)
        return run.store("density_labels", lambda: dbscan.dbscan(pts, pcs[:3]))
    return _cache(run, "density", build)


def dbscan_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clusters on the full matrix (eps 3.2, 10 points); written as a labelling."""
    run = PortfolioRun.for_data(spark, data_dir)
    labels = density_labels(run)
    run.store("density_labelling", lambda: labels.select(
        KEY, F.lit("density").alias("labelling"), "cluster", F.current_timestamp().alias("fitted_at")))
    return labels


def dbscan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = PortfolioRun.for_data(spark, data_dir)
    labels = density_labels(run)
    counts = labels.agg(F.count_distinct(F.when(F.col("cluster") != -1, F.col("cluster"))).alias("clusters"),
                        F.count_if(F.col("cluster") == -1).alias("noise")).collect()[0]
    clustered = labels.where(F.col("cluster") != -1).select(F.lit("density").alias("labelling"), KEY, "cluster")
    sil = None
    n_clustered = labels.count() - counts["noise"]
    if counts["clusters"] >= 2 and n_clustered > counts["clusters"]:
        points = metrics.make_points(run.matrix, clustered, ["density"])
        sil = metrics.silhouette_summary(points, ["density"])["silhouette"].iloc[0]
        sil = None if pd.isna(sil) else float(sil)
    return spark.createDataFrame([(int(counts["clusters"]), int(counts["noise"]), sil)],
                                 "clusters bigint, noise bigint, silhouette double")


# -- method selection on stored labellings -------------------------------------------------------------

def select_stored(run: PortfolioRun, kmeans_name: str = presets.KMEANS_LABELLING,
                  ward_name: str = presets.WARD_LABELLING) -> dict:
    def build():
        names = [kmeans_name, ward_name]
        pts = metrics.make_points(run.pc_matrix, run.all_labels, names) \
            .where(F.col("labels")[0].isNotNull() & F.col("labels")[1].isNotNull())
        sil = metrics.silhouette_summary(pts, names)
        km, wd = (sil[sil["labelling"] == n]["silhouette"].iloc[0] for n in names)
        km = None if pd.isna(km) else float(km)
        wd = None if pd.isna(wd) else float(wd)
        agglomerative = wd is not None and (km is None or wd > km)
        return {"kmeans_silhouette": km, "ward_silhouette": wd,
                "selected_method": "agglomerative" if agglomerative else "kmeans",
                "selected_labelling": ward_name if agglomerative else kmeans_name}
    return _cache(run, f"select:{kmeans_name}:{ward_name}", build)


def select_method(spark: SparkSession, data_dir: str) -> DataFrame:
    s = select_stored(PortfolioRun.for_data(spark, data_dir))
    return spark.createDataFrame([(s["kmeans_silhouette"], s["ward_silhouette"], s["selected_method"],
                                   s["selected_labelling"])],
                                 "kmeans_silhouette double, ward_silhouette double, selected_method string, "
                                 "selected_labelling string")


CLUSTERED_TEXT = [KEY, *presets.TEXT_COLUMNS]


def _clustered_table(run: PortfolioRun, labels_long: DataFrame, kmeans_name: str, ward_name: str,
                     density_name: str, method: str, selected: str, archetypes: DataFrame) -> DataFrame:
    def one(name: str, col: str) -> DataFrame:
        return labels_long.where(F.col("labelling") == name).select(KEY, F.col("cluster").cast("int").alias(col))

    base = run.featured.select(*CLUSTERED_TEXT, *presets.KPIS)
    pcs = run.pc_scores
    arch = archetypes.select(F.col("cluster_id").alias("selected_cluster"), "cluster_label_name",
                             "cluster_description")
    out = base.join(pcs, KEY, "left").join(one(kmeans_name, "kmeans_cluster"), KEY, "left") \
        .join(one(ward_name, "hierarchical_cluster"), KEY, "left") \
        .join(one(density_name, "dbscan_cluster"), KEY, "left") \
        .join(one(selected, "selected_cluster"), KEY, "left") \
        .join(arch, "selected_cluster", "left")
    return out.select(*CLUSTERED_TEXT, *presets.KPIS, *[f"pc{j}" for j in range(1, 11)], "kmeans_cluster",
                      "hierarchical_cluster", "dbscan_cluster", F.lit(method).alias("selected_method"),
                      "selected_cluster", "cluster_label_name", "cluster_description")


def clustered_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustered table from the stored labellings and the selected method; written."""
    run = PortfolioRun.for_data(spark, data_dir)
    sel = select_stored(run)
    return run.store("clustered_stored", lambda: _clustered_table(
        run, run.all_labels, presets.KMEANS_LABELLING, presets.WARD_LABELLING, presets.DENSITY_LABELLING,
        sel["selected_method"], sel["selected_labelling"], run.archetypes(sel["selected_labelling"])))


def cluster_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh fits: k-means sweep and Ward on the PC scores, density on the matrix; choose, name, write."""
    run = PortfolioRun.for_data(spark, data_dir)
    s = sweep(run)
    k = s["best_k"]
    km_name = f"kmeans_k{k}"
    tree, leaves, mapping = ward_fit(run)
    wl = ward.ward_labels(spark, tree, leaves, mapping, k, name="ward")
    dl = density_labels(run).select(F.lit("density").alias("labelling"), KEY, "cluster")
    km = s["labels"].where(F.col("labelling") == km_name)
    labels = km.unionByName(wl).unionByName(dl)
    labels = run.store("fresh_labels", lambda: labels)
    sil = _estimated_silhouettes(run.pc_matrix, labels, [km_name, "ward"])
    km_s, wd_s = (sil[sil["labelling"] == n]["silhouette"].iloc[0] for n in [km_name, "ward"])
    agglomerative = not pd.isna(wd_s) and (pd.isna(km_s) or wd_s > km_s)
    selected = "ward" if agglomerative else km_name
    sel_labels = labels.where(F.col("labelling") == selected).select(KEY, "cluster")
    profile = profiles.cluster_profile(profiles.labelled_rows(run.featured, sel_labels))
    arch = cut_lineage(profiles.cluster_archetypes(profile))
    return run.store("clustered_fresh", lambda: _clustered_table(
        run, labels, km_name, "ward", "density", "agglomerative" if agglomerative else "kmeans", selected, arch))


# -- model evaluation ----------------------------------------------------------------------------------

def k_comparison_table(run: PortfolioRun) -> pd.DataFrame:
    def build():
        runs = [kmeans.KMeansRun(f"k{k}", k, 42) for k in presets.K_RANGE]
        fit = kmeans.fit_runs(run.matrix, runs)
        labels = run.store("k_comparison_labels", lambda: kmeans.assign_labels(run.matrix, fit.centers))
        names = [r.name for r in runs]
        pts = metrics.make_points(run.matrix, labels, names)
        sil = metrics.silhouette_summary(pts, names, sample_rows=metrics.SILHOUETTE_SAMPLE_ROWS)
        disp = metrics.dispersion_metrics(metrics.cluster_stats(pts), len(names))
        rows = []
        for r, d in zip(runs, disp):
            s = sil[sil["labelling"] == r.name]["silhouette"].iloc[0]
            rows.append({"k": r.k, "silhouette_score": None if pd.isna(s) else float(s),
                         "calinski_harabasz_score": d["calinski_harabasz"],
                         "davies_bouldin_score": d["davies_bouldin"], "inertia": fit.inertia[r.name]})
        table = pd.DataFrame(rows)

        def best(col, largest):
            vals = table.dropna(subset=[col])
            if vals.empty:
                return None
            pick = vals[col].max() if largest else vals[col].min()
            return int(vals[vals[col] == pick]["k"].iloc[0])

        table["best_k_silhouette"] = best("silhouette_score", True)
        table["best_k_calinski_harabasz"] = best("calinski_harabasz_score", True)
        table["best_k_davies_bouldin"] = best("davies_bouldin_score", False)
        return table
    return _cache(run, "k_comparison", build)


def k_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    table = k_comparison_table(PortfolioRun.for_data(spark, data_dir))
    return metrics.to_frame(spark, table, "k int, silhouette_score double, calinski_harabasz_score double, "
                                          "davies_bouldin_score double, inertia double, best_k_silhouette int, "
                                          "best_k_calinski_harabasz int, best_k_davies_bouldin int")


def evaluate_cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected stored labelling scored on the full matrix, beside fresh fits for each k."""
    run = PortfolioRun.for_data(spark, data_dir)
    selected = select_stored(run)["selected_labelling"]
    pts = metrics.make_points(run.matrix, run.all_labels, [selected])
    sil = metrics.silhouette_summary(pts, [selected], sample_rows=metrics.SILHOUETTE_SAMPLE_ROWS)["silhouette"].iloc[0]
    d = metrics.dispersion_metrics(metrics.cluster_stats(pts), 1)[0]
    rows = [(selected, int(d["clusters"]), None if pd.isna(sil) else float(sil), d["calinski_harabasz"],
             d["davies_bouldin"], d["inertia"])]
    for r in k_comparison_table(run).itertuples(index=False):
        rows.append((f"kmeans_k{r.k}", int(r.k), r.silhouette_score, r.calinski_harabasz_score,
                     r.davies_bouldin_score, r.inertia))
    clean = [tuple(None if isinstance(v, float) and np.isnan(v) else v for v in row) for row in rows]
    return spark.createDataFrame(clean, "labelling string, clusters int, silhouette double, "
                                        "calinski_harabasz double, davies_bouldin double, inertia double")


def _stability_k(run: PortfolioRun) -> int:
    """As many clusters as the stored k-means labelling has."""
    return max(2, run.labels(presets.KMEANS_LABELLING).select("cluster").distinct().count())


def stability_runs(run: PortfolioRun) -> pd.DataFrame:
    """Seed reruns and subsample refits, each compared with a fresh baseline fit on the full matrix."""
    def build():
        k = _stability_k(run)
        base = kmeans.KMeansRun("baseline", k, presets.STABILITY_SEEDS[0])
        seeds = [kmeans.KMeansRun(f"seed_{i}", k, s) for i, s in enumerate(presets.STABILITY_SEEDS)]
        subs = [kmeans.KMeansRun(f"sub_{i}", k, presets.SUBSAMPLE_SEED_BASE + i - 1, presets.SUBSAMPLE_FRACTION,
                                 42 + i) for i in range(1, presets.SUBSAMPLE_RUNS + 1)]
        runs = [base, *seeds, *subs]
        fit = kmeans.fit_runs(run.matrix, runs)
        labels = kmeans.assign_labels(run.matrix, fit.centers, renumber=False)
        keep = F.lit(False)
        for r in runs:
            keep = keep | ((F.col("labelling") == r.name) & kmeans.in_sample(r, fit.cuts.get(r.name)))
        labels = run.store("stability_labels", lambda: labels.where(keep))
        basel = labels.where(F.col("labelling") == "baseline").select(KEY, F.col("cluster").alias("cluster_a"))
        others = labels.where(F.col("labelling") != "baseline").select(
            F.col("labelling").alias("labelling_b"), KEY, F.col("cluster").alias("cluster_b"))
        cont = others.join(basel, KEY).groupBy("labelling_b", "cluster_a", "cluster_b") \
            .agg(F.count(F.lit(1)).alias("m")).withColumn("labelling_a", F.lit("baseline"))
        ari = {r["labelling_b"]: r["ari"] for r in metrics.adjusted_rand(cont).collect()}
        nmi = {r["labelling_b"]: r["nmi"] for r in metrics.normalized_mutual_info(cont).collect()}
        rows = []
        for group, kind, items in (("seed", "seed_rerun_vs_baseline", seeds),
                                   ("sub", "subsample_vs_reference", subs)):
            for i, r in enumerate(items):
                cost = np.sqrt(((fit.centers[r.name][:, None, :] - fit.centers["baseline"][None, :, :]) ** 2)
                               .sum(axis=2))
                match = metrics.min_cost_matching(cost)
                shift = float(np.mean([cost[a, b] for a, b in match]))
                rows.append({"evaluation_type": kind, "iteration": i if group == "seed" else i + 1,
                             "seed": r.seed, "sample_fraction": r.sample_fraction or 1.0,
                             "ari": ari.get(r.name), "nmi": nmi.get(r.name), "inertia": fit.inertia[r.name],
                             "centroid_shift": shift})
        return pd.DataFrame(rows)
    return _cache(run, "stability", build)


_RUN_SCHEMA = ("evaluation_type string, iteration int, seed int, sample_fraction double, ari double, nmi double, "
               "inertia double, centroid_shift double")


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    t = stability_runs(PortfolioRun.for_data(spark, data_dir))
    return metrics.to_frame(spark, t[t["evaluation_type"] == "seed_rerun_vs_baseline"], _RUN_SCHEMA)


def subsample_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    t = stability_runs(PortfolioRun.for_data(spark, data_dir))
    return metrics.to_frame(spark, t[t["evaluation_type"] == "subsample_vs_reference"], _RUN_SCHEMA)


def verdict(ari_mean: float | None, nmi_mean: float | None) -> str:
    if ari_mean is None or nmi_mean is None:
        return presets.STABILITY_VERDICT_LOW
    for floor, label in presets.STABILITY_VERDICTS:
        if ari_mean >= floor and nmi_mean >= floor:
            return label
    return presets.STABILITY_VERDICT_LOW


def stability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per check and pooled: mean, sample deviation (0 when undefined) and quartiles, with a verdict."""
    t = stability_runs(PortfolioRun.for_data(spark, data_dir))
    rows = []
    scopes = [(kind, t[t["evaluation_type"] == kind]) for kind in t["evaluation_type"].unique()]
    scopes.append(("pooled", t))
    for scope, frame in scopes:
        v = verdict(frame["ari"].mean(), frame["nmi"].mean())
        for metric in ["ari", "nmi", "centroid_shift", "inertia"]:
            x = frame[metric].dropna().to_numpy(float)
            if len(x) == 0:
                continue
            std = float(np.std(x, ddof=1)) if len(x) > 1 else 0.0
            q1, med, q3 = (float(np.quantile(x, q)) for q in (0.25, 0.5, 0.75))
            rows.append((scope, metric, len(x), float(x.mean()), std, q1, med, q3, v))
    return spark.createDataFrame(rows, "scope string, metric string, runs bigint, mean double, std double, "
                                       "q25 double, median double, q75 double, verdict string")


def evaluate_cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return stability_summary(spark, data_dir)
