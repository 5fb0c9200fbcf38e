"""The portfolio as a chain of stage tables, built lazily and shared within one run.

``PortfolioRun`` turns a data folder into the stage tables of the pipeline:
raw feed -> parsed lines -> cleaned (one current row per outlet) -> featured
(KPIs) -> scored (growth index) -> final (archetype and action). Each stage is
computed once per run; stages that many queries read are written as Parquet
under the run folder (inside ``spark.checkpoint.dir``) and read back, which
cuts their lineage and survives lost executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens import presets, session
from outletlens.operators import (
    actions, cleaning, features, kpis, metrics, monthly, profiles, reduction, scoring,
)
from outletlens.sources import tables


INPUT_TABLES = (tables.FIGURES, tables.COHORTS, tables.SAVED_VIEWS, tables.FEED_HEADERS)
_RUNS: dict[tuple, "PortfolioRun"] = {}
# Prefix of run folder names; a different prefix starts from scratch instead of reusing stages.
RUN_NAMESPACE = "portfolio"


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A digest of the input files (paths, sizes, modification times) and of the code that builds stages.

    The files' status is listed and added up by Spark; their content is not read.
    """
    paths = [p for p in (tables.table_path(spark, data_dir, name) for name in INPUT_TABLES) if p]
    parts = [session.package_digest(), data_dir.rstrip("/"), *paths]
    if paths:
        status = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        parts += [str(v) for v in files.agg(F.count(F.lit(1)), F.sum("length"), F.sum(status)).first()]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:20]


class PortfolioRun:
    """Stage tables of one pipeline run over one data folder."""

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str,
                 labelling: str = presets.DEFAULT_LABELLING) -> "PortfolioRun":
        """The run for this data folder, shared by every query of the session.

        Stage tables are deterministic functions of the input files, so a run is
        keyed by a fingerprint of those files: unchanged input reuses the
        materialised stages (and resumes after a stop), changed input starts a
        new run folder.
        """
        session.ship_package(spark)
        fp = input_fingerprint(spark, data_dir)
        key = (spark.sparkContext.applicationId, RUN_NAMESPACE, data_dir, fp, labelling)
        run = _RUNS.get(key)
        if run is None:
            run_dir = session.named_run_dir(spark, f"{RUN_NAMESPACE}-{fp}")
            run = cls(spark, data_dir, labelling=labelling, run_dir=run_dir)
            _RUNS[key] = run
        return run

    def __init__(self, spark: SparkSession, data_dir: str, labelling: str = presets.DEFAULT_LABELLING,
                 run_dir: str | None = None, materialize: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.labelling = labelling
        self.materialize = materialize
        self._run_dir = run_dir
        self._labels: dict[str, DataFrame] = {}
        self._archetypes: dict[str, DataFrame] = {}
        self._finals: dict[str, DataFrame] = {}

    # -- locations ---------------------------------------------------------

    @property
    def run_dir(self) -> str:
        if self._run_dir is None:
            self._run_dir = session.new_run_dir(self.spark, "run")
        return self._run_dir

    def stage_path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def store(self, name: str, df: "DataFrame | Callable[[], DataFrame]") -> DataFrame:
        """Write a stage once per run (or reuse a finished one) and continue from the file.

        ``df`` may be a callable, so that a finished stage is not even planned again.
        """
        if not self.materialize:
            return df() if callable(df) else df
        return self.spark.read.parquet(self.stored_path(name, df))

    def stored_path(self, name: str, df: "DataFrame | Callable[[], DataFrame]", fmt: str = "parquet") -> str:
        """The folder that holds a stage, written now unless a finished one is there."""
        path = self.stage_path(name)
        return session.finished_attempt(self.spark, path) \
            or session.write_attempt(df() if callable(df) else df, path, fmt)

    # -- inputs ------------------------------------------------------------

    @cached_property
    def raw(self) -> DataFrame:
        """The raw feed, spread over the cluster when the scan itself cannot split.

        Many feed files scan in parallel on their own; a feed kept as a few
        large unsplittable files would otherwise parse in a handful of tasks.
        """
        raw = tables.read_figures(self.spark, self.data_dir)
        parallelism = self.spark.sparkContext.defaultParallelism
        if raw.rdd.getNumPartitions() < parallelism:
            raw = raw.repartition(parallelism)
        return raw

    @cached_property
    def headers(self) -> DataFrame:
        return tables.read_headers(self.spark, self.data_dir)

    @cached_property
    def cohorts(self) -> DataFrame:
        return tables.read_cohorts(self.spark, self.data_dir)

    @cached_property
    def saved_views(self) -> DataFrame:
        return tables.read_saved_views(self.spark, self.data_dir)

    # -- cleaning ------------------------------------------------------------

    @cached_property
    def header_audit(self) -> DataFrame:
        return cleaning.standardize_headers(self.headers)

    @cached_property
    def parsed(self) -> DataFrame:
        """Every feed line typed, written once: the cleaned table, the quarantine and the
        monthly scores all read these typed columns instead of parsing the text again."""
        return self.store("parsed_lines", lambda: cleaning.parse_lines(self.raw))

    @cached_property
    def cleaned(self) -> DataFrame:
        return self.store("cleaned", lambda: cleaning.current_rows(self.parsed))

    @cached_property
    def monthly_scores(self) -> DataFrame:
        """Every outlet scored within each month of the feed."""
        return self.store("monthly_scores", lambda: monthly.monthly_scores(self.parsed))

    # -- features and scores ---------------------------------------------------

    @cached_property
    def featured(self) -> DataFrame:
        return kpis.operating_kpis(self.cleaned)

    @cached_property
    def bounds(self) -> dict[str, float | None]:
        return scoring.portfolio_bounds(self.featured)

    @cached_property
    def thresholds(self) -> dict[str, float | None]:
        return {name: self.bounds[name] for name, _, _ in presets.ACTION_THRESHOLDS}

    @cached_property
    def scored(self) -> DataFrame:
        return self.store("scored", lambda: scoring.score_table(self.featured, self.bounds))

    # -- labellings and archetypes -------------------------------------------

    def labels(self, labelling: str | None = None) -> DataFrame:
        """(restaurantid, cluster) of one stored labelling, repeats removed."""
        name = labelling or self.labelling
        if name not in self._labels:
            self._labels[name] = tables.distinct_labels(self.cohorts, name).select(presets.KEY, "cluster")
        return self._labels[name]

    def profile(self, labelling: str | None = None) -> DataFrame:
        return profiles.cluster_profile(profiles.labelled_rows(self.featured, self.labels(labelling)))

    def archetypes(self, labelling: str | None = None) -> DataFrame:
        name = labelling or self.labelling
        if name not in self._archetypes:
            self._archetypes[name] = session.cut_lineage(profiles.cluster_archetypes(self.profile(name)))
        return self._archetypes[name]

    def final(self, labelling: str | None = None) -> DataFrame:
        """Scored table with the labelling's cluster, archetype, action and reason."""
        name = labelling or self.labelling
        if name not in self._finals:
            def build() -> DataFrame:
                labels = self.labels(name).select(presets.KEY, F.col("cluster").alias("selected_cluster"))
                arch = self.archetypes(name).select(F.col("cluster_id").alias("selected_cluster"),
                                                    "cluster_label_name", "cluster_description")
                with_arch = self.scored.join(labels, presets.KEY, "left") \
                    .join(arch, "selected_cluster", "left")
                decided = actions.recommend(with_arch, self.thresholds)
                cols = [*self.scored.columns, "selected_cluster", "cluster_label_name", "cluster_description",
                        "strategy_recommendation", "recommendation_reason"]
                return decided.select(*cols)

            safe = "".join(ch if ch.isalnum() else "_" for ch in name)
            self._finals[name] = self.store(f"final_{safe}", build)
        return self._finals[name]

    # -- feature matrix and components ----------------------------------------

    @cached_property
    def complete(self) -> DataFrame:
        """Cleaned outlets whose 25 measures are all present."""
        return features.complete_rows(self.cleaned)

    @cached_property
    def feature_state(self) -> features.FeatureState:
        return features.fit_feature_state(self.complete)

    @cached_property
    def state_table(self) -> DataFrame:
        return self.store("feature_state", features.state_table(self.spark, self.feature_state))

    @cached_property
    def matrix(self) -> DataFrame:
        """(restaurantid, features): the scaled matrix of complete outlets."""
        return self.store("feature_matrix", features.apply_feature_state(self.cleaned, self.feature_state))

    @cached_property
    def pca(self) -> reduction.PcaModel:
        return reduction.fit_pca(self.matrix, self.feature_state.feature_names())

    @cached_property
    def pc_scores(self) -> DataFrame:
        return self.store("pc_scores", reduction.pca_scores(self.matrix, self.pca))

    @cached_property
    def pc_matrix(self) -> DataFrame:
        """PC scores as a matrix (restaurantid, features) of the fitted components only."""
        k = self.pca.n_components
        return self.pc_scores.select(presets.KEY, F.array(*[F.col(f"pc{j + 1}") for j in range(k)]).alias("features"))

    # -- stored labellings as points ---------------------------------------------

    @cached_property
    def labelling_names(self) -> list[str]:
        """Distinct labelling names (a handful of runs), sorted."""
        return sorted(r["labelling"] for r in self.cohorts.select("labelling").distinct().collect())

    @cached_property
    def all_labels(self) -> DataFrame:
        return tables.distinct_labels(self.cohorts)

    def points(self, names: list[str] | None = None, on: str = "matrix") -> DataFrame:
        matrix = self.matrix if on == "matrix" else self.pc_matrix
        return metrics.make_points(matrix, self.all_labels, names or self.labelling_names)
