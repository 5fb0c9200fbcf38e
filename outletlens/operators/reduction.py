"""Principal components of the feature matrix.

The sample covariance is a distributed sum of per-batch product matrices of
the centred rows (NumPy on the executors, added by a map-side combined
``groupBy``); only the d x d result reaches the driver, where it is decomposed. Scores are a
projection of each row onto the components, one NumPy matrix product per
Arrow batch on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outletlens import presets


@dataclass(frozen=True)
class PcaModel:
    """Centring means, unit components (rows, sign-fixed), eigenvalues and the total variance."""

    feature_names: tuple[str, ...]
    means: tuple[float, ...]
    components: tuple[tuple[float, ...], ...]
    eigenvalues: tuple[float, ...]
    total_variance: float
    n_rows: int

    @property
    def n_components(self) -> int:
        return len(self.components)


_PRODUCT_SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()), T.StructField("s", T.DoubleType()),
])


def centred_products(matrix: DataFrame, means: list[float], features_col: str = "features") -> pd.DataFrame:
    """Sums over rows of (x_i - m_i)(x_j - m_j) for i <= j: d(d+1)/2 rows (i, j, s).

    Every Arrow batch is reduced to its own d x d product matrix with NumPy on
    the executor; the partial matrices are added by a ``groupBy`` that
    combines them map-side, so only a few thousand numbers are shuffled and
    returned, however many rows the matrix has.
    """
    mu = np.asarray(means, dtype=float)
    d = len(mu)
    iu, ju = np.triu_indices(d)

    def kernel(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf[features_col].to_numpy()).astype(float) - mu
            g = x.T @ x
            yield pd.DataFrame({"i": iu.astype("int32"), "j": ju.astype("int32"), "s": g[iu, ju]})

    partial = matrix.select(features_col).mapInPandas(kernel, _PRODUCT_SCHEMA)
    return partial.groupBy("i", "j").agg(F.sum("s").alias("s")).toPandas()


def fit_pca(matrix: DataFrame, feature_names: list[str], k: int = presets.PCA_COMPONENTS,
            features_col: str = "features") -> PcaModel:
    """Fit components of ``matrix[features_col]`` (array<double> of length d)."""
    d = len(feature_names)
    x = F.col(features_col)
    first = matrix.agg(F.count(F.lit(1)).alias("n"), *[F.avg(x[i]).alias(f"m{i}") for i in range(d)]).collect()[0]
    n = first["n"]
    m = min(k, n, d)
    if m < 2:
        raise ValueError(f"need at least 2 components, have {m} (rows={n}, columns={d})")
    means = [first[f"m{i}"] for i in range(d)]
    sums = centred_products(matrix, means, features_col)
    cov = np.zeros((d, d))
    for r in sums.itertuples(index=False):
        cov[r.i, r.j] = cov[r.j, r.i] = r.s / (n - 1)
    values, eigvecs = np.linalg.eigh(cov)
    order = np.argsort(-values, kind="stable")[:m]
    comps = []
    for idx in order:
        v = eigvecs[:, idx].copy()
        pivot = int(np.argmax(np.abs(v)))  # earliest feature on a tie
        if v[pivot] < 0:
            v = -v
        comps.append(tuple(float(t) for t in v))
    return PcaModel(tuple(feature_names), tuple(float(t) for t in means), tuple(comps),
                    tuple(float(values[i]) for i in order), float(np.trace(cov)), int(n))


def pca_scores(matrix: DataFrame, model: PcaModel, k: int = presets.PCA_COMPONENTS,
               features_col: str = "features") -> DataFrame:
    """(restaurantid, pc1..pck): each centred row projected onto the components; null beyond the fitted ones.

    The projection is one matrix product per Arrow batch on the executors; it
    needs no shuffle and keeps the input partitioning.
    """
    mu = np.asarray(model.means, dtype=float)
    weights = np.asarray(model.components, dtype=float).T
    fitted = model.n_components
    names = [f"pc{j + 1}" for j in range(k)]
    schema = T.StructType([T.StructField(presets.KEY, T.LongType()),
                           *[T.StructField(n, T.DoubleType()) for n in names]])

    def kernel(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            scores = (np.vstack(pdf[features_col].to_numpy()).astype(float) - mu) @ weights
            out = pd.DataFrame({presets.KEY: pdf[presets.KEY].to_numpy()})
            for j, n in enumerate(names):
                out[n] = scores[:, j] if j < fitted else np.nan
            yield out

    projected = matrix.select(presets.KEY, features_col).mapInPandas(kernel, schema)
    if fitted >= k:
        return projected
    return projected.select(presets.KEY, *[F.col(n) if j < fitted else F.lit(None).cast("double").alias(n)
                                           for j, n in enumerate(names)])


def variance_table(spark: SparkSession, model: PcaModel) -> DataFrame:
    rows, running = [], 0.0
    for j, ev in enumerate(model.eigenvalues):
        ratio = ev / model.total_variance if model.total_variance else None
        running += ratio or 0.0
        rows.append((j + 1, ev, ratio, running))
    return spark.createDataFrame(rows, "component int, explained_variance double, "
                                       "explained_variance_ratio double, cumulative_ratio double")


def loadings_table(spark: SparkSession, model: PcaModel) -> DataFrame:
    rows = [(j + 1, name, float(w)) for j, comp in enumerate(model.components)
            for name, w in zip(model.feature_names, comp)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def top_loadings(loadings: DataFrame, components: int = 4, n: int = 5) -> DataFrame:
    from pyspark.sql import Window

    sel = loadings.where(F.col("component") <= components)
    top = Window.partitionBy("component").orderBy(F.col("loading").desc(), F.col("feature"))
    bottom = Window.partitionBy("component").orderBy(F.col("loading").asc(), F.col("feature"))
    a = sel.select("component", F.lit("top").alias("direction"), F.row_number().over(top).alias("rank"),
                   "feature", "loading")
    b = sel.select("component", F.lit("bottom").alias("direction"), F.row_number().over(bottom).alias("rank"),
                   "feature", "loading")
    return a.unionByName(b).where(F.col("rank") <= n).select(
        F.col("component").cast("int"), "direction", F.col("rank").cast("int"), "feature", "loading")


def themes(loadings: DataFrame) -> DataFrame:
    """Theme scores per component (sum of |loading| of keyword-matching features) and the winner."""
    aggs = []
    for key, _, words in presets.PCA_THEMES:
        match = F.lit(False)
        for w in words:
            match = match | F.col("feature").contains(w)
        aggs.append(F.sum(F.when(match, F.abs(F.col("loading"))).otherwise(F.lit(0.0))).alias(key))
    scored = loadings.groupBy("component").agg(*aggs)
    keys = [k for k, _, _ in presets.PCA_THEMES]
    best = F.greatest(*[F.col(k) for k in keys])
    theme = F.lit(presets.PCA_THEME_NONE)
    for key, label, _ in reversed(presets.PCA_THEMES):
        theme = F.when(F.col(key) == best, F.lit(label)).otherwise(theme)
    return scored.select(F.col("component").cast("int"), *keys,
                         F.when(best <= 0, F.lit(presets.PCA_THEME_NONE)).otherwise(theme).alias("theme")) \
        .orderBy("component")
