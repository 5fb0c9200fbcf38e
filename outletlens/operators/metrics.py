"""Quality metrics of cluster labellings over a feature matrix.

Inputs are "points": ``restaurantid``, ``features`` (array<double>) and
``labels`` (array<int>, one entry per labelling, null where a labelling has no
label for the row). Every labelling is scored in the same passes.

* Dispersion metrics (Calinski-Harabasz, Davies-Bouldin, inertia) need only
  per-cluster counts, centroids and distance sums: two partially aggregated
  passes, with the table of centroids written in between.
* The exact silhouette needs every pairwise distance. Rows are hashed into
  large blocks, every two blocks meet in one group, and a NumPy kernel turns
  them into one array of distance sums per row, with a place for each cluster
  of each labelling. A distance is computed once for both its rows. A task
  holds two blocks at a time, so memory does not grow with the table.
* The estimated silhouette scores a sample of fixed size against all rows, in
  one pass over the table.
* ARI and NMI need only the contingency table of two labellings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outletlens import presets
from outletlens.operators import blocks
from outletlens.session import cut_lineage

KEY = presets.KEY
# Every row is sent to each block, so larger blocks mean less to shuffle.
DEFAULT_BLOCK_ROWS = 150_000
# Distance sums that a block may hold: 256 MB.
SUMS_AT_ONCE = 1 << 25
TILE_ROWS = 256  # the distances between so many rows stay in a core's cache
# Rows scored by the sampled silhouette: enough for an absolute error of 0.02
# with probability 0.99 (Hoeffding bound on values in [-1, 1]).
SILHOUETTE_SAMPLE_ROWS = 26_500


# -- assembling points ---------------------------------------------------------------

def labels_wide(labels_long: DataFrame, names: Sequence[str]) -> DataFrame:
    """(restaurantid, labels array) from (labelling, restaurantid, cluster) rows, in ``names`` order."""
    names = list(names)
    pos = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("labelling"))
    per = labels_long.where(F.col("labelling").isin(*names)).groupBy(KEY).agg(
        F.map_from_entries(F.collect_list(F.struct(pos.cast("int"), F.col("cluster").cast("int")))).alias("m")
    )
    return per.select(KEY, F.array(*[F.col("m")[i + 1] for i in range(len(names))]).alias("labels"))


def make_points(matrix: DataFrame, labels_long: DataFrame, names: Sequence[str]) -> DataFrame:
    """Matrix rows with their labels; rows with no label in any labelling drop out."""
    return matrix.select(KEY, "features").join(labels_wide(labels_long, names), on=KEY, how="inner")


def _exploded(points: DataFrame) -> DataFrame:
    return points.select(KEY, "features", F.posexplode("labels").alias("j", "cluster")) \
        .where(F.col("cluster").isNotNull())


# -- dispersion metrics ------------------------------------------------------------------

def cluster_stats(points: DataFrame) -> pd.DataFrame:
    """Per (labelling index, cluster): size, centroid, inertia and mean distance to the centroid.

    The result is bounded by labellings x clusters and is returned to the driver.
    """
    ex = _exploded(points)
    cent = ex.groupBy("j", "cluster").agg(
        F.count(F.lit(1)).alias("size"),
        vector_to_array(Summarizer.mean(array_to_vector(F.col("features")))).alias("centroid"),
    )
    # Once written, its size is known, and Spark broadcasts it if it is small.
    joined = ex.join(cut_lineage(cent), on=["j", "cluster"], how="inner")
    sq = F.aggregate(F.zip_with("features", "centroid", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                     lambda acc, t: acc + t)
    per = joined.groupBy("j", "cluster").agg(
        F.first("size").alias("size"), F.first("centroid").alias("centroid"),
        F.sum(sq).alias("inertia"), F.avg(F.sqrt(sq)).alias("mean_dist"),
    )
    return per.toPandas()


def dispersion_metrics(stats: pd.DataFrame, n_labellings: int) -> list[dict]:
    """Calinski-Harabasz, Davies-Bouldin and total inertia per labelling index."""
    out = []
    for j in range(n_labellings):
        s = stats[stats["j"] == j].sort_values("cluster")
        k = len(s)
        n = int(s["size"].sum()) if k else 0
        rec = {"j": j, "clusters": k, "rows": n, "inertia": float(s["inertia"].sum()) if k else None,
               "calinski_harabasz": None, "davies_bouldin": None}
        if k >= 2:
            cents = np.vstack(s["centroid"].to_numpy())
            sizes = s["size"].to_numpy().astype(float)
            overall = (cents * sizes[:, None]).sum(axis=0) / sizes.sum()
            between = float((sizes * ((cents - overall) ** 2).sum(axis=1)).sum())
            within = float(s["inertia"].sum())
            if k < n:
                rec["calinski_harabasz"] = 1.0 if within == 0 else (between / (k - 1)) / (within / (n - k))
            spread = s["mean_dist"].to_numpy()
            worst = []
            for centre, own in zip(cents, spread, strict=True):
                dist = np.sqrt(((cents - centre) ** 2).sum(axis=1))
                apart = dist > 0  # leaves out the cluster itself
                worst.append(((own + spread[apart]) / dist[apart]).max(initial=0.0))
            rec["davies_bouldin"] = float(np.mean(worst))
        out.append(rec)
    return out


# -- silhouette --------------------------------------------------------------------------

_SUMS_SCHEMA = T.StructType([
    T.StructField(KEY, T.LongType()), T.StructField("labels", T.ArrayType(T.IntegerType())),
    T.StructField("sums", T.ArrayType(T.DoubleType())),
])
_MISSING = -(2 ** 31)


def _with_plain_labels(points: DataFrame) -> DataFrame:
    """Points whose missing labels are a number, so that they arrive in Python as plain arrays."""
    return points.select(KEY, "features",
                         F.transform("labels", lambda c: F.coalesce(c, F.lit(_MISSING))).alias("labels"))


class _Clusters:
    """The clusters of all labellings, each with a place in an array of sums."""

    def __init__(self, sizes: pd.DataFrame, n_labellings: int):
        """``sizes`` has the rows of each cluster: j (the labelling's index), cluster and rows."""
        per = [sizes[sizes["j"] == j].sort_values("cluster") for j in range(n_labellings)]
        self.names = [p["cluster"].to_numpy() for p in per]
        self.rows = [p["rows"].to_numpy() for p in per]
        self.first = np.cumsum([0, *map(len, per)])

    def __len__(self) -> int:
        return int(self.first[-1])

    def members(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the clusters found in ``labels`` (rows x labellings), and which rows belong to each."""
        member, j = np.nonzero(labels != _MISSING)
        place = np.zeros(len(member), dtype=int)
        for i, names in enumerate(self.names):
            place[j == i] = self.first[i] + np.searchsorted(names, labels[member[j == i], i])
        found, column = np.unique(place, return_inverse=True)
        belongs = np.zeros((len(labels), len(found)))
        belongs[member, column] = 1.0
        return found, belongs

    def silhouettes(self, sums: np.ndarray, own: np.ndarray, j: int) -> np.ndarray:
        """Silhouette values of rows with the clusters ``own`` in labelling ``j`` (0 for a singleton's member)."""
        rows, each = self.rows[j].astype(float), np.arange(len(own))
        place = np.searchsorted(self.names[j], own)
        sums = sums[:, self.first[j]:self.first[j + 1]]
        a = sums[each, place] / np.maximum(rows[place] - 1, 1)
        means = sums / rows
        means[each, place] = np.inf
        b = means.min(axis=1)
        larger = np.maximum(a, b)
        apart = (rows[place] > 1) & (larger > 0) & np.isfinite(b)
        return np.where(apart, (np.where(apart, b, 0.0) - a) / np.where(apart, larger, 1.0), 0.0)


def silhouette_sums(points: DataFrame, clusters: _Clusters, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per row and block: the row's labels and its distance sums to the block's members of every cluster."""
    cores = points.sparkSession.sparkContext.defaultParallelism
    block_rows = min(block_rows, max(blocks.STEP, SUMS_AT_ONCE // max(1, len(clusters))))
    n_blocks = max(math.ceil(math.sqrt(8 * cores)), math.ceil(points.count() / block_rows))

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        one, two = blocks.sides(pdf, n_blocks)
        if len(one) == 0 or len(two) == 0:
            return pd.DataFrame({f.name: [] for f in _SUMS_SCHEMA}, dtype=object)
        sides = []
        for rows in (one,) if one is two else (one, two):
            sides.append((rows[KEY].to_numpy(), blocks.matrix(rows["features"]), np.vstack(rows["labels"]),
                          np.zeros((len(rows), len(clusters)))))
        (_, x, labels, sums), (_, y, theirs, their_sums) = sides[0], sides[-1]
        mine, others = ([(slice(i, i + TILE_ROWS), *clusters.members(m[i:i + TILE_ROWS]))
                         for i in range(0, len(m), TILE_ROWS)] for m in (labels, theirs))
        room = np.empty(TILE_ROWS * TILE_ROWS)
        for i, (part, found, belongs) in enumerate(mine):
            for k, (other, their_found, they_belong) in enumerate(others):
                if one is two and k < i:
                    continue
                dist = blocks.squared_distances(x[part], y[other], room)
                np.sqrt(dist, out=dist)
                if one is two and i == k:
                    np.fill_diagonal(dist, 0.0)
                else:
                    their_sums[other, found] += (belongs.T @ dist).T
                sums[part, their_found] += dist @ they_belong
        return pd.concat([pd.DataFrame({KEY: ids, "labels": list(labels), "sums": list(sums)})
                          for ids, _, labels, sums in sides])

    return blocks.meet_all(_with_plain_labels(points), n_blocks).groupBy("pair").applyInPandas(kernel, _SUMS_SCHEMA)


def sampled_silhouette_sums(points: DataFrame, clusters: _Clusters, sample_rows: int, seed: int) -> DataFrame:
    """As ``silhouette_sums``, for a sample of the rows of each labelling, compared with every row.

    The key's hash decides: a labelling of n rows keeps those in the lowest (sample_rows + 6 sqrt(sample_rows)) / n
    of the hash range, which is at least ``sample_rows`` rows but for one case in a billion, and all of them if it
    has fewer. The sample has a fixed size, so every task gets it whole and the table streams past it.
    """
    spark = points.sparkSession
    wanted = sample_rows + 6 * math.sqrt(sample_rows)
    place = F.xxhash64(F.col(KEY), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    chosen = F.array(*[F.when(place < F.lit(wanted / max(1, int(rows.sum()))), F.col("labels")[j])
                       for j, rows in enumerate(clusters.rows)])
    plain = _with_plain_labels(points)
    sample = _with_plain_labels(points.withColumn("labels", chosen)) \
        .where(F.exists("labels", lambda c: c != _MISSING)).toArrow().to_pandas()
    if sample.empty:
        return spark.createDataFrame([], _SUMS_SCHEMA)
    shared = spark.sparkContext.broadcast(
        (sample[KEY].to_numpy(), blocks.matrix(sample["features"]), np.vstack(sample["labels"])))

    def kernel(batches):
        ids, x, labels = shared.value
        sums = np.zeros((len(ids), len(clusters)))
        room = np.empty(TILE_ROWS * TILE_ROWS)
        for pdf in batches:
            for i in range(0, len(pdf), TILE_ROWS):
                part = pdf.iloc[i:i + TILE_ROWS]
                others, keys = blocks.matrix(part["features"]), part[KEY].to_numpy()
                found, belongs = clusters.members(np.vstack(part["labels"]))
                sampled = np.isin(ids, keys)
                for k in range(0, len(ids), TILE_ROWS):
                    tile = slice(k, k + TILE_ROWS)
                    dist = blocks.squared_distances(x[tile], others, room)
                    np.sqrt(dist, out=dist)
                    if sampled[tile].any():
                        dist[ids[tile, None] == keys[None, :]] = 0.0  # of a row to itself
                    sums[tile, found] += dist @ belongs
        yield pd.DataFrame({KEY: ids, "labels": list(labels), "sums": list(sums)})

    # Each task returns one row per sampled row, so there are as many tasks as cores, with equal shares of the table.
    return plain.repartition(spark.sparkContext.defaultParallelism, KEY).mapInPandas(kernel, _SUMS_SCHEMA)


def silhouette_values(sums: DataFrame, clusters: _Clusters) -> DataFrame:
    """Per (row, labelling): the silhouette value s (0 for a singleton's member)."""
    totals = sums.groupBy(KEY, "labels").agg(
        vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias("sums"))

    def kernel(batches):
        for pdf in batches:
            if len(pdf):
                ids, labels, sums = pdf[KEY].to_numpy(), np.vstack(pdf["labels"]), np.vstack(pdf["sums"])
                for j in range(labels.shape[1]):
                    keep = labels[:, j] != _MISSING
                    if keep.any():
                        yield pd.DataFrame({KEY: ids[keep], "j": j,
                                            "s": clusters.silhouettes(sums[keep], labels[keep, j], j)})

    return totals.mapInPandas(kernel, f"{KEY} bigint, j int, s double")


def silhouette_summary(points: DataFrame, names: Sequence[str], sample_rows: int | None = None,
                       seed: int = 42, block_rows: int = DEFAULT_BLOCK_ROWS) -> pd.DataFrame:
    """Per labelling: rows, clusters, rows scored and mean silhouette (exact when every row is scored).

    With ``sample_rows`` set, each labelling is estimated from at least that many of its rows, or all of them if it
    has fewer; each is scored against every row.
    """
    names = list(names)
    sizes = _exploded(points).groupBy("j", "cluster").agg(F.count(F.lit(1)).alias("rows")).toPandas()
    clusters = _Clusters(sizes, len(names))
    if sample_rows is None:
        sums = silhouette_sums(points, clusters, block_rows)
    else:
        sums = sampled_silhouette_sums(points, clusters, sample_rows, seed)
    means = silhouette_values(sums, clusters).groupBy("j").agg(F.avg("s").alias("silhouette"),
                                                               F.count(F.lit(1)).alias("scored")).toPandas()
    out = []
    for j, name in enumerate(names):
        rows, n_clusters = int(clusters.rows[j].sum()), len(clusters.rows[j])
        m = means[means["j"] == j]
        sil = float(m["silhouette"].iloc[0]) if len(m) else None
        scored_n = int(m["scored"].iloc[0]) if len(m) else 0
        if n_clusters < 2 or n_clusters > rows - 1:
            sil = None
        out.append({"labelling": name, "rows": rows, "clusters": n_clusters, "sample_rows": scored_n,
                    "silhouette": sil, "exact": scored_n == rows})
    return pd.DataFrame(out)


# -- agreement between labellings -------------------------------------------------------------

def contingency(labels_long: DataFrame) -> DataFrame:
    """Counts per (labelling_a < labelling_b, cluster_a, cluster_b) over outlets labelled in both."""
    a = labels_long.select(KEY, F.col("labelling").alias("labelling_a"), F.col("cluster").alias("cluster_a"))
    b = labels_long.select(KEY, F.col("labelling").alias("labelling_b"), F.col("cluster").alias("cluster_b"))
    pairs = a.join(b, on=KEY, how="inner").where(F.col("labelling_a") < F.col("labelling_b"))
    return pairs.groupBy("labelling_a", "labelling_b", "cluster_a", "cluster_b").agg(
        F.count(F.lit(1)).alias("m"))


def _comb2(c):
    return c * (c - F.lit(1)) / F.lit(2.0)


def adjusted_rand(cont: DataFrame) -> DataFrame:
    pair = ["labelling_a", "labelling_b"]
    cells = cont.groupBy(*pair).agg(F.sum("m").alias("n"), F.sum(_comb2(F.col("m").cast("double"))).alias("t"))
    rows = cont.groupBy(*pair, "cluster_a").agg(F.sum("m").alias("r")).groupBy(*pair) \
        .agg(F.sum(_comb2(F.col("r").cast("double"))).alias("ra"))
    cols = cont.groupBy(*pair, "cluster_b").agg(F.sum("m").alias("c")).groupBy(*pair) \
        .agg(F.sum(_comb2(F.col("c").cast("double"))).alias("rb"))
    j = cells.join(rows, pair).join(cols, pair)
    # One shared outlet makes no pair; the labellings then agree trivially.
    expected = F.coalesce(F.try_divide(F.col("ra") * F.col("rb"), _comb2(F.col("n").cast("double"))), F.lit(0.0))
    denom = (F.col("ra") + F.col("rb")) / F.lit(2.0) - expected
    ari = F.when(denom == 0, F.lit(1.0)).otherwise((F.col("t") - expected) / denom)
    return j.select(*pair, F.col("n").cast("long"), ari.alias("ari"))


def normalized_mutual_info(cont: DataFrame) -> DataFrame:
    pair = ["labelling_a", "labelling_b"]
    n = cont.groupBy(*pair).agg(F.sum("m").alias("n"))
    ra = cont.groupBy(*pair, "cluster_a").agg(F.sum("m").alias("ma"))
    rb = cont.groupBy(*pair, "cluster_b").agg(F.sum("m").alias("mb"))
    cells = cont.join(n, pair).join(ra, [*pair, "cluster_a"]).join(rb, [*pair, "cluster_b"])
    p = F.col("m") / F.col("n")
    mi = cells.groupBy(*pair).agg(F.sum(p * F.log(p * F.col("n") / F.col("ma") * F.col("n") / F.col("mb")))
                                  .alias("mi"))
    ha = ra.join(n, pair).groupBy(*pair).agg(
        (-F.sum((F.col("ma") / F.col("n")) * F.log(F.col("ma") / F.col("n")))).alias("ha"),
        F.count(F.lit(1)).alias("ka"))
    hb = rb.join(n, pair).groupBy(*pair).agg(
        (-F.sum((F.col("mb") / F.col("n")) * F.log(F.col("mb") / F.col("n")))).alias("hb"),
        F.count(F.lit(1)).alias("kb"))
    j = n.join(mi, pair).join(ha, pair).join(hb, pair)
    nmi = (F.when((F.col("ka") == 1) & (F.col("kb") == 1), F.lit(1.0))
           .when((F.col("ka") == 1) | (F.col("kb") == 1), F.lit(0.0))
           .otherwise(F.col("mi") / ((F.col("ha") + F.col("hb")) / F.lit(2.0))))
    return j.select(*pair, F.col("n").cast("long"), nmi.alias("nmi"))


# -- centroid shift ------------------------------------------------------------------------------

def min_cost_matching(cost: np.ndarray) -> list[tuple[int, int]]:
    """Assignment with least total cost (Hungarian method); rectangular inputs match min(rows, cols) pairs."""
    cost = np.asarray(cost, dtype=float)
    transposed = cost.shape[0] > cost.shape[1]
    c = cost.T if transposed else cost
    n, m = c.shape
    u = np.zeros(n + 1)
    v = np.zeros(m + 1)
    p = np.zeros(m + 1, dtype=int)
    way = np.zeros(m + 1, dtype=int)
    for i in range(1, n + 1):
        p[0] = i
        j0 = 0
        minv = np.full(m + 1, np.inf)
        used = np.zeros(m + 1, dtype=bool)
        while True:
            used[j0] = True
            i0 = p[j0]
            delta, j1 = np.inf, 0
            for j in range(1, m + 1):
                if not used[j]:
                    cur = c[i0 - 1, j - 1] - u[i0] - v[j]
                    if cur < minv[j]:
                        minv[j] = cur
                        way[j] = j0
                    if minv[j] < delta:
                        delta, j1 = minv[j], j
            for j in range(m + 1):
                if used[j]:
                    u[p[j]] += delta
                    v[j] -= delta
                else:
                    minv[j] -= delta
            j0 = j1
            if p[j0] == 0:
                break
        while True:
            j1 = way[j0]
            p[j0] = p[j1]
            j0 = j1
            if j0 == 0:
                break
    pairs = [(p[j] - 1, j - 1) for j in range(1, m + 1) if p[j] != 0]
    return [(b, a) for a, b in pairs] if transposed else pairs


def centroid_shift(points: DataFrame, names: Sequence[str]) -> pd.DataFrame:
    """Per pair of labellings: matched centroid pairs and their mean distance.

    Rows are those labelled in both; a side's noise label (-1) is left out of
    that side's centroids. Centroids are small (clusters x features) and are
    matched on the driver.
    """
    names = list(names)
    ex = _exploded(points).where(F.col("cluster") != -1)
    both = points.select(KEY, "labels")
    rows = []
    cents = {}
    pairs = [(a, b) for a in range(len(names)) for b in range(len(names)) if names[a] < names[b]]
    if not pairs:
        return pd.DataFrame(columns=["labelling_a", "labelling_b", "matched_pairs", "centroid_shift"])
    # One pass: per (pair, side, cluster) centroid over rows labelled in both labellings of the pair.
    pair_rows = both.select(KEY, F.explode(F.array(*[
        F.when(F.col("labels")[a].isNotNull() & F.col("labels")[b].isNotNull(), F.lit(i))
        for i, (a, b) in enumerate(pairs)])).alias("pair")).where(F.col("pair").isNotNull())
    side_a = F.element_at(F.array(*[F.lit(a) for a, _ in pairs]), F.col("pair") + 1)
    side_b = F.element_at(F.array(*[F.lit(b) for _, b in pairs]), F.col("pair") + 1)
    joined = ex.join(pair_rows, KEY).where((side_a == F.col("j")) | (side_b == F.col("j")))
    cent = joined.groupBy("pair", "j", "cluster").agg(
        vector_to_array(Summarizer.mean(array_to_vector(F.col("features")))).alias("centroid")).toPandas()
    for (pair, j), g in cent.groupby(["pair", "j"]):
        cents[(int(pair), int(j))] = np.vstack(g.sort_values("cluster")["centroid"].to_numpy())
    for i, (a, b) in enumerate(pairs):
        ca, cb = cents.get((i, a)), cents.get((i, b))
        if ca is None or cb is None:
            rows.append((names[a], names[b], 0, None))
            continue
        cost = np.sqrt(((ca[:, None, :] - cb[None, :, :]) ** 2).sum(axis=2))
        match = min_cost_matching(cost)
        rows.append((names[a], names[b], len(match), float(np.mean([cost[x, y] for x, y in match]))))
    return pd.DataFrame(rows, columns=["labelling_a", "labelling_b", "matched_pairs", "centroid_shift"])


def to_frame(spark: SparkSession, pdf: pd.DataFrame, schema: str) -> DataFrame:
    """A small driver-side result as a DataFrame with an explicit schema."""
    records = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in rec)
               for rec in pdf.itertuples(index=False, name=None)]
    return spark.createDataFrame(records, schema)
