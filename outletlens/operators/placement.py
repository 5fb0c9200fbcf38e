"""Place outlets that a clustering run missed in the nearest of its clusters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens import presets

KEY = presets.KEY


def place_in_clusters(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """restaurantid, cluster and distance of every row of ``scores`` that ``labels`` leaves out.

    ``scores`` has one column per component, ``labels`` a cluster per outlet. The nearest centroid counts, the
    smaller cluster number on a tie; null components are ignored. Without labelled rows nothing can be placed.
    """
    components = [c for c in scores.columns if c != KEY]
    labelled = scores.join(labels.select(KEY, "cluster"), KEY)
    # One row per cluster of a stored labelling.
    centroids = labelled.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in components]).toPandas().sort_values("cluster")
    numbers, centres = centroids["cluster"].to_numpy("int32"), centroids[components].to_numpy(float)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = frame[components].to_numpy(float)
            best, nearest = np.full(len(rows), np.inf), np.zeros(len(rows), "int32")
            for number, centre in zip(numbers, centres, strict=True):
                squared = (np.nan_to_num(rows - centre) ** 2).sum(axis=1)
                nearer = squared < best
                best[nearer], nearest[nearer] = squared[nearer], number
            yield pd.DataFrame({KEY: frame[KEY], "cluster": nearest, "distance": np.sqrt(best)})

    left_out = scores.join(labels.select(KEY), KEY, "left_anti")
    return left_out.where(F.lit(len(numbers) > 0)).mapInPandas(place, f"{KEY} long, cluster int, distance double")
