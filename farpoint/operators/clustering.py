"""Clustering estimators, centroid tables and cluster assignment.

MLlib fits the k-means models; this module turns a fitted model into k-row tables (one row
per cluster id, including ids the fit left without a centre) and assigns rows to
clusters either by the model's own rule or by the exactly nearest centre.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.operators.mixture import MixtureModel, fit_mixture

ALGORITHMS = ("kmeans", "bisecting_kmeans", "gaussian_mixture")

CENTROID_SCHEMA = T.StructType([
    T.StructField("prediction", T.IntegerType(), False),
    T.StructField("centroid", T.ArrayType(T.DoubleType()), True),
])


def fit_clusters(rows: DataFrame, algorithm: str, k: int, seed: int = 1, **params):
    """Fit ``algorithm`` to the ``features`` of ``rows``; settings not given keep their defaults."""
    if algorithm == "kmeans":
        return KMeans(k=k, seed=seed, **params).fit(rows)
    if algorithm == "bisecting_kmeans":
        return BisectingKMeans(k=k, seed=seed, **params).fit(rows)
    if algorithm == "gaussian_mixture":
        return fit_mixture(rows, k, seed, **params)
    raise ValueError(f"unknown algorithm {algorithm!r}; expected one of {ALGORITHMS}")


def centres(model) -> list[list[float]]:
    """Cluster centres of a fitted model; for a mixture, the component means."""
    found = model.means if isinstance(model, MixtureModel) else model.clusterCenters()
    return [list(map(float, c)) for c in found]


def centroid_table(spark: SparkSession, model, k: int) -> DataFrame:
    """k rows ``prediction, centroid``; ids without a centre get a NULL centroid."""
    cs = centres(model)
    rows = [(i, cs[i] if i < len(cs) else None) for i in range(k)]
    return spark.createDataFrame(rows, CENTROID_SCHEMA)


def squared_distances(features: Column, centre_list: list[list[float]]) -> Column:
    """Array of squared distances from ``features`` (array<double>) to each centre.

    Tasks compute them with NumPy on Arrow batches, dimension by dimension for all rows and
    centres at once, so that a row costs little whatever k and d are.
    """
    to = np.array(centre_list, dtype=float)

    @F.arrow_udf("array<double>")
    def squares(x: pa.Array) -> pa.Array:
        rows = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)
        total = np.zeros((len(rows), len(to)))
        for i in range(to.shape[1]):
            total += (rows[:, i, None] - to[:, i]) ** 2
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(to), pa.int32()), pa.array(total.reshape(-1)))

    return squares(features)


def with_nearest(df: DataFrame, features: Column, centre_list: list[list[float]],
                 prediction: str = "prediction", dist: str = "dist") -> DataFrame:
    """Adds the index of the exactly nearest centre (ties to the lower index) and the distance."""
    staged = df.withColumn("_sq", squared_distances(features, centre_list))
    best = F.array_min("_sq")
    return staged.withColumn(prediction, (F.array_position("_sq", best) - 1).cast("int")).withColumn(
        dist, F.sqrt(best)
    ).drop("_sq")


def cluster_members(assigned: DataFrame, cluster: int, columns=("features",)) -> DataFrame:
    """The rows assigned to one cluster, kept distributed."""
    return assigned.where(F.col("prediction") == F.lit(int(cluster))).select(*columns)
