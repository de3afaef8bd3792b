"""Per-cluster profiles, the clustering score and the anomaly flag.

A profile has one row per cluster id ``0..k-1``: size, mean and maximum training
distance.  It is computed in one partial-then-final hash aggregation, so a cluster
that holds a third of all rows costs no more than any other: every task
pre-aggregates its share before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_from_distances(scored: DataFrame, k: int, extra: DataFrame | None = None) -> DataFrame:
    """k-row profile ``prediction, n, mean_dist, threshold`` from rows with ``prediction, dist``.

    Cluster ids without rows get ``n = 0`` and a mean and threshold of 0.0.
    ``extra`` (one row per prediction) is joined on when given, e.g. centroids.
    """
    spark = scored.sparkSession
    agg = scored.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("dist").alias("mean_dist"),
        F.max("dist").alias("threshold"),
    )
    ids = spark.range(k).select(F.col("id").cast("int").alias("prediction"))
    # One row per cluster, like the model that the driver holds.
    prof = ids.join(F.broadcast(agg), "prediction", "left").select(
        "prediction",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("mean_dist", F.lit(0.0)).alias("mean_dist"),
        F.coalesce("threshold", F.lit(0.0)).alias("threshold"),
    )
    if extra is not None:
        prof = prof.join(F.broadcast(extra), "prediction", "left")
    return prof


def score_from_profile(profile: DataFrame, k: int) -> DataFrame:
    """One row ``k, n_nonempty, score``: the unweighted mean of the k per-cluster means.

    Empty clusters add 0 and still count in ``k``, so a clustering that leaves
    clusters empty scores lower; ``n_nonempty`` makes that visible.
    """
    return profile.agg(
        F.lit(k).cast("int").alias("k"),
        F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).cast("int").alias("n_nonempty"),
        (F.sum("mean_dist") / F.lit(float(k))).alias("score"),
    )


def flag_column(dist: str = "dist", threshold: str = "threshold") -> Column:
    """1 when the distance strictly exceeds the threshold, else 0; NaN never flags."""
    d = F.col(dist)
    return F.when((d > F.col(threshold)) & ~F.isnan(d), F.lit(1)).otherwise(F.lit(0)).cast("int")


def cluster_mean_distance(profile: DataFrame) -> DataFrame:
    """``prediction, mean_dist`` of a profile; 0 for an empty cluster."""
    return profile.select("prediction", "mean_dist")


def cluster_thresholds(profile: DataFrame) -> DataFrame:
    """``prediction, threshold`` of a profile: the largest training distance, 0 for an empty cluster."""
    return profile.select("prediction", "threshold")
