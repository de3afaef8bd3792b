"""Jobs on the per-flag baseline model: distances, profile, score and flagged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators import anomalies as A
from farpoint.operators.flag_baseline import clustering_score as _score
from farpoint.operators.flag_baseline import fit_threshold_model, numeric_array, numeric_sql
from farpoint.schema import NUMERIC_COLUMNS
from farpoint.session import read_table, run_folder
from farpoint.sources.sinks import write_anomalies_json


def _fit(spark: SparkSession, folder: str):
    train = read_table(spark, folder, "conn_train")
    return train, fit_threshold_model(train)


def _scored_test(spark: SparkSession, folder: str):
    train, model = _fit(spark, folder)
    return model, model.score(read_table(spark, folder, "conn_test"))


def centroid_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of every complete training and held-out row to its flag's centroid."""
    train, model = _fit(spark, folder)
    test = read_table(spark, folder, "conn_test")
    cols = ["conn_id", "prediction", "dist"]
    return (
        model.baseline.assign(train).select(F.lit("train").alias("source"), *cols)
        .unionByName(model.baseline.assign(test).select(F.lit("test").alias("source"), *cols))
    )


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-flag cluster size, mean and maximum training distance, and centroid."""
    _, model = _fit(spark, folder)
    return model.profile_df


def clustering_score(spark: SparkSession, folder: str) -> DataFrame:
    """The unweighted mean of the per-cluster mean distances of the flag baseline."""
    _, model = _fit(spark, folder)
    return _score(model)


def flag_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Every scorable held-out row with its distance, threshold and 0/1 flag."""
    _, scored = _scored_test(spark, folder)
    return scored.select("conn_id", "prediction", "dist", "threshold", "anomaly")


def get_anomalies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Only the flagged held-out rows, with their numeric feature vector; also written as JSON lines."""
    out = out or run_folder(spark, "get_anomalies")
    _, scored = _scored_test(spark, folder)
    rows = A.flagged(scored).select(
        "conn_id", numeric_array().alias("features"), "prediction", "dist", "anomaly"
    )
    rows.write.mode("errorifexists").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_anomalies_json(stored, f"{out}/anomalies")
    return stored


def detection_by_label(spark: SparkSession, folder: str) -> DataFrame:
    _, scored = _scored_test(spark, folder)
    return A.by_label(scored)


def detection_by_attack_category(spark: SparkSession, folder: str) -> DataFrame:
    _, scored = _scored_test(spark, folder)
    return A.by_attack_category(scored, read_table(spark, folder, "attack_types"))


def anomalies_by_service_hour(spark: SparkSession, folder: str) -> DataFrame:
    _, scored = _scored_test(spark, folder)
    return A.by_service_hour(scored)


def top_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    _, scored = _scored_test(spark, folder)
    return A.top_anomalies(scored, 100)


def anomaly_top_dimension(spark: SparkSession, folder: str) -> DataFrame:
    _, scored = _scored_test(spark, folder)
    return A.top_dimension(scored, numeric_sql(), NUMERIC_COLUMNS)


def quantile_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    train, model = _fit(spark, folder)
    test = read_table(spark, folder, "conn_test")
    return A.quantile_thresholds(model.baseline.assign(train), model.baseline.assign(test), model.profile_df, 0.99)
