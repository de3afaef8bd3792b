"""Jobs that describe and validate the connection tables before any fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.time import utc_week
from farpoint.operators import quality as Q
from farpoint.operators.cleaning import clean_records
from farpoint.operators.drift import numeric_drift
from farpoint.schema import NUMERIC_COLUMNS, RECORD_COLUMNS
from farpoint.session import read_table, run_folder

CATEGORY_COLUMNS = ["protocol_type", "service", "flag", "label"]


def repeated_record_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.repeated_records(read_table(spark, folder, "conn_train"), "conn_train").unionByName(
        Q.repeated_records(read_table(spark, folder, "conn_test"), "conn_test")
    )


def duplicate_content_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_content(read_table(spark, folder, "conn_train"))


def category_drift(spark: SparkSession, folder: str) -> DataFrame:
    return Q.category_counts(read_table(spark, folder, "conn_train"), read_table(spark, folder, "conn_test"), CATEGORY_COLUMNS)


def service_traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.service_traffic(read_table(spark, folder, "conn_train"))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return Q.feature_quantiles(read_table(spark, folder, "conn_train"))


def approx_distinct_per_column(spark: SparkSession, folder: str) -> DataFrame:
    return Q.distinct_counts(read_table(spark, folder, "conn_train"))


def record_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.record_quality(read_table(spark, folder, "conn_train"), "conn_train").unionByName(
        Q.record_quality(read_table(spark, folder, "conn_test"), "conn_test")
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_arrivals(read_table(spark, folder, "conn_train"))


def dataset_size(spark: SparkSession, folder: str, fraction: float = 1.0, seed: int = 42) -> DataFrame:
    return Q.dataset_size(read_table(spark, folder, "conn_train"), fraction, seed)


def sample_rows(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return Q.sample_rows(read_table(spark, folder, "conn_train"), fraction, seed)


def clean_connections(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Both connection tables repaired and written to ``out`` as one, with one row per source and ``conn_id``."""
    out = out or run_folder(spark, "clean_connections")
    columns = ["conn_id", *RECORD_COLUMNS, "start_ts", "recv_ts"]
    for source in ("train", "test"):
        records = Q.one_per_id(read_table(spark, folder, f"conn_{source}").select(columns))
        clean_records(records).select(F.lit(source).alias("source"), "*").write.mode("append").parquet(out)
    return spark.read.parquet(out)


def weekly_numeric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each week's held-out values have moved from the training records, per numeric column."""
    train, test = (read_table(spark, folder, name) for name in ("conn_train", "conn_test"))
    return numeric_drift(train, test, utc_week("start_ts"), NUMERIC_COLUMNS).withColumnRenamed("period", "week_start")
