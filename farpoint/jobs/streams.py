"""Streaming jobs over the connection tables and run reports.

Each job reads its input table as a stream, runs until everything available has
been processed, and returns the table its sink wrote.  A job given the same ``out``
folder again resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.functions.text import is_attack
from farpoint.functions.time import seconds_between, utc_day
from farpoint.operators.flag_baseline import fit_threshold_model
from farpoint.schema import TABLE_COLUMNS
from farpoint.session import read_table, run_folder
from farpoint.sources import csv_lines as C
from farpoint.sources.reports import parse_reports
from farpoint.streaming.runtime import read_files, read_latest, run_updates, table_stream, to_files

LATENESS = "3 days"


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _schema_of(df: DataFrame) -> T.StructType:
    return T.StructType(list(df.schema.fields))


def stream_ingest_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse CSV lines as they land: valid records to the connections table, the rest to quarantine.

    Two queries share the source, each with its own progress; quarantined rows keep
    the raw line text.
    """
    out = out or run_folder(spark, "stream_ingest_lines")
    keep = ("line_id", "file_name", "line_no", "_raw")
    lines = table_stream(spark, _path(folder, "conn_lines")).withColumn("_raw", F.col("line"))
    typed = C.records(C.parse_lines(lines, keep=keep), keep=keep)
    to_files(typed.where("valid").drop("_raw"), f"{out}/connections", f"{out}/checkpoint/connections")
    to_files(typed.where("NOT valid").withColumnRenamed("_raw", "line"), f"{out}/quarantine", f"{out}/checkpoint/quarantine")
    schema = _schema_of(typed.drop("_raw"))
    valid = read_files(spark, f"{out}/connections", schema)
    bad = read_files(spark, f"{out}/quarantine", schema)
    return valid.unionByName(bad)


def stream_dedup_records(spark: SparkSession, folder: str, out: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """One row per conn_id, whenever its copies arrive (state keyed by id)."""
    out = out or run_folder(spark, "stream_dedup_records")
    stream = table_stream(spark, _path(folder, "conn_train"), max_files_per_trigger=files_per_batch)
    stream = stream.dropDuplicates(["conn_id"])
    to_files(stream, f"{out}/records", f"{out}/checkpoint")
    return read_files(spark, f"{out}/records", _schema_of(stream))


def stream_flag_anomalies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Score held-out rows as they arrive against the batch-built flag baseline; emit the flagged ones."""
    out = out or run_folder(spark, "stream_flag_anomalies")
    model = fit_threshold_model(read_table(spark, folder, "conn_train"))
    scored = model.score(table_stream(spark, _path(folder, "conn_test")))
    flagged = scored.where(F.col("anomaly") == 1).select("conn_id", "prediction", "dist", "threshold")
    to_files(flagged, f"{out}/anomalies", f"{out}/checkpoint", fmt="json")
    return read_files(spark, f"{out}/anomalies", _schema_of(flagged), fmt="json")


def stream_anomaly_counts(spark: SparkSession, folder: str, out: str | None = None, lateness: str = LATENESS,
                          files_per_batch: int | None = None) -> DataFrame:
    """Hourly scored and flagged held-out rows; rows up to ``lateness`` late still count."""
    out = out or run_folder(spark, "stream_anomaly_counts")
    model = fit_threshold_model(read_table(spark, folder, "conn_train"))
    scored = model.score(table_stream(spark, _path(folder, "conn_test"), max_files_per_trigger=files_per_batch))
    counts = (
        scored.withWatermark("start_ts", lateness)
        .groupBy(F.window("start_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_scored"), F.sum("anomaly").cast("long").alias("n_anomalies"))
        .select(F.col("w.start").alias("window_start"), "n_scored", "n_anomalies")
    )
    run_updates(counts, f"{out}/updates", f"{out}/checkpoint")
    return read_latest(spark, f"{out}/updates", _schema_of(counts), ["window_start"])


def windowed_traffic_counts(spark: SparkSession, folder: str, out: str | None = None, lateness: str = LATENESS,
                            files_per_batch: int | None = None) -> DataFrame:
    """Hourly connections, attacks and bytes per service; each conn_id counted once."""
    out = out or run_folder(spark, "windowed_traffic_counts")
    stream = table_stream(spark, _path(folder, "conn_train"), max_files_per_trigger=files_per_batch)
    stream = stream.withWatermark("start_ts", lateness)
    # Copies share conn_id and start_ts, so deduplicating on both lets the state expire.
    once = stream.dropDuplicates(["conn_id", "start_ts"])
    bytes_ = F.coalesce(F.col("src_bytes").cast("long"), F.lit(0)) + F.coalesce(F.col("dst_bytes").cast("long"), F.lit(0))
    counts = (
        once.groupBy(F.window("start_ts", "1 hour").alias("w"), "service")
        .agg(
            F.count(F.lit(1)).alias("n_conn"),
            F.sum(F.when(is_attack("label"), 1).otherwise(0)).cast("long").alias("n_attack"),
            F.sum(bytes_).cast("long").alias("bytes"),
        )
        .select(F.col("w.start").alias("window_start"), "service", "n_conn", "n_attack", "bytes")
    )
    run_updates(counts, f"{out}/updates", f"{out}/checkpoint")
    return read_latest(spark, f"{out}/updates", _schema_of(counts), ["window_start", "service"])


def stream_run_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse report files as sweeps write them; a file seen twice is recorded once."""
    out = out or run_folder(spark, "stream_run_reports")
    reports = table_stream(spark, _path(folder, "run_reports")).dropDuplicates(["report_id"])
    parsed = parse_reports(reports)
    to_files(parsed, f"{out}/results", f"{out}/checkpoint")
    return read_files(spark, f"{out}/results", _schema_of(parsed))


def merge_records_by_id(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert daily batches of both tables into one table keyed by (source, conn_id)."""
    from farpoint.plans.merge import merge_daily, read_merged

    out = out or run_folder(spark, "merge_records_by_id")
    train = read_table(spark, folder, "conn_train").select(F.lit("train").alias("source"), *TABLE_COLUMNS)
    test = read_table(spark, folder, "conn_test").select(F.lit("test").alias("source"), *TABLE_COLUMNS)
    merge_daily([train, test], out, "recv_ts")
    return read_merged(spark, out, ["source", "conn_id"]).select("source", *TABLE_COLUMNS)


def late_arrival_stream(spark: SparkSession, folder: str, out: str | None = None, lateness: str = LATENESS,
                        files_per_batch: int | None = None) -> DataFrame:
    """The late-arrival report computed as a stream: per UTC day of connection start,
    rows, rows that arrived more than an hour late and the longest delay."""
    out = out or run_folder(spark, "late_arrival_stream")
    stream = table_stream(spark, _path(folder, "conn_train"), max_files_per_trigger=files_per_batch)
    delay = seconds_between("recv_ts", "start_ts")
    days = (
        stream.withWatermark("start_ts", lateness)
        .groupBy(F.window("start_ts", "1 day").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.when(delay > 3600.0, 1).otherwise(0)).cast("long").alias("n_late"),
            F.max(delay).alias("max_delay_s"),
        )
        .select(F.col("w.start").alias("day_start"), "n_rows", "n_late", "max_delay_s")
    )
    run_updates(days, f"{out}/updates", f"{out}/checkpoint")
    latest = read_latest(spark, f"{out}/updates", _schema_of(days), ["day_start"])
    return latest.select(utc_day("day_start").alias("day"), "n_rows", "n_late", "max_delay_s")
