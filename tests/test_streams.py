import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farpoint.jobs import streams
from farpoint.jobs import streams_sql as S
from farpoint.jobs.lines_sql import READ_CONNECTIONS_CSV_SQL
from farpoint.jobs.records_sql import LATE_ARRIVAL_REPORT_SQL
from farpoint.jobs.reports_sql import READ_RUN_REPORTS_SQL
from tests.compare import assert_same

CASES = [
    ("stream_ingest_lines", streams.stream_ingest_lines, READ_CONNECTIONS_CSV_SQL),
    ("stream_dedup_records", streams.stream_dedup_records, S.STREAM_DEDUP_RECORDS_SQL),
    ("stream_flag_anomalies", streams.stream_flag_anomalies, S.STREAM_FLAG_ANOMALIES_SQL),
    ("stream_anomaly_counts", streams.stream_anomaly_counts, S.STREAM_ANOMALY_COUNTS_SQL),
    ("windowed_traffic_counts", streams.windowed_traffic_counts, S.WINDOWED_TRAFFIC_COUNTS_SQL),
    ("stream_run_reports", streams.stream_run_reports, READ_RUN_REPORTS_SQL),
    ("merge_records_by_id", streams.merge_records_by_id, S.MERGE_RECORDS_BY_ID_SQL),
    ("late_arrival_stream", streams.late_arrival_stream, LATE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_ends_like_batch(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES[1:5], ids=[c[0] for c in CASES[1:5]])
def test_stream_ends_like_batch_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_restart_writes_nothing_twice(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "dedup")
    first = sorted(streams.stream_dedup_records(spark, sf001, out=out).collect())
    again = sorted(streams.stream_dedup_records(spark, sf001, out=out).collect())
    assert first == again and len(first) == len({r.conn_id for r in first})


def _arrival_files(spark, src, dest, n_files):
    """Copies a table as several files in arrival order, so a stream sees late rows across batches."""
    df = spark.read.parquet(os.path.join(src, "conn_train.parquet"))
    ordered = df.withColumn("_chunk", F.ntile(n_files).over(Window.orderBy("recv_ts", "conn_id")))
    for i in range(1, n_files + 1):
        ordered.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(
            os.path.join(dest, "conn_train.parquet"))


def test_late_rows_across_micro_batches(spark, sf001, scratch_dir):
    staged = os.path.join(scratch_dir, "tables")
    _arrival_files(spark, sf001, staged, 6)
    got = streams.windowed_traffic_counts(spark, staged, out=os.path.join(scratch_dir, "w"), files_per_batch=1)
    got = got.select("window_start", "service", "n_conn", "n_attack", "bytes")
    assert_same(got, sf001, S.WINDOWED_TRAFFIC_COUNTS_SQL)
    dedup = streams.stream_dedup_records(spark, staged, out=os.path.join(scratch_dir, "d"), files_per_batch=1)
    assert_same(dedup, sf001, S.STREAM_DEDUP_RECORDS_SQL)


def test_merge_rerun_is_harmless(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "merged")
    first = sorted(streams.merge_records_by_id(spark, sf001, out=out).collect())
    again = sorted(streams.merge_records_by_id(spark, sf001, out=out).collect())
    assert first == again
    assert len(first) == len({(r.source, r.conn_id) for r in first})
