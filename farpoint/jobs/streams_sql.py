"""The streaming jobs' final results stated in plain SQL (DuckDB): a stream over the
whole table must end where a batch query over it ends."""

from __future__ import annotations

from farpoint.jobs.baseline_sql import MODEL_CTES
from farpoint.schema import TABLE_COLUMNS

_COLS = ", ".join(f'"{c}"' for c in TABLE_COLUMNS)

STREAM_DEDUP_RECORDS_SQL = f"SELECT DISTINCT ON (conn_id) {_COLS} FROM conn_train"

MERGE_RECORDS_BY_ID_SQL = f"""
SELECT DISTINCT 'train' AS source, {_COLS} FROM conn_train
UNION ALL
SELECT DISTINCT 'test' AS source, {_COLS} FROM conn_test
"""

STREAM_FLAG_ANOMALIES_SQL = MODEL_CTES + """
SELECT conn_id, prediction, dist, threshold FROM test_scored WHERE anomaly = 1
"""

STREAM_ANOMALY_COUNTS_SQL = MODEL_CTES + """
SELECT date_trunc('hour', timezone('UTC', start_ts)) AS window_start, count(*) AS n_scored,
       CAST(sum(anomaly) AS BIGINT) AS n_anomalies
FROM test_scored GROUP BY 1
"""

WINDOWED_TRAFFIC_COUNTS_SQL = """
WITH one AS (SELECT DISTINCT ON (conn_id) * FROM conn_train)
SELECT date_trunc('hour', timezone('UTC', start_ts)) AS window_start, service, count(*) AS n_conn,
       count(*) FILTER (WHERE regexp_replace(lower(trim(label)), '\\.$', '') <> 'normal') AS n_attack,
       CAST(sum(coalesce(CAST(src_bytes AS BIGINT), 0) + coalesce(CAST(dst_bytes AS BIGINT), 0)) AS BIGINT) AS bytes
FROM one GROUP BY ALL
"""
