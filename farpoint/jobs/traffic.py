"""Jobs that derive traffic features from plain connection records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farpoint.operators.traffic import bursts, window_features
from farpoint.session import read_table

TRAFFIC_WINDOW_FEATURES_SQL = """
WITH one AS (
  SELECT DISTINCT conn_id, start_ts, service,
         CASE WHEN flag IN ('S0', 'S1', 'S2', 'S3') THEN 1 ELSE 0 END AS syn, CASE WHEN flag = 'REJ' THEN 1 ELSE 0 END AS rej
  FROM conn_train),
placed AS (SELECT *, row_number() OVER (ORDER BY start_ts, conn_id) AS place FROM one)
SELECT conn_id, count(*) OVER recent AS srv_count, avg(syn) OVER recent AS srv_serror_rate, avg(rej) OVER recent AS srv_rerror_rate,
       CAST(count(*) OVER latest AS INTEGER) AS host_count, CAST(count(*) OVER same AS INTEGER) AS host_srv_count,
       avg(syn) OVER latest AS host_serror_rate, avg(rej) OVER latest AS host_rerror_rate
FROM placed
WINDOW recent AS (PARTITION BY service ORDER BY start_ts RANGE BETWEEN INTERVAL 2 SECOND PRECEDING AND CURRENT ROW),
       latest AS (ORDER BY place ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
       same AS (PARTITION BY service ORDER BY place RANGE BETWEEN 99 PRECEDING AND CURRENT ROW)
"""

TRAFFIC_BURSTS_SQL = """
WITH one AS (SELECT DISTINCT conn_id, service, CAST(floor(epoch_us(start_ts) / 3600000000) AS BIGINT) AS h FROM conn_train),
hourly AS (SELECT service, h, count(*) AS n_conn FROM one GROUP BY ALL),
judged AS (
  SELECT *, coalesce(max(n_conn) OVER (PARTITION BY service ORDER BY h RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING), 0) AS threshold
  FROM hourly)
SELECT service, to_timestamp(h * 3600) AS hour_start, n_conn, threshold FROM judged
WHERE n_conn > threshold AND h >= (SELECT min(h) FROM one) + 168
"""


def traffic_window_features(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and error rates of the last two seconds and the last 100 records for every training record."""
    return window_features(read_table(spark, folder, "conn_train"))


def traffic_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a service had more connections than in any hour of the week before."""
    return bursts(read_table(spark, folder, "conn_train"))
