"""The table-description jobs stated in plain SQL (DuckDB) over the connection tables."""

from __future__ import annotations

from farpoint.schema import DOUBLE_COLUMNS, INT_COLUMNS, NUMERIC_COLUMNS, RECORD_COLUMNS

_REC = ", ".join(f'"{c}"' for c in RECORD_COLUMNS)

REPEATED_RECORD_REPORT_SQL = """
WITH t AS (
  SELECT 'conn_train' AS source, conn_id, count(*) AS c FROM conn_train GROUP BY conn_id
  UNION ALL
  SELECT 'conn_test', conn_id, count(*) FROM conn_test GROUP BY conn_id)
SELECT source, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_ids,
       count(*) FILTER (WHERE c > 1) AS repeated_ids, CAST(sum(c) - count(*) AS BIGINT) AS extra_rows
FROM t GROUP BY source
"""

DUPLICATE_CONTENT_SUMMARY_SQL = f"""
WITH ids AS (SELECT DISTINCT {_REC}, conn_id FROM conn_train),
g AS (SELECT {_REC}, count(*) AS size FROM ids GROUP BY ALL)
SELECT label, CAST(sum(size) AS BIGINT) AS n_ids,
       CAST(coalesce(sum(size) FILTER (WHERE size >= 2), 0) AS BIGINT) AS n_in_groups,
       count(*) FILTER (WHERE size >= 2) AS n_groups,
       CAST(coalesce(max(size) FILTER (WHERE size >= 2), 0) AS BIGINT) AS max_group
FROM g GROUP BY label
"""

_CATS = ["protocol_type", "service", "flag", "label"]
_STACK = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS value, t FROM src WHERE \"{c}\" IS NOT NULL" for c in _CATS
)
CATEGORY_DRIFT_SQL = f"""
WITH src AS (SELECT *, 1 AS t FROM conn_train UNION ALL SELECT *, 0 AS t FROM conn_test),
s AS ({_STACK})
SELECT column_name, value, CAST(sum(t) AS BIGINT) AS n_train, CAST(sum(1 - t) AS BIGINT) AS n_test
FROM s GROUP BY ALL
"""

SERVICE_TRAFFIC_PROFILE_SQL = """
WITH one AS (SELECT DISTINCT ON (conn_id) * FROM conn_train)
SELECT service, count(*) AS n_conn, avg(CAST(src_bytes AS DOUBLE)) AS mean_src_bytes,
       avg(CAST(dst_bytes AS DOUBLE)) AS mean_dst_bytes, count(label) AS n_labelled,
       CASE WHEN count(label) = 0 THEN NULL ELSE
         count(*) FILTER (WHERE regexp_replace(lower(trim(label)), '\\.$', '') <> 'normal') / count(label) END
         AS attack_share
FROM one GROUP BY service
"""

_EDGE = "'^[ \\t\\n\\r\\f\\x0B]|[ \\t\\n\\r\\f\\x0B]$'"


def _bad(c: str) -> str:
    q = f'"{c}"'
    if c in INT_COLUMNS:
        return f"{q} < 0"
    if c in DOUBLE_COLUMNS:
        return f"({q} < 0 OR {q} > 1 OR isnan({q}))"
    spaced = f"regexp_matches({q}, {_EDGE})"
    if c == "flag":
        return f"({spaced} OR {q} <> upper({q}))"
    extra = f" OR length({q}) > 64" if c == "label" else ""
    return f"({spaced} OR {q} <> lower({q}){extra})"


def _quality(table: str) -> str:
    parts = [
        f"SELECT '{table}' AS source, '{c}' AS column_name, count(*) AS rows, "
        f'count(*) FILTER (WHERE "{c}" IS NULL) AS nulls, count(*) FILTER (WHERE {_bad(c)}) AS bad FROM {table}'
        for c in RECORD_COLUMNS
    ]
    return " UNION ALL ".join(parts)


RECORD_QUALITY_REPORT_SQL = _quality("conn_train") + " UNION ALL " + _quality("conn_test")

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(timezone('UTC', start_ts) AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(recv_ts) - epoch_us(start_ts) > 3600000000) AS n_late,
       max((epoch_us(recv_ts) - epoch_us(start_ts)) / 1e6) AS max_delay_s
FROM conn_train GROUP BY 1
"""

DATASET_SIZE_SQL = """
SELECT count(*) AS sampled, count(*) AS total FROM conn_train
"""

_SPACE = r"\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def _cleaned(c: str) -> str:
    if c in INT_COLUMNS:
        return f'CASE WHEN "{c}" >= 0 THEN "{c}" END AS "{c}"'
    if c in DOUBLE_COLUMNS:
        return f'CASE WHEN "{c}" BETWEEN 0 AND 1 THEN "{c}" END AS "{c}"'
    case = "upper" if c == "flag" else "lower"
    text = f"""regexp_replace({case}("{c}"), '^[{_SPACE}]+', '')"""
    if c == "label":
        text = f"regexp_replace({text}, '[.{_SPACE}]+$', '')"
        return f"CASE WHEN length({text}) BETWEEN 1 AND 63 THEN {text} || '.' END AS label"
    return f"""nullif(regexp_replace({text}, '[{_SPACE}]+$', ''), '') AS "{c}\""""


_CLEANED = ", ".join(_cleaned(c) for c in RECORD_COLUMNS)
CLEAN_CONNECTIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, conn_id, {_CLEANED}, start_ts, recv_ts FROM (SELECT DISTINCT ON (conn_id) * FROM conn_{t})" for t in ("train", "test")
)


def _numbers(table: str) -> str:
    return " UNION ALL ".join(f"SELECT week, '{c}' AS column_name, CAST(\"{c}\" AS DOUBLE) AS v FROM {table}" for c in NUMERIC_COLUMNS)


WEEKLY_NUMERIC_DRIFT_SQL = f"""
WITH tr AS (SELECT DISTINCT ON (conn_id) *, NULL AS week FROM conn_train),
te AS (SELECT DISTINCT ON (conn_id) *, CAST(date_trunc('week', start_ts) AS DATE) AS week FROM conn_test),
weeks AS (SELECT DISTINCT week FROM te),
vals AS (
  SELECT w.week, column_name, v, 1 AS a, 0 AS b FROM ({_numbers("tr")}) t, weeks w
  UNION ALL SELECT week, column_name, v, 0, 1 FROM ({_numbers("te")})),
known AS (SELECT week, column_name, v, sum(a) AS a, sum(b) AS b FROM vals WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL),
shares AS (
  SELECT week, column_name, sum(a) OVER every AS n_train, sum(b) OVER every AS n_test, sum(a) OVER up_to AS a, sum(b) OVER up_to AS b
  FROM known WINDOW every AS (PARTITION BY week, column_name), up_to AS (PARTITION BY week, column_name ORDER BY v)),
drift AS (
  SELECT week, column_name, max(n_train) AS n_train, max(n_test) AS n_test, max(abs(a / nullif(n_train, 0) - b / nullif(n_test, 0))) AS drift
  FROM shares GROUP BY ALL)
SELECT p.week AS week_start, p.column_name, CAST(coalesce(n_train, 0) AS BIGINT) AS n_train, CAST(coalesce(n_test, 0) AS BIGINT) AS n_test, drift
FROM (SELECT DISTINCT week, column_name FROM vals WHERE b = 1) p LEFT JOIN drift d ON d.week = p.week AND d.column_name = p.column_name
"""
