"""The raw-line jobs stated in plain SQL (DuckDB) over ``conn_lines``."""

from __future__ import annotations

from pyspark.sql import types as T

from farpoint.schema import RECORD_FIELDS

_INT = "'^[+-]?[0-9]+$'"
_DBL = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _typed(i: int, dtype) -> str:
    raw = f"f[{i + 1}]"
    if isinstance(dtype, T.IntegerType):
        return f"CASE WHEN regexp_matches({raw}, {_INT}) THEN TRY_CAST({raw} AS INTEGER) END"
    if isinstance(dtype, T.DoubleType):
        return f"CASE WHEN regexp_matches({raw}, {_DBL}) THEN TRY_CAST({raw} AS DOUBLE) END"
    return f"CASE WHEN {raw} <> '' THEN {raw} END"


_COLS = ",\n  ".join(f'{_typed(i, t)} AS "{n}"' for i, (n, t) in enumerate(RECORD_FIELDS))
_FAILED = " OR ".join(
    f"({_typed(i, t)} IS NULL AND coalesce(f[{i + 1}], '') <> '')"
    for i, (n, t) in enumerate(RECORD_FIELDS)
    if not isinstance(t, T.StringType)
)
_ALL = " AND ".join(f'"{n}" IS NOT NULL' for n, _ in RECORD_FIELDS)

PARSED_CTES = f"""
WITH clean AS (
  SELECT line_id, file_name, line_no, regexp_replace(line, '\\r$', '') AS l FROM conn_lines),
split AS (
  SELECT line_id, file_name, line_no, string_split(l, ',') AS f FROM clean WHERE l <> ''),
typed AS (
  SELECT line_id, file_name, line_no,
  {_COLS},
  CAST(len(f) AS INTEGER) AS n_fields, ({_FAILED}) AS bad_value
  FROM split),
parsed AS (SELECT *, (n_fields = 42 AND {_ALL}) AS valid FROM typed)
"""

_NAMES = ", ".join(f'"{n}"' for n, _ in RECORD_FIELDS)

READ_CONNECTIONS_CSV_SQL = PARSED_CTES + f"""
SELECT line_id, file_name, line_no, {_NAMES}, valid FROM parsed
"""

BAD_LINE_REPORT_SQL = PARSED_CTES + """
SELECT line_id, file_name, line_no, n_fields,
       CASE WHEN n_fields <> 42 THEN 'field_count' WHEN bad_value THEN 'bad_value' ELSE 'empty_value' END AS reason
FROM parsed WHERE NOT valid
"""

FILE_INGEST_SUMMARY_SQL = PARSED_CTES + """
, per_file AS (
  SELECT file_name, count(*) AS n_lines,
         count(*) FILTER (WHERE regexp_replace(line, '\\r$', '') = '') AS n_empty,
         CAST(max(line_no) AS INTEGER) AS max_line_no
  FROM conn_lines GROUP BY file_name),
per_parsed AS (
  SELECT file_name, count(*) FILTER (WHERE valid) AS n_valid, count(*) FILTER (WHERE NOT valid) AS n_invalid
  FROM parsed GROUP BY file_name)
SELECT f.file_name, f.n_lines, f.n_empty, coalesce(p.n_valid, 0) AS n_valid, coalesce(p.n_invalid, 0) AS n_invalid,
       f.max_line_no
FROM per_file f LEFT JOIN per_parsed p USING (file_name)
"""
