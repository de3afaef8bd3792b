"""The feature-preparation jobs stated in plain SQL (DuckDB) over ``conn_train`` and ``conn_test``."""

from __future__ import annotations

from farpoint.schema import NUMERIC_COLUMNS

_CATS = ["protocol_type", "service", "flag"]
_STACK = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {i} AS blk, \"{c}\" AS value FROM conn_train" for i, c in enumerate(_CATS))
_PICK = "CASE v.column_name " + " ".join(f"WHEN '{c}' THEN r.\"{c}\"" for c in _CATS) + " END"
_NUMS = "[" + ", ".join(f'CAST("{c}" AS DOUBLE)' for c in NUMERIC_COLUMNS) + "]"
_ALLNUM = " AND ".join(f'"{c}" IS NOT NULL' for c in NUMERIC_COLUMNS)
_CATS_OK = " AND ".join(f'"{c}" IS NOT NULL' for c in _CATS)

VOCAB_CTE = f"""
WITH s AS ({_STACK}),
vocab AS (
  SELECT column_name, blk, value, count(*) AS n,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value ASC) - 1 AS INTEGER) AS idx
  FROM s WHERE value IS NOT NULL GROUP BY column_name, blk, value)
"""

STRING_INDEX_SQL = VOCAB_CTE + "SELECT column_name, value, n, idx FROM vocab"

ONE_HOT_ENCODE_SQL = VOCAB_CTE + f"""
, r AS (SELECT row_number() OVER () AS rid, * FROM conn_train WHERE {_CATS_OK}),
slots AS (
  SELECT r.rid, r.conn_id, v.blk, v.idx, CASE WHEN v.value = {_PICK} THEN 1.0 ELSE 0.0 END AS x
  FROM r, vocab v)
SELECT conn_id, list(x ORDER BY blk, idx) AS onehot FROM slots GROUP BY rid, conn_id
"""

_ASSEMBLED = VOCAB_CTE + f"""
, r AS (SELECT row_number() OVER () AS rid, * FROM conn_train WHERE {_CATS_OK} AND {_ALLNUM}),
slots AS (
  SELECT r.rid, v.blk, v.idx, CASE WHEN v.value = {_PICK} THEN 1.0 ELSE 0.0 END AS x FROM r, vocab v),
blocks AS (SELECT rid, list(x ORDER BY blk, idx) AS onehot FROM slots GROUP BY rid),
assembled AS (SELECT r.rid, r.conn_id, list_concat({_NUMS}, b.onehot) AS features FROM r JOIN blocks b USING (rid)),
dims AS (
  SELECT rid, conn_id, generate_subscripts(features, 1) AS dim, unnest(features) AS x FROM assembled),
stats AS (SELECT dim, avg(x) AS mean, stddev_samp(x) AS sd FROM dims GROUP BY dim)
"""

ASSEMBLE_FEATURES_SQL = _ASSEMBLED + "SELECT conn_id, features FROM assembled"

STANDARD_SCALE_SQL = _ASSEMBLED + """
SELECT conn_id, list(CASE WHEN s.sd = 0 OR s.sd IS NULL THEN 0.0 ELSE d.x / s.sd END ORDER BY d.dim) AS scaled
FROM dims d JOIN stats s USING (dim) GROUP BY rid, conn_id
"""

_NAMES = "[" + ", ".join(f"'{c}'" for c in NUMERIC_COLUMNS) + "]"
SCALER_STDDEVS_SQL = _ASSEMBLED + f"""
, names AS (
  SELECT i AS dim, {_NAMES}[i] AS name FROM range(1, {len(NUMERIC_COLUMNS) + 1}) t(i)
  UNION ALL
  SELECT {len(NUMERIC_COLUMNS) + 1} + CAST(row_number() OVER (ORDER BY blk, idx) - 1 AS INTEGER), column_name || '=' || value
  FROM vocab)
SELECT CAST(s.dim - 1 AS INTEGER) AS dim, n.name, s.mean, s.sd AS stddev FROM stats s JOIN names n USING (dim)
"""

ENCODE_WITH_UNSEEN_SQL = VOCAB_CTE + f"""
, r AS (SELECT row_number() OVER () AS rid, * FROM conn_test WHERE {_CATS_OK}),
known AS (
  SELECT r.rid, v.blk, v.idx, CASE WHEN v.value = {_PICK} THEN 1.0 ELSE 0.0 END AS x FROM r, vocab v),
sizes AS (SELECT blk, column_name, count(*) AS m FROM vocab GROUP BY blk, column_name),
extra AS (
  SELECT r.rid, s.blk, s.m AS idx,
         CASE WHEN EXISTS (SELECT 1 FROM vocab v WHERE v.blk = s.blk AND v.value = CASE s.column_name
              WHEN 'protocol_type' THEN r.protocol_type WHEN 'service' THEN r.service ELSE r.flag END)
              THEN 0.0 ELSE 1.0 END AS x
  FROM r, sizes s),
slots AS (SELECT * FROM known UNION ALL SELECT * FROM extra)
SELECT r.conn_id, list(x ORDER BY blk, idx) AS onehot,
       CAST(sum(CASE WHEN s.idx = z.m THEN x ELSE 0 END) AS INTEGER) AS n_unseen
FROM slots s JOIN sizes z USING (blk) JOIN r USING (rid) GROUP BY rid, r.conn_id
"""
