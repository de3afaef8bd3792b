"""The per-flag baseline jobs stated in plain SQL over ``conn_train``, ``conn_test``
and ``attack_types``, used to cross-check the DataFrame jobs.

The statements are written for DuckDB; the shared model is a chain of CTEs.
"""

from __future__ import annotations

from farpoint.schema import NUMERIC_COLUMNS

_PRESENT = " AND ".join(f'"{c}" IS NOT NULL' for c in NUMERIC_COLUMNS + ["flag"])
_MEANS = ", ".join(f'avg(CAST("{c}" AS DOUBLE)) AS "m_{c}"' for c in NUMERIC_COLUMNS)
_CENTROID = "[" + ", ".join(f'"m_{c}"' for c in NUMERIC_COLUMNS) + "]"
_DIST = "sqrt(" + " + ".join(f'power(CAST(r."{c}" AS DOUBLE) - m."m_{c}", 2)' for c in NUMERIC_COLUMNS) + ")"

# Model CTEs: complete rows, per-flag centroids ranked by size, distances and profile.
MODEL_CTES = f"""
WITH train AS (SELECT * FROM conn_train WHERE {_PRESENT}),
test AS (SELECT * FROM conn_test WHERE {_PRESENT}),
means AS (
  SELECT flag, count(*) AS n, {_MEANS} FROM train GROUP BY flag),
model AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, flag ASC) - 1 AS INTEGER) AS prediction, * FROM means),
train_scored AS (
  SELECT r.*, m.prediction, {_DIST} AS dist FROM train r JOIN model m USING (flag)),
profile AS (
  SELECT m.prediction, m.flag, m.n, avg(t.dist) AS mean_dist, max(t.dist) AS threshold, {_CENTROID} AS centroid
  FROM model m JOIN train_scored t USING (prediction)
  GROUP BY ALL),
test_scored AS (
  SELECT r.*, m.prediction, {_DIST} AS dist, p.threshold,
         CASE WHEN {_DIST} > p.threshold AND NOT isnan({_DIST}) THEN 1 ELSE 0 END AS anomaly
  FROM test r JOIN model m USING (flag) JOIN profile p ON p.prediction = m.prediction)
"""

CLUSTER_PROFILE_SQL = MODEL_CTES + """
SELECT prediction, flag, n, mean_dist, threshold, centroid FROM profile
"""

CLUSTERING_SCORE_SQL = MODEL_CTES + """
SELECT CAST(count(*) AS INTEGER) AS k, CAST(count(*) FILTER (WHERE n > 0) AS INTEGER) AS n_nonempty,
       sum(mean_dist) / count(*) AS score
FROM profile
"""

CENTROID_DISTANCE_SQL = MODEL_CTES + """
SELECT 'train' AS source, conn_id, prediction, dist FROM train_scored
UNION ALL
SELECT 'test' AS source, conn_id, prediction, dist FROM test_scored
"""

FLAG_ANOMALIES_SQL = MODEL_CTES + """
SELECT conn_id, prediction, dist, threshold, anomaly FROM test_scored
"""

GET_ANOMALIES_SQL = MODEL_CTES + f"""
SELECT conn_id, [{", ".join(f'CAST("{c}" AS DOUBLE)' for c in NUMERIC_COLUMNS)}] AS features,
       prediction, dist, anomaly
FROM test_scored WHERE anomaly = 1
"""

DETECTION_BY_LABEL_SQL = MODEL_CTES + """
SELECT label, count(*) AS n_test, CAST(sum(anomaly) AS BIGINT) AS n_anomalies,
       sum(anomaly) / count(*) AS rate
FROM test_scored GROUP BY label
"""

DETECTION_BY_ATTACK_CATEGORY_SQL = MODEL_CTES + """
, lookup AS (
  SELECT lower(attack) AS attack_key,
         CASE WHEN count(DISTINCT category) = 1 THEN min(category) ELSE 'unknown' END AS category
  FROM attack_types GROUP BY 1),
keyed AS (
  SELECT anomaly, regexp_replace(lower(trim(label)), '\\.$', '') AS attack_key FROM test_scored)
SELECT CASE WHEN k.attack_key = 'normal' THEN 'normal' ELSE coalesce(l.category, 'unknown') END AS category,
       count(*) AS n_test, CAST(sum(anomaly) AS BIGINT) AS n_anomalies
FROM keyed k LEFT JOIN lookup l USING (attack_key)
GROUP BY 1
"""

ANOMALIES_BY_SERVICE_HOUR_SQL = MODEL_CTES + """
SELECT service, date_trunc('hour', timezone('UTC', start_ts)) AS hour,
       count(*) AS n_anomalies, count(DISTINCT conn_id) AS n_ids
FROM test_scored WHERE anomaly = 1 GROUP BY ALL
"""

TOP_ANOMALIES_SQL = MODEL_CTES + """
, one AS (
  SELECT DISTINCT conn_id, prediction, dist, threshold, dist - threshold AS excess
  FROM test_scored WHERE anomaly = 1)
SELECT CAST(row_number() OVER (ORDER BY excess DESC, conn_id ASC) AS INTEGER) AS rank,
       conn_id, prediction, dist, threshold, excess
FROM one ORDER BY excess DESC, conn_id ASC LIMIT 100
"""

_TERMS = ", ".join(f'power(CAST(r."{c}" AS DOUBLE) - m."m_{c}", 2)' for c in NUMERIC_COLUMNS)
_NAMES = ", ".join(f"'{c}'" for c in NUMERIC_COLUMNS)
ANOMALY_TOP_DIMENSION_SQL = MODEL_CTES + f"""
, terms AS (
  SELECT DISTINCT r.conn_id, r.dist, [{_TERMS}] AS sq
  FROM test_scored r JOIN model m USING (prediction) WHERE r.anomaly = 1)
SELECT conn_id, [{_NAMES}][list_position(sq, list_max(sq))] AS column_name,
       list_max(sq) / (dist * dist) AS share
FROM terms
"""
