"""The run-report jobs stated in plain SQL (DuckDB) over ``run_reports``."""

from __future__ import annotations

from farpoint.sources.reports import RECIPES, TECHNIQUES

_NUM = "'^[+-]?(NaN|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)$'"


def _rx(template: str) -> str:
    escaped = template.replace("(", "\\(").replace(")", "\\)").replace("+", "\\+")
    return "'^" + escaped.replace("<k>", "([0-9]+)") + "$'"


_RECIPE = "CASE " + " ".join(f"WHEN regexp_matches(l1, {_rx(t)}) THEN '{r}'" for t, r in TECHNIQUES) + " END"
_K = "CASE " + " ".join(
    f"WHEN regexp_matches(l1, {_rx(t)}) THEN TRY_CAST(regexp_extract(l1, {_rx(t)}, 1) AS INTEGER)" for t, _ in TECHNIQUES
) + " END"


def _after(line: str, key: str) -> str:
    text = f"trim(substr({line}, {len(key) + 1}))"
    return f"CASE WHEN starts_with({line}, '{key}') AND regexp_matches({text}, {_NUM}) THEN TRY_CAST({text} AS DOUBLE) END"


PARSED_CTES = f"""
WITH lines AS (
  SELECT report_id, path,
         list_transform(string_split(content, chr(10)), lambda s: regexp_replace(s, '\\r$', '')) AS ls
  FROM run_reports),
p AS (
  SELECT report_id, path, trim(ls[1]) AS l1, ls[2] AS l2, ls[3] AS l3,
         regexp_extract(path, '([^/]*)$', 1) AS fname FROM lines),
q AS (
  SELECT report_id,
         CASE WHEN contains(path, '/') THEN regexp_extract(path, '^(.*)/', 1) END AS folder,
         {_RECIPE} AS r0, {_K} AS k0,
         {_after("l2", "Score=")} AS score,
         {_after("l3", "Duration=")} AS duration_s,
         timezone('UTC', try_strptime(nullif(regexp_extract(fname, 'results([0-9]{{12}})', 1), ''), '%Y%m%d%H%M'))
           AS finished_at
  FROM p),
runs AS (
  SELECT report_id, folder,
         CASE WHEN k0 > 0 THEN r0 END AS recipe, CASE WHEN r0 IS NOT NULL AND k0 > 0 THEN k0 END AS k,
         score, duration_s, finished_at
  FROM q),
kept AS (SELECT * FROM runs WHERE recipe IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) AND isfinite(score))
"""

READ_RUN_REPORTS_SQL = PARSED_CTES + """
SELECT report_id, folder, recipe, k, score, duration_s, finished_at FROM runs
"""

_PIVOT = ", ".join(
    f"arg_max(score, (finished_at, report_id)) FILTER (WHERE recipe = '{r}') AS {r}" for r in RECIPES
)
SCORE_BY_K_SQL = PARSED_CTES + f"""
SELECT k, {_PIVOT} FROM kept GROUP BY k
"""

SWEEP_DURATIONS_SQL = PARSED_CTES + """
SELECT folder, recipe, count(*) AS n_runs, count(duration_s) AS n_timed, sum(duration_s) AS total_duration_s,
       min(k) AS k_min, max(k) AS k_max, min(finished_at) AS first_finished, max(finished_at) AS last_finished
FROM runs WHERE recipe IS NOT NULL GROUP BY ALL
"""

DURATION_BY_K_SQL = PARSED_CTES + """
SELECT recipe, k, count(*) AS n_runs, avg(duration_s) AS mean_duration_s, max(duration_s) AS max_duration_s
FROM runs WHERE recipe IS NOT NULL AND duration_s IS NOT NULL AND NOT isnan(duration_s) GROUP BY ALL
"""

SCORE_TIMES_K_SPREAD_SQL = PARSED_CTES + """
SELECT folder, recipe, count(*) AS n_runs, min(score * k) AS min_sk, max(score * k) AS max_sk,
       CASE WHEN min(score * k) <> 0 THEN max(score * k) / min(score * k) - 1 END AS spread
FROM kept GROUP BY ALL HAVING count(*) >= 2
"""

UPSERT_RUN_RESULTS_SQL = PARSED_CTES + """
SELECT folder, recipe, k, arg_max(score, (finished_at, report_id)) AS score,
       arg_max(duration_s, (finished_at, report_id)) AS duration_s,
       max(finished_at) AS finished_at, arg_max(report_id, (finished_at, report_id)) AS report_id,
       count(*) AS n_reports
FROM kept GROUP BY ALL
"""
