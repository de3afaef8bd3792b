"""Jobs over a table of run report files (``run_reports``: report_id, path, content)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farpoint.plans import runs as R
from farpoint.session import read_table, run_folder
from farpoint.sources.reports import parse_reports


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return parse_reports(read_table(spark, folder, "run_reports"))


def read_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    return _runs(spark, folder)


def score_by_k(spark: SparkSession, folder: str) -> DataFrame:
    return R.score_by_k(_runs(spark, folder))


def sweep_durations(spark: SparkSession, folder: str) -> DataFrame:
    return R.sweep_durations(_runs(spark, folder))


def duration_by_k(spark: SparkSession, folder: str) -> DataFrame:
    return R.duration_by_k(_runs(spark, folder))


def score_times_k_spread(spark: SparkSession, folder: str) -> DataFrame:
    return R.score_times_k_spread(_runs(spark, folder))


def upsert_run_results(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the parsed reports into a stored results table; the latest run per (folder, recipe, k)."""
    table = R.RunResultsTable(spark, out or run_folder(spark, "upsert_run_results"))
    table.merge(_runs(spark, folder))
    return table.latest()
