"""Analyses of a results table of clustering runs (parsed reports or sweep rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.sources.reports import RECIPES, finite


def known(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("recipe").isNotNull())


def scored(runs: DataFrame) -> DataFrame:
    return known(runs).where(finite("score"))


def latest(col: str) -> F.Column:
    """The value of ``col`` from the latest run by finish time, ties by the larger report id."""
    return F.max_by(F.col(col), F.struct(F.col("finished_at"), F.col("report_id")))


def score_by_k(runs: DataFrame) -> DataFrame:
    """One row per k, one score column per recipe: the latest finite score of that run."""
    wide = scored(runs).groupBy("k").pivot("recipe", RECIPES).agg(latest("score"))
    return wide.select("k", *[F.col(r).cast("double").alias(r) for r in RECIPES])


def sweep_durations(runs: DataFrame) -> DataFrame:
    """Per (folder, recipe): runs, timed runs, total time, k range and finish range."""
    return known(runs).groupBy("folder", "recipe").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count("duration_s").alias("n_timed"),
        F.sum("duration_s").alias("total_duration_s"),
        F.min("k").alias("k_min"),
        F.max("k").alias("k_max"),
        F.min("finished_at").alias("first_finished"),
        F.max("finished_at").alias("last_finished"),
    )


def duration_by_k(runs: DataFrame) -> DataFrame:
    """Per (recipe, k): runs with a duration, their mean and maximum duration."""
    timed = known(runs).where(F.col("duration_s").isNotNull() & ~F.isnan("duration_s"))
    return timed.groupBy("recipe", "k").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("duration_s").alias("mean_duration_s"),
        F.max("duration_s").alias("max_duration_s"),
    )


def score_times_k_spread(runs: DataFrame) -> DataFrame:
    """Per (folder, recipe) with two or more scored runs: range of score * k and its spread.

    A clustering that leaves clusters empty keeps ``score * k`` nearly constant in k,
    so a spread near 0 points at collapsed fits.
    """
    sk = F.col("score") * F.col("k")
    out = scored(runs).groupBy("folder", "recipe").agg(
        F.count(F.lit(1)).alias("n_runs"), F.min(sk).alias("min_sk"), F.max(sk).alias("max_sk")
    )
    return out.where(F.col("n_runs") >= 2).withColumn(
        "spread", F.when(F.col("min_sk") != 0, F.col("max_sk") / F.col("min_sk") - 1)
    )


RESULT_COLUMNS = ["folder", "recipe", "k", "score", "duration_s", "finished_at", "report_id", "n_reports"]


def merge_run_results(current: DataFrame | None, reports: DataFrame) -> DataFrame:
    """Merge parsed reports into a results table keyed by (folder, recipe, k).

    The table stores every kept report once (by ``report_id``), so merging the same
    reports again, or in another order, changes nothing.  ``latest_runs`` gives the
    row per key that the table exposes.
    """
    kept = scored(reports).select("report_id", "folder", "recipe", "k", "score", "duration_s", "finished_at")
    merged = kept if current is None else current.unionByName(kept)
    return merged.dropDuplicates(["report_id"])


def latest_runs(table: DataFrame) -> DataFrame:
    """Per (folder, recipe, k): the latest report and how many reports the key has."""
    key = ["folder", "recipe", "k"]
    order = Window.partitionBy(*key).orderBy(F.col("finished_at").desc_nulls_last(), F.col("report_id").desc())
    counted = table.withColumn("n_reports", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    return counted.withColumn("_r", F.row_number().over(order)).where("_r = 1").select(*RESULT_COLUMNS)


class RunResultsTable:
    """A stored results table of parsed reports, merged batch by batch.

    Each merge appends the kept reports as a new attempt folder; reading keeps each
    ``report_id`` once and exposes the latest run per (folder, recipe, k), so merging
    the same reports again, or in another order, gives the same table.
    """

    def __init__(self, spark, root: str):
        self.spark, self.root = spark, root

    def merge(self, reports: DataFrame) -> None:
        import uuid

        kept = scored(reports).select("report_id", "folder", "recipe", "k", "score", "duration_s", "finished_at")
        kept.write.mode("errorifexists").parquet(f"{self.root}/attempt={uuid.uuid4().hex}")

    def stored(self) -> DataFrame:
        return self.spark.read.parquet(self.root).drop("attempt").dropDuplicates(["report_id"])

    def latest(self) -> DataFrame:
        return latest_runs(self.stored())
