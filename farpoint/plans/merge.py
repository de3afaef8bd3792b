"""Keyed upserts without a table format: merge-on-read over numbered batches.

Every merged batch is written to ``<root>/batch=<n>/attempt=<id>``; the table is, per
key, the row of the highest batch number.  A merge therefore costs the size of the
batch, not of the table; nothing is ever deleted, and rerunning a batch adds an
identical attempt, which changes nothing.  Reading resolves keys with one shuffle on
the key.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.functions.time import utc_day


def merge_daily(sources: Sequence[DataFrame], root: str, ts_col: str) -> None:
    """Merge each UTC day of ``ts_col`` as a batch, within a day the sources in the given order.

    All batches are written in one pass over the sources.  Rows without a time are left out.
    """
    day = F.unix_date(utc_day(ts_col))
    numbered = [df.where(F.col(ts_col).isNotNull()).withColumn("batch", day * len(sources) + j) for j, df in enumerate(sources)]
    rows = reduce(DataFrame.unionByName, numbered).withColumn("attempt", F.lit(uuid.uuid4().hex))
    rows.write.mode("append").partitionBy("batch", "attempt").parquet(root)


def read_merged(spark: SparkSession, root: str, key: Sequence[str]) -> DataFrame:
    """The keyed table: for every key, its row from the newest batch."""
    df = spark.read.parquet(root)
    newest = Window.partitionBy(*key).orderBy(F.col("batch").desc(), F.col("attempt").desc())
    return df.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", "batch", "attempt")
