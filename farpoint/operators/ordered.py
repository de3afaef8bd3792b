"""Running totals over one global order, without sorting all rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.session import cut_lineage


def with_running_totals(rows: DataFrame, order: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """``rows`` with, for each entry of ``totals``, the sum of its expression over all earlier rows.

    Rows are dealt to tasks by ranges of ``order``, whose values must differ between rows.
    Each task sums up its own range, and the sum of all ranges before it is added.  The
    ranges are stored, since their bounds would differ if a lost task were run again.
    """
    ranged = rows.select("*", *(c.cast("long").alias(f"_{name}") for name, c in totals.items())).repartitionByRange(*order)
    ranged = cut_lineage(ranged.withColumn("_part", F.spark_partition_id()))
    parts = ranged.groupBy("_part").agg(*(F.sum(f"_{name}").alias(f"_sum_{name}") for name in totals))
    # One row per task: ordering these in one window is cheap.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", *(F.coalesce(F.sum(f"_sum_{name}").over(before), F.lit(0)).alias(f"_before_{name}") for name in totals))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumns({f"_own_{name}": F.coalesce(F.sum(f"_{name}").over(inside), F.lit(0)) for name in totals})
    joined = summed.join(F.broadcast(starts), "_part")
    return joined.select(*rows.columns, *((F.col(f"_before_{name}") + F.col(f"_own_{name}")).alias(name) for name in totals))
