"""How far numeric columns have moved away from the training records.

The measure is the largest distance between two cumulative distributions.  Both only need
counts per distinct value and running totals over the values in order, which ranges of values
sum up in parallel; no column and no week goes to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions import sql as S
from farpoint.operators.ordered import with_running_totals
from farpoint.operators.quality import one_per_id
from farpoint.session import cut_lineage


def _values(records: DataFrame, period: Column, columns: Sequence[str]) -> DataFrame:
    """``column_name, period, value`` of every record and column; NaN becomes NULL."""
    pairs = ", ".join(f"named_struct('column_name', {S.literal(c)}, 'value', nanvl({S.as_double(c)}, NULL))" for c in columns)
    return one_per_id(records).select(period.alias("period"), F.expr(f"inline(array({pairs}))"))


def numeric_drift(train: DataFrame, test: DataFrame, period: Column, columns: Sequence[str]) -> DataFrame:
    """Per ``period`` of ``test`` and column: ``n_train, n_test, drift``.

    ``drift`` is the largest difference, over all numbers, between the shares of values up to
    that number in all of ``train`` and in the period; NULL if one side has no values.  Copies
    of a ``conn_id`` count once, NULL and NaN not at all.
    """
    stacked = _values(train, F.lit(None).cast("date"), columns).unionByName(_values(test, period, columns))
    counts = cut_lineage(stacked.groupBy("column_name", "period", "value").agg(F.count("*").alias("n")))

    # One row per column and period, so ordering them in one window is cheap.  Training has no period.
    earlier = Window.partitionBy(F.isnull("period")).orderBy("column_name", "period").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("column_name", "period").agg(F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("size"))
    sizes = sizes.withColumn("start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    of_train = sizes.where("period is null").select("column_name", F.col("size").alias("n_train"), F.col("start").alias("train_start"))
    of_test = sizes.where("period is not null").select("column_name", "period", F.col("size").alias("n_test"), F.col("start").alias("test_start"))
    compared = of_test.join(F.broadcast(of_train), "column_name", "left")

    in_test = F.col("period").isNotNull()
    values = counts.where("value is not null").groupBy("column_name", "value").agg(
        F.sum(F.when(in_test, 0).otherwise(F.col("n"))).alias("train_here"),
        F.collect_list(F.when(in_test, F.struct("period", F.col("n").alias("test_here")))).alias("periods"))
    values = with_running_totals(values, ["column_name", "value"], {"train_before": F.col("train_here")})
    # The difference peaks at or just below a value of the period, so other training values need no row.
    values = values.select("column_name", "value", "train_here", "train_before", F.inline("periods"))
    values = with_running_totals(values, ["column_name", "period", "value"], {"test_before": F.col("test_here")})

    train_below, test_below = F.col("train_before") - F.col("train_start"), F.col("test_before") - F.col("test_start")
    below = F.abs(F.try_divide(train_below, "n_train") - F.try_divide(test_below, "n_test"))
    up_to = F.abs(F.try_divide(train_below + F.col("train_here"), "n_train") - F.try_divide(test_below + F.col("test_here"), "n_test"))
    drift = values.join(F.broadcast(compared), ["column_name", "period"]).groupBy("column_name", "period").agg(F.max(F.greatest(below, up_to)).alias("drift"))
    return compared.join(drift, ["column_name", "period"], "left").select(
        "period", "column_name", F.coalesce("n_train", F.lit(0)).alias("n_train"), "n_test", "drift")
