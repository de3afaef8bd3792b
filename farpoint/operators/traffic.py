"""Counts and error rates over the recent past of each connection.

Two kinds of windows end at each record: the records of its service in the last seconds, and
the last records of any service.  Neither needs one task for a service or for all records:

* Seconds: records of one service and time are summed up first, and the sums are dealt by
  service and slice of time.  A slice also gets the sums that its first windows reach back to.
* Records: every record gets its place in the global order, and places are dealt in blocks.  A
  block also gets the records that its first windows reach back to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.operators.ordered import with_running_totals
from farpoint.operators.quality import one_per_id

SLICE_SECONDS = 60
BLOCK_RECORDS = 100_000
SYN_ERRORS = ["S0", "S1", "S2", "S3"]


def _number(condition: Column) -> Column:
    """1 where the condition holds, 0 where it doesn't or is NULL."""
    return F.when(condition, 1).otherwise(0)


def _with_overlap(rows: DataFrame, place: str, size: int, reach: int) -> DataFrame:
    """``rows`` dealt to a ``slice`` of ``size`` places, and those near its end to the next one too, marked as ``past``."""
    own = F.floor(F.col(place) / size)
    slices = F.array(F.struct(own.alias("slice"), F.lit(False).alias("past")), F.struct((own + 1).alias("slice"), F.lit(True).alias("past")))
    reaches = (own + 1) * size - F.col(place) <= reach
    return rows.select("*", F.inline(F.when(reaches, slices).otherwise(F.slice(slices, 1, 1))))


def recent_traffic(records: DataFrame, seconds: int = 2) -> DataFrame:
    """Per ``service, time`` (microseconds): records, SYN errors and rejections of that service since ``seconds`` before."""
    moments = records.groupBy("service", "time").agg(F.count("*").alias("n"), F.sum("syn").alias("syn"), F.sum("rej").alias("rej"))
    reach = seconds * 1_000_000
    dealt = _with_overlap(moments, "time", max(SLICE_SECONDS, seconds) * 1_000_000, reach)
    recent = Window.partitionBy("service", "slice").orderBy("time").rangeBetween(-reach, 0)
    sums = dealt.select("service", "time", "past", *(F.sum(c).over(recent).alias(c) for c in ("n", "syn", "rej")))
    return sums.where("not past").drop("past")


def last_traffic(records: DataFrame, last: int = 100) -> DataFrame:
    """``records`` with counts over the ``last`` ones up to each: all, those of its service, SYN errors and rejections."""
    placed = with_running_totals(records, ["time", "conn_id"], {"place": F.lit(1)})
    dealt = _with_overlap(placed, "place", max(BLOCK_RECORDS, last), last - 1)
    every = Window.partitionBy("slice").orderBy("place").rangeBetween(1 - last, 0)
    same = Window.partitionBy("slice", "service").orderBy("place").rangeBetween(1 - last, 0)
    counted = dealt.withColumns({
        "host_count": F.count("*").over(every), "host_syn": F.sum("syn").over(every), "host_rej": F.sum("rej").over(every),
        "host_srv_count": F.count("*").over(same),
    })
    return counted.where("not past").drop("past", "slice", "place")


def window_features(connections: DataFrame, seconds: int = 2, last: int = 100) -> DataFrame:
    """Recent-traffic features of ``conn_id, start_ts, service, flag`` rows, all taken as traffic to one host.

    Copies of a ``conn_id`` count once.  Services are compared as they are, NULL like any
    other.  Equal times see each other in the window of ``seconds``; the window of the ``last``
    records breaks ties by ``conn_id``.  Shares are not rounded.
    """
    flag = F.col("flag")
    records = one_per_id(connections.select("conn_id", "start_ts", "service", "flag")).select(
        "conn_id", "service", F.unix_micros("start_ts").alias("time"),
        _number(flag.isin(SYN_ERRORS)).alias("syn"), _number(flag == "REJ").alias("rej"))
    recent = recent_traffic(records, seconds).alias("r")
    found = last_traffic(records, last).alias("l")
    joined = found.join(recent, F.col("l.service").eqNullSafe(F.col("r.service")) & (F.col("l.time") == F.col("r.time")))
    return joined.select(
        "conn_id", F.col("r.n").alias("srv_count"), (F.col("r.syn") / F.col("r.n")).alias("srv_serror_rate"),
        (F.col("r.rej") / F.col("r.n")).alias("srv_rerror_rate"),
        F.col("host_count").cast("int").alias("host_count"), F.col("host_srv_count").cast("int").alias("host_srv_count"),
        (F.col("host_syn") / F.col("host_count")).alias("host_serror_rate"), (F.col("host_rej") / F.col("host_count")).alias("host_rerror_rate"))


def bursts(connections: DataFrame, hours: int = 168) -> DataFrame:
    """Hours (UTC) in which a service had more connections than in each of the ``hours`` before.

    Takes ``conn_id, service, start_ts``; copies of a ``conn_id`` count once, and NULL is a
    service of its own.  The first ``hours`` of the table only serve as a past.  Connections are
    counted per service and hour before they are ordered.
    """
    hour = F.floor(F.unix_micros("start_ts") / 3_600_000_000)
    first = connections.agg(F.min(hour)).scalar()
    hourly = one_per_id(connections.select("conn_id", "service", "start_ts")).groupBy("service", hour.alias("hour")).agg(F.count("*").alias("n_conn"))
    before = Window.partitionBy("service").orderBy("hour").rangeBetween(-hours, -1)
    judged = hourly.withColumn("threshold", F.coalesce(F.max("n_conn").over(before), F.lit(0))).where(F.col("hour") >= first + hours)
    return judged.where("n_conn > threshold").select("service", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "n_conn", "threshold")
