import datetime
import random

from farpoint.jobs.traffic import TRAFFIC_WINDOW_FEATURES_SQL, traffic_window_features
from farpoint.operators import traffic
from farpoint.operators.ordered import with_running_totals
from pyspark.sql import functions as F
from tests.compare import assert_same


def test_window_features_match_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same(traffic_window_features(spark, folder), folder, TRAFFIC_WINDOW_FEATURES_SQL)


def test_window_features_across_slices(spark, monkeypatch):
    """Small slices and blocks, equal times, copies, NULL services and flags, against a plain count."""
    monkeypatch.setattr(traffic, "SLICE_SECONDS", 3)
    monkeypatch.setattr(traffic, "BLOCK_RECORDS", 7)
    rng = random.Random(1)
    zero = datetime.datetime(2026, 1, 1)
    flags = ["S0", "S3", "REJ", "SF", None]
    rows = [(i, zero + datetime.timedelta(milliseconds=500 * rng.randrange(60)), rng.choice(["a", "b", None]), rng.choice(flags)) for i in range(90)]
    df = spark.createDataFrame(rows + rows[:20], "conn_id long, start_ts timestamp, service string, flag string")
    expected = {}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    share = lambda some, wanted: sum(r[3] in wanted for r in some) / len(some)
    for k, r in enumerate(ordered):
        recent = [o for o in rows if o[2] == r[2] and 0 <= (r[1] - o[1]).total_seconds() <= 2]
        last = ordered[max(0, k - 4) : k + 1]
        expected[r[0]] = (len(recent), share(recent, ("S0", "S3")), share(recent, ("REJ",)), len(last), sum(o[2] == r[2] for o in last),
                          share(last, ("S0", "S3")), share(last, ("REJ",)))
    got = traffic.window_features(df, seconds=2, last=5).collect()
    assert {r.conn_id: tuple(r[1:]) for r in got} == expected and len(got) == 90


def test_running_totals(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("x")).repartition(6)
    got = with_running_totals(rows, ["x"], {"before": F.lit(1), "evens": F.when(F.col("x") % 2 == 0, 1).otherwise(0)}).collect()
    assert sorted(map(tuple, got)) == [(x, x, (x + 1) // 2) for x in range(1000)]
