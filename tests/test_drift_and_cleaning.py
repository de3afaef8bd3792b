import datetime
import random

import numpy as np
from pyspark.sql import functions as F

from farpoint.jobs import records as J
from farpoint.jobs import records_sql as S
from farpoint.jobs.traffic import TRAFFIC_BURSTS_SQL, traffic_bursts
from farpoint.operators.cleaning import clean_records
from farpoint.operators.drift import numeric_drift
from farpoint.operators.quality import record_quality
from farpoint.operators.traffic import bursts
from tests.compare import assert_same


def test_clean_tables_match_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        clean = J.clean_connections(spark, folder)
        assert_same(clean, folder, S.CLEAN_CONNECTIONS_SQL)
        assert record_quality(clean, "clean").agg(F.sum("bad")).first()[0] == 0


def test_cleaning_of_odd_values(spark):
    """Made-up spellings and impossible values."""
    base = "cast(null as int) as duration"
    rows = [("  Normal. . ", " sf\n", -1, 0.5), ("...", " ", 0, float("nan")), ("x" * 63, None, 7, -0.1), ("x" * 64, "s0", None, 1.0), (".a b", "S0", 1, 1.1)]
    df = spark.createDataFrame(rows, "label string, flag string, count int, serror_rate double").selectExpr("*", base, "' Keep ' as note")
    clean = clean_records(df)
    got = [tuple(r)[:4] for r in clean.collect()]
    assert got == [("normal.", "SF", None, 0.5), (None, None, 0, None), ("x" * 63 + ".", None, 7, None), (None, "S0", None, 1.0), (".a b.", "S0", 1, None)]
    assert clean_records(clean).collect() == clean.collect() and clean.first().note == " Keep "


def test_drift_matches_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same(J.weekly_numeric_drift(spark, folder), folder, S.WEEKLY_NUMERIC_DRIFT_SQL)


def test_drift_of_small_tables(spark):
    day = datetime.date(2026, 1, 5)
    train = spark.createDataFrame([(i, v, None) for i, v in enumerate([1.0, 1.0, 2.0, 5.0, float("nan"), None])], "conn_id long, a double, b int")
    test = spark.createDataFrame([(1, 2.0, 3, day), (1, 2.0, 3, day), (2, 1.0, 4, day), (3, None, None, None)], "conn_id long, a double, b int, day date")
    test = test.withColumn("day", F.coalesce("day", F.lit(datetime.date(2026, 1, 12))))
    got = {(r.period.day, r.column_name): tuple(r[2:]) for r in numeric_drift(train, test, F.col("day"), ["a", "b"]).collect()}
    # At 2 three quarters of the training values are reached, and all of the week's.
    assert got == {(5, "a"): (4, 2, 0.25), (5, "b"): (0, 2, None), (12, "a"): (4, 0, None), (12, "b"): (0, 0, None)}
    same = numeric_drift(train, train.withColumn("day", F.lit(day)), F.col("day"), ["a"]).collect()
    assert [r.drift for r in same] == [0.0]


def test_bursts_match_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same(traffic_bursts(spark, folder), folder, TRAFFIC_BURSTS_SQL)


def test_bursts_against_a_plain_count(spark):
    rng = random.Random(5)
    zero = datetime.datetime(2026, 1, 1)
    rows = [(i, rng.choice(["a", "b", None]), zero + datetime.timedelta(minutes=rng.randrange(3600))) for i in range(150)]
    counts = {}
    for _, service, ts in rows:
        key = service, int((ts - zero).total_seconds() // 3600)
        counts[key] = counts.get(key, 0) + 1
    first = min(h for _, h in counts)
    expected = set()
    for (service, h), n in counts.items():
        threshold = max(counts.get((service, h - back), 0) for back in range(1, 6))
        if h >= first + 5 and n > threshold:
            expected.add((service, zero + datetime.timedelta(hours=h), n, threshold))
    got = bursts(spark.createDataFrame(rows + rows[:30], "conn_id long, service string, start_ts timestamp"), hours=5).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 5
