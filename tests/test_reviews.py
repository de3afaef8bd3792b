import datetime
import random

import numpy as np
import pytest
from farpoint.operators.anomalies import incidents, ranking_quality
from farpoint.operators.quality import one_per_id


def test_incidents_of_close_records(spark):
    """Gaps around the limit, within and across slices of time, against a plain pass in order."""
    rng = random.Random(2)
    zero = datetime.datetime(2026, 3, 1)
    rows = [(s, zero + datetime.timedelta(seconds=rng.choice([60, 600]) * rng.randrange(400)), float(i), int(i % 9 > 0)) for i, s in enumerate(["a", "b", None] * 40)]
    rows += [("c", zero, 1.0, 1), ("c", zero + datetime.timedelta(minutes=30), 2.0, 1), ("c", zero + datetime.timedelta(minutes=60, microseconds=1), 3.0, 1)]
    expected = []
    for service in ("a", "b", "c", None):
        mine = sorted((t, d) for s, t, d, anomaly in rows if s == service and anomaly)
        groups = [[mine[0]]]
        for before, now in zip(mine, mine[1:]):
            if now[0] - before[0] <= datetime.timedelta(minutes=30):
                groups[-1].append(now)
            else:
                groups.append([now])
        expected += [(str(service), g[0][0], g[-1][0], len(g), max(d for _, d in g)) for g in groups]
    got = incidents(spark.createDataFrame(rows, "service string, start_ts timestamp, dist double, anomaly int")).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(expected)


def test_ranking_quality_equals_all_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["normal", "dos", "probe"]), rng.choice([0.0, 0.5, 1.25, rng.random(), float("inf")])) for _ in range(500)] + [("r2l", 2.0)]
    normal = [r for c, r in rows if c == "normal"]
    expected = {}
    for category in ("dos", "probe", "r2l"):
        mine = [r for c, r in rows if c == category]
        wins = sum((a > b) + (a == b) / 2 for a in mine for b in normal)
        expected[category] = (len(mine), len(normal), pytest.approx(wins / len(mine) / len(normal)))
    df = spark.createDataFrame(rows, "category string, ratio double")
    assert {r.category: tuple(r[1:]) for r in ranking_quality(df).collect()} == expected
    alone = ranking_quality(df.where("category = 'dos'")).first()
    assert alone.n_normal == 0 and alone.auc is None
