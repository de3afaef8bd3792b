"""Property tests on small generated inputs: scoring rules and the line parser."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farpoint.functions.vectors import array_items, euclidean
from farpoint.operators.scoring import flag_column, profile_from_distances, score_from_profile

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

points = st.lists(
    st.tuples(st.integers(0, 3), st.floats(-50, 50, allow_nan=False), st.floats(-50, 50, allow_nan=False)),
    min_size=1, max_size=25,
)


@SETTINGS
@given(train=points, test=points)
def test_profile_score_and_flags_agree_with_numpy(spark, train, test):
    k = 4
    centres = {c: [float(c) * 10, -float(c)] for c in range(k)}
    cents = spark.createDataFrame([(c, v) for c, v in centres.items()], "prediction int, centroid array<double>")

    def scored(rows):
        df = spark.createDataFrame([(p, [x, y]) for p, x, y in rows], "prediction int, features array<double>")
        df = df.join(F.broadcast(cents), "prediction")
        return df.withColumn("dist", euclidean(array_items("features", 2), array_items("centroid", 2)))

    prof = profile_from_distances(scored(train).select("prediction", "dist"), k)
    got = {r.prediction: r for r in prof.collect()}
    assert sorted(got) == list(range(k))
    dists = {c: [math.dist((x, y), centres[c]) for p, x, y in train if p == c] for c in range(k)}
    for c in range(k):
        assert got[c].n == len(dists[c])
        assert math.isclose(got[c].mean_dist, np.mean(dists[c]) if dists[c] else 0.0, abs_tol=1e-9)
        assert math.isclose(got[c].threshold, max(dists[c]) if dists[c] else 0.0, abs_tol=1e-9)
        assert got[c].threshold >= got[c].mean_dist >= 0
    score = score_from_profile(prof, k).collect()[0]
    assert math.isclose(score.score, sum(np.mean(v) if v else 0.0 for v in dists.values()) / k, abs_tol=1e-9)
    assert score.n_nonempty == sum(1 for v in dists.values() if v)
    flags = scored(train).join(prof.select("prediction", "threshold"), "prediction").withColumn("anomaly", flag_column())
    assert flags.where("anomaly = 1").count() == 0
    tflags = scored(test).join(prof.select("prediction", "threshold"), "prediction").withColumn("anomaly", flag_column())
    for r in tflags.collect():
        assert r.anomaly == int(r.dist > got[r.prediction].threshold)


fields = st.lists(
    st.one_of(st.integers(-5, 5).map(str), st.sampled_from(["", "x", "1.5", "1e3", "3000000000", " 7", "tcp", "+2"])),
    min_size=0, max_size=45,
)
