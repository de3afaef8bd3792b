"""Plan-shape checks: the properties that make the jobs scale."""

import pytest

from pyspark.sql import functions as F

from farpoint.jobs import baseline
from farpoint.plans import detection as D
from farpoint.plans import recipes as R
from farpoint.session import collect_small, read_table

PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    train = read_table(spark, sf001, "conn_train")
    rec = R.RECIPES["kmeans_onehot_scaled"]
    feats = R.prepare(train, rec.spec)
    yield feats, rec
    feats.release()


def test_rows_are_dealt_out_before_vectors_are_made(fitted):
    plan = plan_of(fitted[0].rows)  # the last step comes first
    assert plan.index("UDF(") < plan.index("RoundRobinPartitioning")


def test_profile_is_one_aggregation_with_broadcast_centres(fitted):
    feats, rec = fitted
    plan = plan_of(R.fit(feats, rec, 4).profile())
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert not any(p in plan for p in PYTHON_EVAL)


def test_scoring_new_rows_is_narrow(spark, sf001, fitted):
    feats, rec = fitted
    fit = R.fit(feats, rec, 4)
    det = D.Detector(fit, collect_small(fit.profile()))
    plan = plan_of(det.score(read_table(spark, sf001, "conn_test")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning" not in plan
    assert not any(p in plan for p in PYTHON_EVAL)


def _jobs_for(spark, action) -> int:
    sc = spark.sparkContext
    group = f"count-{id(action)}"
    sc.setJobGroup(group, "count jobs")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_profile_jobs_do_not_grow_with_k(spark, fitted):
    feats, rec = fitted
    small = R.fit(feats, rec, 3)
    large = R.fit(feats, rec, 9)
    assert _jobs_for(spark, lambda: small.profile().collect()) == _jobs_for(spark, lambda: large.profile().collect())


def test_baseline_filters_reach_the_scan(spark, sf001):
    plan = plan_of(baseline.flag_anomalies(spark, sf001))
    assert "PushedFilters: [IsNotNull(" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "label" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_nan_rows_neither_stop_detection_nor_flag(spark):
    from farpoint.operators.features import FeatureSpec

    nan = float("nan")
    train = spark.createDataFrame([(i, float(i % 3), 1.0) for i in range(30)] + [(30, nan, 1.0)], "id long, a double, b double")
    test = spark.createDataFrame([(1, 1.0, 1.0), (2, nan, 1.0), (3, 90.0, 1.0), (4, None, 1.0)], "id long, a double, b double")
    found = D.detect_outliers(train, test, FeatureSpec(numeric=("a", "b")), k=2, keep=["id"])
    assert [r.id for r in found.anomalies.select("id").collect()] == [3]


def test_vocabularies_have_no_limit(spark):
    from farpoint.operators.features import fit_vocabulary

    rows = spark.range(210_000).select(F.col("id").cast("string").alias("name"))
    assert fit_vocabulary(rows, ["name"]).size("name") == 210_000
