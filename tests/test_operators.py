"""Small operators and the scoring rules on a hand-computed case."""
from farpoint.session import spread


from pyspark.sql import functions as F

from farpoint.functions.vectors import array_items, euclidean
from farpoint.operators.clustering import cluster_members, with_nearest
from farpoint.operators.features import FeatureSpec, drop_label, numeric_columns_of, select_feature_columns
from farpoint.operators.scoring import (
    cluster_mean_distance,
    cluster_thresholds,
    flag_column,
    profile_from_distances,
    score_from_profile,
)

CENTRES = [(0, [0.0, 0.0]), (1, [10.0, 0.0]), (2, [100.0, 100.0])]
TRAIN = [([3.0, 4.0], 0), ([0.0, 1.0], 0), ([0.0, 0.0], 0), ([10.0, 2.0], 1), ([10.0, -6.0], 1)]
TEST = [([4.0, 3.0], 0, 0), ([0.0, 6.0], 0, 1), ([10.0, 6.0], 1, 0), ([18.0, 6.0], 1, 1),
        ([100.0, 101.0], 2, 1), ([100.0, 100.0], 2, 0), ([float("nan"), 0.0], 0, 0)]


def _with_dist(spark, rows, schema):
    cents = spark.createDataFrame(CENTRES, "prediction int, centroid array<double>")
    df = spark.createDataFrame(rows, schema).join(F.broadcast(cents), "prediction")
    return df.withColumn("dist", euclidean(array_items("features", 2), array_items("centroid", 2)))


def test_hand_computed_profile_score_and_flags(spark):
    train = _with_dist(spark, TRAIN, "features array<double>, prediction int")
    prof = profile_from_distances(train.select("prediction", "dist"), 3)
    rows = {r.prediction: r for r in prof.collect()}
    assert (rows[0].n, rows[0].mean_dist, rows[0].threshold) == (3, 2.0, 5.0)
    assert (rows[1].n, rows[1].mean_dist, rows[1].threshold) == (2, 4.0, 6.0)
    assert (rows[2].n, rows[2].mean_dist, rows[2].threshold) == (0, 0.0, 0.0)
    score = score_from_profile(prof, 3).collect()[0]
    assert (score.k, score.n_nonempty, score.score) == (3, 2, 2.0)
    test = _with_dist(spark, TEST, "features array<double>, prediction int, want int")
    flagged = test.join(cluster_thresholds(prof), "prediction").withColumn("anomaly", flag_column())
    assert all(r.anomaly == r.want for r in flagged.collect())
    assert {r.prediction: r.mean_dist for r in cluster_mean_distance(prof).collect()} == {0: 2.0, 1: 4.0, 2: 0.0}


def test_nearest_centre_ties_go_to_lower_index(spark):
    df = spark.createDataFrame([([5.0, 0.0],), ([1.0, 0.0],), ([9.0, 0.0],)], "x array<double>")
    out = with_nearest(df, F.col("x"), [[0.0, 0.0], [10.0, 0.0]]).collect()
    got = {tuple(r.x): (r.prediction, r.dist) for r in out}
    assert got[(5.0, 0.0)] == (0, 5.0) and got[(1.0, 0.0)] == (0, 1.0) and got[(9.0, 0.0)] == (1, 1.0)
    members = cluster_members(with_nearest(df, F.col("x"), [[0.0, 0.0], [10.0, 0.0]]), 1, ["x"]).collect()
    assert [tuple(r.x) for r in members] == [(9.0, 0.0)]


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, 2.0, "tcp", "normal.")], "a int, b double, protocol_type string, label string")
    assert drop_label(df).columns == ["a", "b", "protocol_type"]
    spec = FeatureSpec(numeric=("b", "a"), categorical=("protocol_type",))
    assert select_feature_columns(df, spec, keep=("label",)).columns == ["label", "b", "a", "protocol_type"]
    assert numeric_columns_of(df) == ("a", "b")


def test_splits_hold_a_bounded_number_of_rows(spark):
    assert spread(spark.range(0, 3_000_000, numPartitions=20)).rdd.getNumPartitions() == 30
    assert spread(spark.range(0, 2_000_000, numPartitions=20)).rdd.getNumPartitions() == 20


def test_distances_to_centres_run_on_batches(spark):
    """A higher-order function per row and centre takes several times as long."""
    df = spark.createDataFrame([(1, [3.0, 4.0]), (2, [10.0, 1.0])], "id int, x array<double>")
    out = with_nearest(df, F.col("x"), [[0.0, 0.0], [10.0, 0.0]])
    assert [(r.id, r.prediction, r.dist) for r in out.orderBy("id").collect()] == [(1, 0, 5.0), (2, 1, 1.0)]
    assert "ArrowEvalPython" in out._jdf.queryExecution().executedPlan().toString()
