import pytest

from farpoint.jobs import baseline as J
from farpoint.jobs import baseline_sql as S
from tests.compare import assert_same

CASES = [
    ("cluster_profile", J.cluster_profile, S.CLUSTER_PROFILE_SQL),
    ("clustering_score", J.clustering_score, S.CLUSTERING_SCORE_SQL),
    ("centroid_distance", J.centroid_distance, S.CENTROID_DISTANCE_SQL),
    ("flag_anomalies", J.flag_anomalies, S.FLAG_ANOMALIES_SQL),
    ("get_anomalies", J.get_anomalies, S.GET_ANOMALIES_SQL),
    ("detection_by_label", J.detection_by_label, S.DETECTION_BY_LABEL_SQL),
    ("detection_by_attack_category", J.detection_by_attack_category, S.DETECTION_BY_ATTACK_CATEGORY_SQL),
    ("anomalies_by_service_hour", J.anomalies_by_service_hour, S.ANOMALIES_BY_SERVICE_HOUR_SQL),
    ("top_anomalies", J.top_anomalies, S.TOP_ANOMALIES_SQL),
    ("anomaly_top_dimension", J.anomaly_top_dimension, S.ANOMALY_TOP_DIMENSION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_baseline_matches_sql(spark, sf01, name, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,job,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_baseline_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_no_training_row_is_flagged(spark, sf01):
    from farpoint.operators.flag_baseline import fit_threshold_model
    from farpoint.session import read_table

    train = read_table(spark, sf01, "conn_train")
    model = fit_threshold_model(train)
    assert model.score(train).where("anomaly = 1").count() == 0
    prof = model.profile_df.collect()
    assert all(r.threshold >= r.mean_dist >= 0 for r in prof)


def test_quantile_thresholds_are_consistent(spark, sf01):
    out = J.quantile_thresholds(spark, sf01).collect()
    flagged = J.flag_anomalies(spark, sf01)
    for r in out:
        n = flagged.where(f"prediction = {r.prediction} AND dist > {r.threshold_q!r}").count()
        assert n == r.n_flagged
