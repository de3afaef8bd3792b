import pytest

from farpoint.jobs import features as J
from farpoint.jobs import features_sql as S
from tests.compare import assert_same

CASES = [
    ("string_index", J.string_index, S.STRING_INDEX_SQL),
    ("one_hot_encode", J.one_hot_encode, S.ONE_HOT_ENCODE_SQL),
    ("assemble_features", J.assemble_features, S.ASSEMBLE_FEATURES_SQL),
    ("standard_scale", J.standard_scale, S.STANDARD_SCALE_SQL),
    ("scaler_stddevs", J.scaler_stddevs, S.SCALER_STDDEVS_SQL),
    ("encode_with_unseen", J.encode_with_unseen, S.ENCODE_WITH_UNSEEN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_features_match_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql, rel=1e-7)


@pytest.mark.parametrize("name,job,sql", CASES[:2] + CASES[4:], ids=[c[0] for c in CASES[:2] + CASES[4:]])
def test_features_match_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql, rel=1e-7)


def test_index_order_and_case(spark):
    from farpoint.operators.features import category_counts

    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), ("B",)], "x string")
    got = [(r.value, r.idx) for r in category_counts(df, ["x"]).orderBy("idx").collect()]
    assert got == [("c", 0), ("B", 1), ("a", 2), ("b", 3)]


def test_scaling_constant_and_known_values(spark):
    from farpoint.operators.features import FeatureSpec, as_array, fit_features

    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (6.0, 5.0)], "a double, b double")
    spec = FeatureSpec(numeric=("a", "b"), scale=True)
    out = [r.v for r in fit_features(df, spec).transform(df).select(as_array().alias("v")).collect()]
    assert [round(v[0], 4) for v in out] == [0.4629, 0.9258, 1.3887, 2.7775]
    assert all(v[1] == 0.0 for v in out)
