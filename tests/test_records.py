import math

import duckdb
import pytest

from farpoint.jobs import records as J
from farpoint.jobs import records_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("repeated_record_report", J.repeated_record_report, S.REPEATED_RECORD_REPORT_SQL),
    ("duplicate_content_summary", J.duplicate_content_summary, S.DUPLICATE_CONTENT_SUMMARY_SQL),
    ("category_drift", J.category_drift, S.CATEGORY_DRIFT_SQL),
    ("service_traffic_profile", J.service_traffic_profile, S.SERVICE_TRAFFIC_PROFILE_SQL),
    ("record_quality_report", J.record_quality_report, S.RECORD_QUALITY_REPORT_SQL),
    ("late_arrival_report", J.late_arrival_report, S.LATE_ARRIVAL_REPORT_SQL),
    ("dataset_size", J.dataset_size, S.DATASET_SIZE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_records_match_sql(spark, sf01, name, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_records_match_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_quantiles_within_rank_error(spark, sf01):
    out = {r.column_name: r for r in J.approx_feature_quantiles(spark, sf01).collect()}
    assert len(out) == 38
    con = duckdb.connect()
    path = f"{sf01}/conn_train.parquet"
    for col in ["src_bytes", "dst_host_srv_count", "serror_rate"]:
        vals = sorted(v for (v,) in con.execute(f'SELECT CAST("{col}" AS DOUBLE) FROM read_parquet(\'{path}\') WHERE "{col}" IS NOT NULL').fetchall())
        n = len(vals)
        assert out[col].n == n
        for q, got in [(0.5, out[col].p50), (0.9, out[col].p90), (0.99, out[col].p99)]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (col, q, got)
            assert min(abs(r - q * n) for r in ranks) <= 0.001 * n + 1


def test_distinct_within_five_percent(spark, sf01):
    out = {r.column_name: r for r in J.approx_distinct_per_column(spark, sf01).collect()}
    assert len(out) == 42
    want = duck(sf01, 'SELECT count(DISTINCT src_bytes) AS a, count(DISTINCT service) AS b, count(label) AS c FROM conn_train').iloc[0]
    assert abs(out["src_bytes"].approx_distinct - want.a) <= 0.05 * want.a
    assert abs(out["service"].approx_distinct - want.b) <= 0.05 * want.b
    assert out["label"].n_nonnull == want.c


def test_sample_rows_bounds_and_repeatability(spark, sf01):
    f = 0.01
    a = J.sample_rows(spark, sf01, f)
    n = duck(sf01, "SELECT count(*) AS n FROM conn_train").n[0]
    got = a.count()
    assert abs(got - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert sorted(r.conn_id for r in a.collect()) == sorted(r.conn_id for r in J.sample_rows(spark, sf01, f).collect())
    size = J.dataset_size(spark, sf01, fraction=f).collect()[0]
    assert size.total == n and size.sampled == got


def test_record_quality_rejects_wrong_schema(spark, sf01):
    from farpoint.operators.quality import record_quality
    from farpoint.session import read_table

    bad = read_table(spark, sf01, "conn_train").withColumn("src_bytes", __import__("pyspark.sql.functions").sql.functions.col("src_bytes").cast("string"))
    with pytest.raises(ValueError):
        record_quality(bad, "x")
    with pytest.raises(ValueError):
        record_quality(read_table(spark, sf01, "conn_train").drop("flag"), "x")
