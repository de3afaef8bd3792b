import pytest

from farpoint.jobs import reports as J
from farpoint.jobs import reports_sql as S
from farpoint.plans import runs as R
from farpoint.sources.reports import parse_reports, read_report_files, report_file_name, report_text
from tests.compare import assert_same

CASES = [
    ("read_run_reports", J.read_run_reports, S.READ_RUN_REPORTS_SQL),
    ("score_by_k", J.score_by_k, S.SCORE_BY_K_SQL),
    ("sweep_durations", J.sweep_durations, S.SWEEP_DURATIONS_SQL),
    ("duration_by_k", J.duration_by_k, S.DURATION_BY_K_SQL),
    ("score_times_k_spread", J.score_times_k_spread, S.SCORE_TIMES_K_SPREAD_SQL),
    ("upsert_run_results", J.upsert_run_results, S.UPSERT_RUN_RESULTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_reports_match_sql(spark, sf01, name, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_reports_match_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _reports(spark, rows):
    return spark.createDataFrame(rows, "report_id long, path string, content string")


def test_parse_edge_cases(spark):
    # Made-up reports, some deliberately malformed.
    rows = [
        (1, "h/s1/results202603120103_K-means_(20)_simple.txt", "K-means (20) simple\r\nScore=1.5E7\r\nDuration=2.25\r\n"),
        (2, "h/s1/results202603120104_x.txt", "K-means (0) simple\nScore=NaN\nDuration=\n"),
        (3, "h/s1/results202603120105_x.txt", "  GaussianMixture (30) with one-hot encoder with normalization  \nScore=\n"),
        (4, "results202613120105_x.txt", ""),
        (5, "h/s2/results202603120106_x.txt", "Kmeans++ (60) simple\nScore=3\nDuration=4"),
    ]
    out = {r.report_id: r for r in parse_reports(_reports(spark, rows)).collect()}
    assert (out[1].recipe, out[1].k, out[1].score, out[1].duration_s) == ("kmeans_simple", 20, 1.5e7, 2.25)
    assert out[1].folder == "h/s1" and out[1].finished_at.isoformat() == "2026-03-12T01:03:00"
    assert out[2].recipe is None and out[2].k is None and out[2].score != out[2].score and out[2].duration_s is None
    assert out[3].recipe == "gmm_onehot_scaled" and out[3].k == 30 and out[3].score is None
    assert out[4].folder is None and out[4].finished_at is None and out[4].recipe is None
    assert out[5].recipe is None and out[5].score == 3.0


def test_merge_is_idempotent_and_order_free(spark, sf01):
    runs = J.read_run_reports(spark, sf01)
    a = runs.where("report_id % 2 = 0")
    b = runs.where("report_id % 2 = 1")
    once = R.latest_runs(R.merge_run_results(None, runs))
    twice = R.latest_runs(R.merge_run_results(R.merge_run_results(R.merge_run_results(None, b), a), runs))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_report_files_round_trip(spark, scratch_dir):
    import os

    folder = os.path.join(scratch_dir, "host", "sweep-1")
    os.makedirs(folder)
    for k, score in [(30, 2.5), (20, 1e-3)]:
        with open(os.path.join(folder, report_file_name("kmeans_onehot", k, "202603120103")), "w") as fh:
            fh.write(report_text("kmeans_onehot", k, score, 1.25))
    got = sorted((r.recipe, r.k, r.score, r.duration_s) for r in read_report_files(spark, scratch_dir).collect())
    assert got == [("kmeans_onehot", 20, 1e-3, 1.25), ("kmeans_onehot", 30, 2.5, 1.25)]
