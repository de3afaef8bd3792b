"""Laws of the fitted-model jobs, checked against brute-force NumPy where a fit is random."""

import os

import duckdb
import numpy as np
import pytest

from farpoint.jobs import models as J
from farpoint.schema import NUMERIC_COLUMNS

K = 6


def _numeric(folder, table="conn_train", extra=""):
    path = os.path.join(folder, f"{table}.parquet")
    cols = ", ".join(f'CAST("{c}" AS DOUBLE)' for c in NUMERIC_COLUMNS)
    where = " AND ".join(f'"{c}" IS NOT NULL' for c in NUMERIC_COLUMNS)
    return np.array(duckdb.connect().execute(f"SELECT {cols} FROM read_parquet('{path}') WHERE {where} {extra}").fetchall())


def _nearest(x, cs):
    d = ((x[:, None, :] - cs[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), np.sqrt(d.min(axis=1))


def test_kmeans_fit_sizes_follow_centroids(spark, sf001):
    rows = sorted(J.kmeans_fit(spark, sf001, k=K).collect())
    assert [r.prediction for r in rows] == list(range(K))
    x = _numeric(sf001)
    assert sum(r.n for r in rows) == len(x)
    live = [r for r in rows if r.centroid is not None]
    assert len(live) <= K
    idx, _ = _nearest(x, np.array([r.centroid for r in live]))
    assert [int((idx == i).sum()) for i in range(len(live))] == [r.n for r in live]


def test_assign_clusters_is_nearest(spark, sf001):
    cents = np.array([r.centroid for r in sorted(J.kmeans_fit(spark, sf001, k=K).collect()) if r.centroid is not None])
    got = J.assign_clusters(spark, sf001, k=K).collect()
    x = _numeric(sf001, "conn_test")
    assert len(got) == len(x)
    dists = np.array([r.dist for r in got])
    preds = np.array([r.prediction for r in got])
    # every distance is the minimum over all centres
    _, best = _nearest(x, cents)
    assert np.allclose(np.sort(dists), np.sort(best), rtol=1e-9, atol=1e-9)
    assert preds.min() >= 0 and preds.max() < len(cents)


def test_recipe_run_laws(spark, sf001):
    prof = sorted(J.kmeans_simple_run(spark, sf001, k=K).collect())
    assert [r.prediction for r in prof] == list(range(K))
    assert sum(r.n for r in prof) == len(_numeric(sf001))
    assert all(r.threshold >= r.mean_dist >= 0 for r in prof)
    cents = np.array([r.centroid for r in prof if r.n > 0])
    idx, dist = _nearest(_numeric(sf001), cents)
    live = [r for r in prof if r.n > 0]
    for i, r in enumerate(live):
        assert int((idx == i).sum()) == r.n
        assert np.isclose(dist[idx == i].mean(), r.mean_dist, rtol=1e-9)
        assert np.isclose(dist[idx == i].max(), r.threshold, rtol=1e-9)


@pytest.mark.parametrize("job", ["kmeans_onehot_run", "kmeans_onehot_scaled_run", "bisecting_onehot_scaled_run", "gmm_onehot_scaled_run"])
def test_other_recipes_laws(spark, sf001, job):
    prof = sorted(getattr(J, job)(spark, sf001, k=K).collect())
    assert [r.prediction for r in prof] == list(range(K))
    cats = " AND protocol_type IS NOT NULL AND service IS NOT NULL AND flag IS NOT NULL"
    assert sum(r.n for r in prof) == len(_numeric(sf001, extra=cats))
    assert all(r.threshold >= r.mean_dist >= 0 for r in prof)
    if job.startswith("gmm"):
        assert abs(sum(r.weight for r in prof) - 1) < 1e-9


def test_gaussian_mixture_identities(spark, sf001):
    from farpoint.jobs.features import standard_scale

    comps = J.gaussian_mixture_fit(spark, sf001, k=4).collect()
    assert abs(sum(c.weight for c in comps) - 1) < 1e-9
    x = np.array([r.scaled for r in standard_scale(spark, sf001).collect()])
    avg = sum(c.weight * np.array(c.mean) for c in comps)
    assert np.allclose(avg, x.mean(axis=0), rtol=1e-6, atol=1e-9)
    d = x.shape[1]
    for c in comps:
        cov = np.array(c.cov).reshape(d, d)
        assert np.allclose(cov, cov.T) and (np.diag(cov) >= -1e-12).all()
    assert sum(c.n for c in comps) == len(x)


def test_bisecting_fit_and_audit_laws(spark, sf001):
    rows = J.bisecting_kmeans_fit(spark, sf001, k=K).collect()
    assert sum(r.n for r in rows) == len(_numeric(sf001, extra=" AND protocol_type IS NOT NULL AND service IS NOT NULL AND flag IS NOT NULL"))
    assert sum(r.centroid is not None for r in rows) <= K
    audit = J.assigned_vs_nearest(spark, sf001, k=K).collect()
    for r in audit:
        assert 0 <= r.n_not_nearest <= r.n
        assert r.max_gap >= 0 and (r.max_gap == 0) == (r.n_not_nearest == 0)


def test_label_purity_laws(spark, sf001):
    rows = J.cluster_label_purity(spark, sf001, k=K).collect()
    assert sum(r.n for r in rows) == len(_numeric(sf001))
    for r in rows:
        assert r.top_n <= r.n
        if r.top_label is not None:
            assert 0 < r.purity <= 1


def test_detection_laws(spark, sf001):
    from farpoint.plans import detection as D
    from farpoint.plans import recipes as R
    from farpoint.session import read_table

    train, test = read_table(spark, sf001, "conn_train"), read_table(spark, sf001, "conn_test")
    result = D.detect(train, test, R.RECIPES["kmeans_simple"], k=K)
    det = result.detector
    assert det.score(train).where("anomaly = 1").count() == 0
    got = sorted((r.conn_id, round(r.dist, 9)) for r in result.anomalies.collect())
    again = sorted((r.conn_id, round(r.dist, 9)) for r in det.score(test.repartition(5)).where("anomaly = 1").collect())
    assert got == again
    assert all(r.dist > r.threshold for r in result.anomalies.collect())
    n_test = test.count()
    assert result.skipped == n_test - len(_numeric(sf001, "conn_test"))


def test_saved_detector_flags_like_fitted(spark, sf001, scratch_dir):
    from farpoint.plans import detection as D
    from farpoint.plans import recipes as R
    from farpoint.session import read_table

    train, test = read_table(spark, sf001, "conn_train"), read_table(spark, sf001, "conn_test")
    for name in ["kmeans_simple", "kmeans_onehot_scaled"]:
        rec = R.RECIPES[name]
        det = D.fit_detector(R.prepare(train, rec.spec), rec, K)
        folder = os.path.join(scratch_dir, name)
        D.save_detector(det, folder)
        loaded = D.load_detector(spark, folder)
        a = sorted((r.conn_id, round(r.dist, 9)) for r in det.score(test).where("anomaly = 1").collect())
        b = sorted((r.conn_id, round(r.dist, 9)) for r in loaded.score(test).where("anomaly = 1").collect())
        assert a == b


def test_detect_anomalies_writes_json(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "det")
    got = J.detect_anomalies(spark, sf001, k=K, out=out).collect()
    js = spark.read.json(os.path.join(out, "anomalies")).collect()
    assert len(js) == len(got)
    if js:
        assert "label" not in js[0].asDict() and js[0].anomaly == 1 and isinstance(js[0].features, list)


def _lloyd(x, start, rounds):
    c = start.copy()
    for _ in range(rounds):
        idx, _ = _nearest(x, c)
        for j in range(len(c)):
            if (idx == j).any():
                c[j] = x[idx == j].mean(axis=0)
    idx, dist = _nearest(x, c)
    return c, idx, dist


def test_kmeans_fixed_start_matches_numpy(spark, sf001):
    from farpoint.jobs.baseline import cluster_profile

    prof = sorted(cluster_profile(spark, sf001).collect())
    start = np.array([r.centroid for r in prof])
    where = " AND flag IS NOT NULL"
    x = _numeric(sf001, extra=where)
    c, idx, dist = _lloyd(x, start, 10)
    got = sorted(J.kmeans_fixed_start(spark, sf001).collect())
    assert np.allclose(np.array([r.centroid for r in got]), c, rtol=1e-9)
    assert [r.n for r in got] == [int((idx == j).sum()) for j in range(len(c))]
    assert np.allclose([r.sse for r in got], [float((dist[idx == j] ** 2).sum()) for j in range(len(c))], rtol=1e-8)
    nine = J.kmeans_fixed_start(spark, sf001, rounds=9).collect()
    assert sum(r.sse for r in got) <= sum(r.sse for r in nine) + 1e-6


def test_gmm_em_fixed_start_laws(spark, sf001):
    rows = J.gmm_em_fixed_start(spark, sf001, rounds=3).collect()
    assert abs(sum(r.weight for r in rows) - 1) < 1e-9
    assert sum(r.n for r in rows) == len(_numeric(sf001, extra=" AND flag IS NOT NULL"))


def test_sampled_fit_profiles_every_row(spark, sf001):
    rows = J.sampled_fit_full_profile(spark, sf001, k=4, fraction=0.2).collect()
    cats = " AND protocol_type IS NOT NULL AND service IS NOT NULL AND flag IS NOT NULL"
    assert sum(r.n for r in rows) == len(_numeric(sf001, extra=cats))
    assert all(r.threshold >= r.mean_dist for r in rows)


def test_lineitem_outliers_laws(spark, sf001):
    rows = J.lineitem_outliers(spark, sf001).collect()
    assert all(r.dist > r.threshold for r in rows)


def test_gmm_em_fixed_start_matches_numpy(spark, sf001):
    path = os.path.join(sf001, "conn_train.parquet")
    cols = ", ".join(f'CAST("{c}" AS DOUBLE)' for c in NUMERIC_COLUMNS)
    where = " AND ".join(f'"{c}" IS NOT NULL' for c in NUMERIC_COLUMNS + ["flag"])
    data = duckdb.connect().execute(f"SELECT flag, {cols} FROM read_parquet('{path}') WHERE {where}").fetchall()
    flags = np.array([r[0] for r in data])
    x = np.array([r[1:] for r in data], dtype=float)
    sd = x.std(axis=0, ddof=1)
    x = np.where(sd > 0, x / np.where(sd > 0, sd, 1), 0.0)
    names, counts = np.unique(flags, return_counts=True)
    order = sorted(zip(names, counts), key=lambda t: (-t[1], t[0].encode()))
    n, d = x.shape
    w = np.array([c for _, c in order], dtype=float) / n
    mu = np.array([x[flags == f].mean(axis=0) for f, _ in order])
    cov = np.array([(x[flags == f].T @ x[flags == f]) / (flags == f).sum() - np.outer(m, m) for (f, _), m in zip(order, mu)])
    ridge = 1e-3
    for _ in range(2):
        logp = np.empty((n, len(w)))
        for j in range(len(w)):
            c = cov[j] + ridge * np.eye(d)
            sign, logdet = np.linalg.slogdet(c)
            diff = x - mu[j]
            maha = np.einsum("ij,ij->i", diff @ np.linalg.inv(c), diff)
            logp[:, j] = np.log(w[j]) - 0.5 * (d * np.log(2 * np.pi) + logdet + maha)
        top = logp.max(axis=1, keepdims=True)
        r = np.exp(logp - top)
        r /= r.sum(axis=1, keepdims=True)
        nk = r.sum(axis=0)
        w = nk / n
        mu = (r.T @ x) / nk[:, None]
        cov = np.array([((x * r[:, [j]]).T @ x) / nk[j] - np.outer(mu[j], mu[j]) for j in range(len(w))])
    got = sorted(J.gmm_em_fixed_start(spark, sf001, rounds=2).collect())
    assert np.allclose([g.weight for g in got], w, rtol=1e-6, atol=1e-9)
    assert np.allclose(np.array([g.mean for g in got]), mu, rtol=1e-5, atol=1e-8)


def test_detection_by_recipe_laws(spark, sf001):
    rows = {r.recipe: r for r in J.detection_by_recipe(spark, sf001, k=K).collect()}
    assert set(rows) == {"kmeans_simple", "kmeans_onehot", "kmeans_onehot_scaled", "bisecting_onehot_scaled", "gmm_onehot_scaled"}
    simple = rows["kmeans_simple"]
    assert simple.n_shared_with_simple == simple.n_flagged_ids
    for r in rows.values():
        assert 0 <= r.n_shared_with_simple <= r.n_flagged_ids <= r.n_flagged <= r.n_scored
