import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from farpoint.jobs import models as J
from farpoint.operators.mixture import Batch, MixtureModel, fit_mixture
from farpoint.plans import detection as D
from farpoint.plans import recipes as R
from farpoint.session import read_table


def _points(spark, x):
    return spark.createDataFrame([(v.tolist(),) for v in x], "x array<double>").select(array_to_vector("x").alias("features"))


@pytest.fixture(scope="module")
def clouds():
    """Three made-up clouds of known shape; the last dimension never varies."""
    rng = np.random.default_rng(1)
    shapes = [((0, 0), [[1, 0.8], [0.8, 1]], 300), ((9, 0), [[0.2, 0], [0, 4]], 200), ((0, 12), [[2, -1], [-1, 2]], 100)]
    x = np.vstack([rng.multivariate_normal(m, c, n) for m, c, n in shapes])
    return np.hstack([x, np.full((len(x), 1), 5.0)])


def test_mixture_finds_known_clouds(spark, clouds):
    model = fit_mixture(_points(spark, clouds), 3)
    order = np.argsort(-model.weights)
    assert np.allclose(model.weights[order], [1 / 2, 1 / 3, 1 / 6], atol=0.02)
    assert np.allclose(model.means[order], [[0, 0, 5], [9, 0, 5], [0, 12, 5]], atol=0.5)
    assert np.allclose(model.covariances[order[0]][:2, :2], [[1, 0.8], [0.8, 1]], atol=0.3)
    assert np.allclose(model.weights @ model.means, clouds.mean(axis=0))


def test_mixture_places_rows_far_from_all_components(spark, clouds):
    """Where all densities vanish in floating point, the likeliest component is still found; tables round-trip."""
    model = fit_mixture(_points(spark, clouds), 3)
    again = MixtureModel.from_table(model.table(spark))
    far = np.array([[900.0, 3, 5], [3, 900, 5], [0, 0, 5]])
    expected = model.log_densities()(far).argmax(axis=1)
    assert [r.prediction for r in again.transform(_points(spark, far).coalesce(1)).collect()] == expected.tolist() and len(set(expected)) > 1


def test_fewer_rows_than_components(spark):
    points = _points(spark, np.array([[0.0, 1], [0, 1], [4, 4]]))
    model = fit_mixture(points, 5)
    assert np.isclose(model.weights.sum(), 1) and np.allclose(model.weights @ model.means, [4 / 3, 2])
    assert model.transform(points).select("prediction").distinct().count() == 2


def test_separated_run_does_not_collapse(spark, sf01):
    rows = J.gmm_separated_run(spark, sf01).collect()
    held = [tuple(r.centroid) for r in rows if r.n]
    assert [r.prediction for r in sorted(rows)] == list(range(20)) and len(held) >= 10 and len(set(held)) == len(held)
    assert abs(sum(r.weight for r in rows) - 1) < 1e-9 and all(r.threshold >= r.mean_dist for r in rows)


def test_saved_mixture_flags_the_same_rows(spark, sf001, scratch_dir):
    rec = R.RECIPES["gmm_onehot_scaled"]
    detector = D.fit_detector(R.prepare(read_table(spark, sf001, "conn_train"), rec.spec), rec, 4)
    D.save_detector(detector, scratch_dir + "/saved")
    test = read_table(spark, sf001, "conn_test")
    columns = ["conn_id", "prediction", F.round("dist", 6), "anomaly"]
    first, second = (sorted(d.score(test).select(*columns).collect()) for d in (detector, D.load_detector(spark, scratch_dir + "/saved")))
    assert first == second and first


@pytest.mark.parametrize("indicators", [[0, 0, 1, 1, 1], [1, 1, 1, 1, 1], [0, 0, 0, 0, 0], [1, 0, 0, 1, 0]])
def test_densities_with_shared_indicators_are_exact(indicators):
    """Rows with equal indicators are kept once, and any choice of dimensions gives the plain formula's densities."""
    rng = np.random.default_rng(2)
    x = np.hstack([rng.normal(size=(500, 2)), np.eye(3)[rng.integers(0, 3, 500)]])
    factors = rng.normal(size=(2, 5, 5))
    model = MixtureModel(np.array([0.3, 0.7]), rng.normal(size=(2, 5)), factors @ factors.transpose(0, 2, 1) + np.eye(5))
    chosen = np.array(indicators, dtype=bool)
    rows = Batch.of(x, chosen)
    assert len(rows.shared) == len(np.unique(x[:, chosen], axis=0)) if chosen.any() else len(rows.shared) == 1
    expected = [np.log(w) - (np.linalg.slogdet(2 * np.pi * c)[1] + np.einsum("ni,ij,nj->n", x - m, np.linalg.inv(c), x - m)) / 2
                for w, m, c in zip(model.weights, model.means, model.covariances)]
    assert np.allclose(model.batch_densities(chosen)(rows), np.transpose(expected)) and np.allclose(model.log_densities()(x), np.transpose(expected))
