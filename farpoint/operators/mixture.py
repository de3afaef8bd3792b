"""Full-covariance Gaussian mixtures whose components stay apart.

Fits that start from random rows tend to end with all components alike, since on one-hot
features most covariances are singular.  Here every component starts as one k-means cluster,
with its share of the rows, its mean and its covariance, and every covariance keeps a least
variance in all directions.  Densities are compared by their logarithms, so that rows far from
all components still go to the likeliest one.

A round is one job: tasks sum up weighted outer products with NumPy on Arrow batches, and Spark
adds the sums.  Only numbers of the size of the model reach the driver.

Most dimensions of one-hot features are indicators, and many rows of a batch share all their
values.  A density is therefore that of the indicators, found once for all rows that share them,
times that of the other dimensions given the indicators.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST_VARIANCE = 1e-3
LEAST_SHARE = 1e-12
CACHED_ROWS = 256  # rows whose differences from all means stay in a processor's cache
SEEN_ROWS = 1000


def _matrix(column: pa.Array, d: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, d)


def _one_hot(index: np.ndarray, k: int) -> np.ndarray:
    return (index[:, None] == np.arange(k)).astype(float)


@dataclass
class Batch:
    """Rows split into indicators, kept once for all rows that share them, and the other dimensions."""

    others: np.ndarray
    shared: np.ndarray
    which: np.ndarray  # for each row the index of its indicators in ``shared``

    @staticmethod
    def of(x: np.ndarray, indicators: np.ndarray) -> Batch:
        """Correct for any values and choice of dimensions, and fast to work with if many rows share theirs."""
        part = x[:, indicators]
        # Sorting one number a row is much faster than sorting rows; the comparison makes it exact.
        _, first, which = np.unique(part @ np.random.default_rng(0).random(part.shape[1]), return_index=True, return_inverse=True)
        if not np.array_equal(part[first][which], part):
            first = which = np.arange(len(part))
        return Batch(x[:, ~indicators], part[first], which)


def _indicators(x: np.ndarray) -> np.ndarray:
    """Which dimensions have at most two values in ``x``."""
    return ((x == x.min(axis=0, initial=np.inf)) | (x == x.max(axis=0, initial=-np.inf))).all(axis=0)


@dataclass
class MixtureModel:
    """Weights, means and covariances of ``k`` components."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def log_densities(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that gives the weighted log density of each row under each component."""
        parts: list = []

        def densities(x: np.ndarray) -> np.ndarray:
            if not parts:
                indicators = _indicators(x)
                parts.extend((indicators, self.batch_densities(indicators)))
            return parts[1](Batch.of(x, parts[0]))

        return densities

    def batch_densities(self, indicators: np.ndarray) -> Callable[[Batch], np.ndarray]:
        """The same for rows that are split by ``indicators``.

        Its first call factors the covariances, so that this happens in the tasks, each of which
        has one thread, and not in the driver.
        """
        order, n, parts = np.argsort(~indicators, kind="stable"), indicators.sum(), []

        def densities(rows: Batch) -> np.ndarray:
            if not parts:
                for weight, mean, covariance in zip(self.weights, self.means, self.covariances):
                    factor = np.linalg.cholesky(covariance[np.ix_(order, order)])
                    offset = (np.log(weight) if weight > 0 else -np.inf) - np.log(np.diag(factor)).sum() - len(mean) / 2 * np.log(2 * np.pi)
                    parts.append((mean[order], np.linalg.inv(factor[:n, :n]).T, factor[n:, :n].T, np.linalg.inv(factor[n:, n:]).T, offset))
            known, expected = np.empty((len(rows.shared), len(parts))), np.empty((len(rows.shared), len(parts), len(order) - n))
            for j, (mean, spread, slope, rest, offset) in enumerate(parts):
                z = (rows.shared - mean[:n]) @ spread
                known[:, j] = offset - np.einsum("ij,ij->i", z, z) / 2
                expected[:, j] = (mean[n:] + z @ slope) @ rest
            rests, found = np.hstack([part[3] for part in parts]), known[rows.which]
            for first in range(0, len(found), CACHED_ROWS):
                some = slice(first, first + CACHED_ROWS)
                z = expected[rows.which[some]]
                z -= (rows.others[some] @ rests).reshape(z.shape)
                found[some] -= np.einsum("ijk,ijk->ij", z, z) / 2
            return found

        return densities

    def transform(self, rows: DataFrame, features: str = "features") -> DataFrame:
        """``rows`` with ``prediction``, the most probable component of each, and ``dist``, how far its mean is.

        Ties go to the lower component.
        """
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        means, densities = self.means, self.log_densities()

        @F.arrow_udf("prediction int, dist double")
        def place(column: pa.Array) -> pa.Array:
            x = _matrix(column, means.shape[1])
            likeliest = densities(x).argmax(axis=1)
            # Summed dimension by dimension, so that equal rows get equal distances in every batch.
            dist = np.sqrt(np.ascontiguousarray(((x - means[likeliest]) ** 2).T).sum(axis=0))
            return pa.StructArray.from_arrays([pa.array(likeliest.astype(np.int32)), pa.array(dist)], names=["prediction", "dist"])

        return rows.withColumn("_placed", place(vector_to_array(F.col(features)))).select("*", "_placed.*").drop("_placed")

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per component: ``component, weight, mean, cov`` (row by row)."""
        rows = [(j, float(w), m.tolist(), c.reshape(-1).tolist()) for j, (w, m, c) in enumerate(zip(self.weights, self.means, self.covariances))]
        return spark.createDataFrame(rows, "component int, weight double, mean array<double>, cov array<double>")

    @staticmethod
    def from_table(table: DataFrame) -> MixtureModel:
        rows = sorted(table.collect(), key=lambda r: r.component)
        means = np.array([r["mean"] for r in rows])
        return MixtureModel(np.array([r.weight for r in rows]), means, np.array([r["cov"] for r in rows]).reshape(*means.shape, -1))


def _batches(vectors: DataFrame, indicators: np.ndarray) -> DataFrame:
    """The rows as ``others, shared, which``: bytes of one ``Batch`` a row, sorted by the shared indicators."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = Batch.of(_matrix(batch.column("x"), len(indicators)), indicators)
                order = np.argsort(rows.which, kind="stable")
                parts = rows.others[order], rows.shared, rows.which[order].astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], names=["others", "shared", "which"])

    return vectors.mapInArrow(split, "others binary, shared binary, which binary")


def _moments(rows: DataFrame, k: int, indicators: np.ndarray, shares: Callable[[Batch], tuple[np.ndarray, float]]) -> tuple[np.ndarray, float]:
    """Per component the weighted sum of outer products of ``(1, x)``, and the summed log-likelihood.

    ``shares`` gives each row's share in every component and the log-likelihood of the rows.
    """
    d = len(indicators)
    a, b = np.flatnonzero(indicators) + 1, np.append(0, np.flatnonzero(~indicators) + 1)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, likelihood = np.zeros((k, d + 1, d + 1)), 0.0
        for others, shared, which in (row for batch in batches for row in zip(*batch.columns)):
            which = np.frombuffer(which.as_buffer(), np.int32)
            rows = Batch(np.frombuffer(others.as_buffer()).reshape(len(which), -1), np.frombuffer(shared.as_buffer()).reshape(which[-1] + 1, -1), which)
            share, found = shares(rows)
            likelihood += found
            x = np.hstack([np.ones((len(which), 1)), rows.others])
            for j in range(k):
                mine = np.flatnonzero(share[:, j])
                if not len(mine):
                    continue
                weighted = x[mine] * share[mine, j : j + 1]
                total[j][np.ix_(b, b)] += weighted.T @ x[mine]
                # Rows that share their indicators are summed up before these are multiplied.
                starts = np.flatnonzero(np.diff(which[mine], prepend=-1))
                summed, held = np.add.reduceat(weighted, starts), rows.shared[which[mine[starts]]]
                across = held.T @ summed
                total[j][np.ix_(a, b)] += across
                total[j][np.ix_(b, a)] += across.T
                total[j][np.ix_(a, a)] += (held * summed[:, :1]).T @ held
        table = np.vstack([total.reshape(-1, d + 1), np.full((1, d + 1), likelihood)])
        values = pa.FixedSizeListArray.from_arrays(pa.array(table.reshape(-1)), d + 1).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table)), pa.int32()), values], names=["slot", "sums"])

    added = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(d + 1)]
    found = rows.mapInArrow(sums, "slot int, sums array<double>").groupBy("slot").agg(*added).toPandas().sort_values("slot").to_numpy()[:, 1:]
    return found[:-1].reshape(k, d + 1, d + 1), float(found[-1, 0])


def _fitted(moments: np.ndarray, before: MixtureModel, least_variance: float) -> MixtureModel:
    """The components that the moments describe; one without rows keeps its place and gets no weight."""
    sizes = moments[:, 0, 0]
    held = np.maximum(sizes, 1e-300)[:, None]
    means = np.where(sizes[:, None] > 0, moments[:, 0, 1:] / held, before.means)
    around = moments[:, 1:, 1:] / held[:, None] - means[:, :, None] * means[:, None, :]
    covariances = (around + around.transpose(0, 2, 1)) / 2
    covariances[:, range(means.shape[1]), range(means.shape[1])] = np.maximum(np.diagonal(covariances, axis1=1, axis2=2), 0) + least_variance
    return MixtureModel(sizes / sizes.sum(), means, np.where(sizes[:, None, None] > 0, covariances, before.covariances))


def fit_mixture(rows: DataFrame, k: int, seed: int = 1, rounds: int = 6, gain: float = 0.01, least_variance: float = LEAST_VARIANCE,
                features: str = "features") -> MixtureModel:
    """Fit ``k`` components to the vectors in ``features``, starting from k-means clusters.

    Stops after ``rounds`` rounds, or once a round raises the log-likelihood by less than the
    share ``gain`` of it.  With fewer than ``k`` different rows the components left over have
    weight 0.  ``rows`` are read several times, so persist them.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    centres = np.array(KMeans(k=k, seed=seed, featuresCol=features).fit(rows.select(features)).clusterCenters())
    d = centres.shape[1]
    centres = np.vstack([centres, np.repeat(centres[:1], k - len(centres), axis=0)])
    vectors = rows.select(vector_to_array(F.col(features)).alias("x"))
    # The choice of indicators only affects the speed, so a few rows settle it.
    indicators = _indicators(np.array([r.x for r in vectors.head(SEEN_ROWS)]))

    def nearest(rows: Batch) -> tuple[np.ndarray, float]:
        squares = [((rows.others - c[~indicators]) ** 2).sum(axis=1) + ((rows.shared - c[indicators]) ** 2).sum(axis=1)[rows.which] for c in centres]
        return _one_hot(np.stack(squares, axis=1).argmin(axis=1), k), 0.0

    start = MixtureModel(np.full(k, 1 / k), centres, np.tile(np.eye(d), (k, 1, 1)))
    batches = _batches(vectors, indicators).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        moments, _ = _moments(batches, k, indicators, nearest)
        model, last = _fitted(moments, start, least_variance), -np.inf
        for _ in range(rounds):
            densities = model.batch_densities(indicators)

            def shares(rows: Batch) -> tuple[np.ndarray, float]:
                logs = densities(rows)
                top = logs.max(axis=1, keepdims=True)
                share = np.exp(logs - top)
                whole = share.sum(axis=1, keepdims=True)
                share /= whole
                share[share < LEAST_SHARE] = 0  # spares the sums of most rows for most components
                return share, float((top + np.log(whole)).sum())

            moments, likelihood = _moments(batches, k, indicators, shares)
            model = _fitted(moments, model, least_variance)
            if likelihood - last < gain * abs(likelihood):
                break
            last = likelihood
    finally:
        batches.unpersist()
    return model
