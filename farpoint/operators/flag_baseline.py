"""A fitting-free baseline clustering: one cluster per connection flag.

Each connection flag (``SF``, ``S0``, ``REJ``, ...) is a cluster, numbered by row count
descending with ties by flag, centred at the mean numeric vector of its complete
training rows.  It needs two scans of the training table and no iterative fit, which
makes it a cheap, deterministic yardstick for the learned models and a model whose
profile and flags can be checked exactly.

Rows are *complete* when their 38 numeric columns and flag are non-NULL; other rows
are left out of the model and of scoring.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions import sql as S
from farpoint.operators.scoring import flag_column, profile_from_distances, score_from_profile
from farpoint.schema import NUMERIC_COLUMNS
from farpoint.session import SmallTable, collect_small, join_model, model_df

KEY = "flag"


def complete_rows(df: DataFrame) -> DataFrame:
    return df.where(S.all_not_null(NUMERIC_COLUMNS + [KEY]))


def numeric_sql() -> list[str]:
    """The 38 numeric record columns as doubles, as SQL expressions."""
    return [S.as_double(c) for c in NUMERIC_COLUMNS]


def numeric_vector() -> list[Column]:
    return S.exprs(numeric_sql())


def numeric_array() -> Column:
    return F.expr("array(" + ", ".join(numeric_sql()) + ")")


def distance_to_centroid() -> Column:
    return S.euclidean(numeric_sql(), S.items("centroid", len(NUMERIC_COLUMNS)))


@dataclass
class FlagBaseline:
    """Centroids of the per-flag clusters: ``prediction, flag, n, centroid``."""

    centroids: SmallTable | DataFrame
    k: int

    def assign(self, df: DataFrame) -> DataFrame:
        """Complete rows whose flag has a cluster, with ``prediction`` and ``dist``.

        The centroid table is joined on the flag (broadcast when size-checked) and the
        distance is an unrolled column expression, so the scan, join and distance run
        in one code-generated stage.
        """
        joined = join_model(complete_rows(df), self.centroids, KEY, columns=[KEY, "prediction", "centroid"])
        return joined.withColumn("dist", distance_to_centroid())

    def profile(self, train: DataFrame) -> DataFrame:
        """One row per cluster: prediction, flag, n, mean_dist, threshold, centroid."""
        scored = self.assign(train).select("prediction", "dist")
        extra = model_df(self.centroids).select("prediction", KEY, "centroid")
        prof = profile_from_distances(scored, self.k, extra)
        return prof.select("prediction", KEY, "n", "mean_dist", "threshold", "centroid")


def fit_flag_baseline(train: DataFrame) -> FlagBaseline:
    """Centre each flag's cluster at the mean of its complete training rows (copies count)."""
    means = S.exprs([f"avg({x}) AS {S.ident(c)}" for x, c in zip(numeric_sql(), NUMERIC_COLUMNS)])
    agg = complete_rows(train).groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), *means)
    # The aggregate has one row per distinct flag, so ranking it in one window is cheap.
    order = Window.orderBy(F.desc("n"), F.asc(KEY))
    ranked = agg.select(
        (F.row_number().over(order) - 1).cast("int").alias("prediction"),
        KEY,
        "n",
        F.expr("array(" + ", ".join(S.ident(c) for c in NUMERIC_COLUMNS) + ")").alias("centroid"),
    )
    centroids = collect_small(ranked)
    k = len(centroids) if isinstance(centroids, SmallTable) else centroids.count()
    return FlagBaseline(centroids, k)


@dataclass
class ThresholdModel:
    """A baseline plus its k-row training profile: everything needed to flag new rows."""

    baseline: FlagBaseline
    profile: SmallTable | DataFrame

    @property
    def k(self) -> int:
        return self.baseline.k

    @property
    def profile_df(self) -> DataFrame:
        return model_df(self.profile)

    def score(self, df: DataFrame) -> DataFrame:
        """Assigned rows with ``threshold`` and ``anomaly`` (1 when dist > threshold)."""
        scored = join_model(self.baseline.assign(df), self.profile, "prediction", columns=["prediction", "threshold"])
        return scored.withColumn("anomaly", flag_column())


def fit_threshold_model(train: DataFrame) -> ThresholdModel:
    """Fit the flag baseline and materialise its k-row training profile."""
    baseline = fit_flag_baseline(train)
    return ThresholdModel(baseline, collect_small(baseline.profile(train)))


def clustering_score(model: ThresholdModel) -> DataFrame:
    return score_from_profile(model.profile_df, model.k)
