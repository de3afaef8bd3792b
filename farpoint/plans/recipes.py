"""The five clustering recipes: prepare features, fit, assign, profile and score.

A recipe is a feature spec plus an algorithm.  Features are prepared once per spec
and persisted, so a sweep over many k (or many algorithms on the same features) reads
the input once.  The k-row profile (size, mean and maximum distance per cluster) is
one partial-then-final aggregation over the assigned rows whatever k is, and only
model-sized tables (centres, profile) reach the driver.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions import sql as S
from farpoint.operators import features as FX
from farpoint.operators.clustering import centroid_table, fit_clusters
from farpoint.operators.mixture import MixtureModel
from farpoint.operators.quality import sample_rows
from farpoint.operators.scoring import profile_from_distances, score_from_profile
from farpoint.session import SmallTable, collect_small, join_model, spread


@dataclass(frozen=True)
class Recipe:
    """Features of one kind clustered by one algorithm.

    ``fraction`` is the share of training rows the fit sees (seed 42); profiles and
    thresholds always use every usable training row.
    """

    name: str
    spec: FX.FeatureSpec
    algorithm: str
    fraction: float = 1.0


RECIPES: dict[str, Recipe] = {
    "kmeans_simple": Recipe("kmeans_simple", FX.RAW_NUMERIC, "kmeans"),
    "kmeans_onehot": Recipe("kmeans_onehot", FX.ONEHOT, "kmeans"),
    "kmeans_onehot_scaled": Recipe("kmeans_onehot_scaled", FX.ONEHOT_SCALED, "kmeans"),
    "bisecting_onehot_scaled": Recipe("bisecting_onehot_scaled", FX.ONEHOT_SCALED, "bisecting_kmeans"),
    "gmm_onehot_scaled": Recipe("gmm_onehot_scaled", FX.ONEHOT_SCALED, "gaussian_mixture"),
}


def recipe(name: str, fraction: float | None = None) -> Recipe:
    base = RECIPES[name]
    if fraction is None or fraction == base.fraction:
        return base
    return Recipe(base.name, base.spec, base.algorithm, fraction)


@dataclass
class PreparedFeatures:
    """Usable training rows with a ``features`` vector, persisted for repeated fits."""

    spec: FX.FeatureSpec
    vocab: FX.Vocabulary
    stages: PipelineModel
    rows: DataFrame
    d: int
    skipped: int = 0

    def transform(self, df: DataFrame) -> DataFrame:
        return self.stages.transform(df)

    def release(self) -> None:
        self.rows.unpersist()


def known_categories(df: DataFrame, spec: FX.FeatureSpec, vocab: FX.Vocabulary) -> DataFrame:
    """Usable rows without NaN whose categories occur in the training vocabulary, or have the slot for unseen ones."""
    out = FX.finite(FX.usable(df, spec), spec.numeric)
    for c in spec.categorical:
        if spec.unseen != "keep":
            out = out.where(F.col(c).isin(vocab.labels[c]))
    return out


def prepare(train: DataFrame, spec: FX.FeatureSpec, keep: list[str] | None = None,
            vocab: FX.Vocabulary | None = None) -> PreparedFeatures:
    """Fit the feature stages on the usable training rows and persist their vectors.

    The vocabulary is counted over every training row (copies count); rows with a
    NULL or NaN feature or a NULL category are left out and counted in ``skipped``.
    """
    if vocab is None:
        vocab = FX.fit_vocabulary(train, spec.categorical)
    keep = keep if keep is not None else [c for c in train.columns if c not in spec.input_columns]
    total = train.count()
    # Dealt out before vectors are made: a file may have fewer splits than there are cores.
    rows = spread(FX.finite(FX.usable(train, spec), spec.numeric).select(*keep, *spec.input_columns), total)
    if spec.scale:  # the scaler reads the rows once more
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    stages = FX.fit_features(rows, spec, vocab)
    vectors = stages.transform(rows).select(*keep, "features").persist(StorageLevel.MEMORY_AND_DISK)
    n_rows = vectors.count()
    rows.unpersist()
    d = len(FX.dimension_names(spec, vocab, extra_slot=spec.unseen == "keep"))
    skipped = total - n_rows
    return PreparedFeatures(spec, vocab, stages, vectors, d, skipped)


@dataclass
class FittedRecipe:
    """A fitted clusterer with its k-row centroid table."""

    recipe: Recipe
    k: int
    seed: int
    features: PreparedFeatures
    model: object
    centroids: SmallTable
    fit_seconds: float
    extra: dict = field(default_factory=dict)

    def pipeline(self) -> PipelineModel:
        """Feature stages and k-means model as one saveable pipeline model; a mixture is saved as a table of its own."""
        clusterer = [] if isinstance(self.model, MixtureModel) else [self.model]
        return PipelineModel(stages=list(self.features.stages.stages) + clusterer)

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Rows with ``features`` get the model's ``prediction`` and the distance to that centre.

        The prediction is the model's own rule: nearest centre for k-means, the
        descent of the tree for bisecting k-means, highest posterior for a mixture.
        """
        if isinstance(self.model, MixtureModel):
            return join_model(self.model.transform(vectors), self.centroids, "prediction")
        arr = self.model.transform(vectors).withColumn("_x", FX.as_array("features"))
        joined = join_model(arr, self.centroids, "prediction")
        d = self.features.d
        return joined.withColumn("dist", S.euclidean(S.items("_x", d), S.items("centroid", d))).drop("_x")

    def profile(self, vectors: DataFrame | None = None) -> DataFrame:
        """One row per cluster id: prediction, centroid, n, mean_dist, threshold (+ weight)."""
        vectors = self.features.rows if vectors is None else vectors
        scored = self.assign(vectors).select("prediction", "dist")
        prof = profile_from_distances(scored, self.k, self.centroids.df)
        cols = ["prediction", "centroid", "n", "mean_dist", "threshold"]
        if "weights" in self.extra:
            w = self.features.rows.sparkSession.createDataFrame(
                [(i, float(x)) for i, x in enumerate(self.extra["weights"])], "prediction int, weight double"
            )
            prof = prof.join(F.broadcast(w), "prediction", "left")
            cols.append("weight")
        return prof.select(*cols)


def fit(features: PreparedFeatures, rec: Recipe, k: int, seed: int = 1, **params) -> FittedRecipe:
    """Fit the recipe's clusterer on (a ``fraction`` sample of) the prepared rows."""
    spark = features.rows.sparkSession
    fit_rows = sample_rows(features.rows.select("features"), rec.fraction, 42)
    started = time.perf_counter()
    model = fit_clusters(fit_rows, rec.algorithm, k, seed, **params)
    seconds = time.perf_counter() - started
    table = collect_small(centroid_table(spark, model, k))
    extra = {}
    if rec.algorithm == "gaussian_mixture":
        extra["weights"] = list(model.weights)
    return FittedRecipe(rec, k, seed, features, model, table, seconds, extra)


@dataclass
class RunResult:
    """Outcome of one recipe run: the k-row profile and its one-row score."""

    recipe: str
    k: int
    profile: DataFrame
    score: float
    n_nonempty: int
    duration_s: float
    finished_at: datetime
    fitted: FittedRecipe


def run(features: PreparedFeatures, rec: Recipe, k: int, seed: int = 1) -> RunResult:
    """Fit, profile every usable training row and score: one timed run."""
    started = time.perf_counter()
    fitted = fit(features, rec, k, seed)
    profile = collect_small(fitted.profile())
    prof_df = profile.df if isinstance(profile, SmallTable) else profile
    row = score_from_profile(prof_df, k).collect()[0]
    duration = time.perf_counter() - started
    return RunResult(rec.name, k, prof_df, float(row.score), int(row.n_nonempty), duration,
                     datetime.now(timezone.utc), fitted)
