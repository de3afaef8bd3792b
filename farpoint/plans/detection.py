"""Anomaly detection: thresholds learnt on training rows, applied to new rows.

threshold(c) is the largest distance of a training row assigned to cluster c (0 for
an empty cluster).  A new row is anomalous when its distance to its assigned centre
strictly exceeds its cluster's threshold; a NaN distance never flags.  Scoring new
rows is one projection and one broadcast join against the k-row profile, so it is a
single narrow stage over any number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import BisectingKMeansModel, KMeansModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators import features as FX
from farpoint.operators.mixture import MixtureModel
from farpoint.operators.scoring import flag_column
from farpoint.plans.recipes import FittedRecipe, PreparedFeatures, Recipe, fit, known_categories, prepare
from farpoint.functions import sql as S
from farpoint.schema import LABEL_COLUMN
from farpoint.session import SmallTable, collect_small, join_model, model_df
from farpoint.sources.sinks import write_anomalies_json


@dataclass
class Detector:
    """A fitted model and its k-row training profile."""

    fitted: FittedRecipe
    profile: SmallTable | DataFrame

    @property
    def profile_df(self) -> DataFrame:
        return model_df(self.profile)

    def score(self, df: DataFrame) -> DataFrame:
        """Encodable rows of ``df`` with prediction, dist, threshold and anomaly."""
        feats = self.fitted.features
        usable = known_categories(df, feats.spec, feats.vocab)
        assigned = self.fitted.assign(feats.transform(usable))
        joined = join_model(assigned, self.profile, "prediction", columns=["prediction", "threshold"])
        return joined.withColumn("anomaly", flag_column())


def fit_detector(features: PreparedFeatures, rec: Recipe, k: int, seed: int = 1) -> Detector:
    fitted = fit(features, rec, k, seed)
    return Detector(fitted, collect_small(fitted.profile()))


@dataclass
class Detection:
    detector: Detector
    anomalies: DataFrame
    skipped: int


def detect(train: DataFrame, test: DataFrame, rec: Recipe, k: int = 20, seed: int = 1,
           features: PreparedFeatures | None = None) -> Detection:
    """Fit on the usable training rows and return the anomalous test rows.

    Test rows with a NULL feature or a category unseen in training cannot be scored;
    they are left out and counted in ``skipped``.
    """
    own = features is None
    features = features or prepare(train, rec.spec)
    detector = fit_detector(features, rec, k, seed)
    scored = detector.score(test)
    anomalies = scored.where(F.col("anomaly") == 1)
    skipped = unscorable(test, features)
    if own:
        features.release()  # scoring needs only the fitted stages and the k-row profile
    return Detection(detector, anomalies, skipped)


def unscorable(df: DataFrame, features: PreparedFeatures) -> int:
    """Rows of ``df`` that ``Detector.score`` leaves out."""
    return df.count() - known_categories(df, features.spec, features.vocab).count()


def anomaly_output(anomalies: DataFrame, input_columns: list[str]) -> DataFrame:
    """The anomaly output layout: input columns without the label, features, prediction, dist, anomaly."""
    keep = [c for c in input_columns if c != LABEL_COLUMN]
    return anomalies.select(*keep, FX.as_array("features").alias("features"), "prediction", "dist", "anomaly")


def write_anomalies(anomalies: DataFrame, input_columns: list[str], path: str, mode: str = "errorifexists") -> None:
    write_anomalies_json(anomaly_output(anomalies, input_columns), path, mode)


def save_detector(detector: Detector, folder: str) -> None:
    """Write the feature stages with the model, and the profile table, below ``folder``.

    The components of a mixture are a third table.

    Fails when ``folder`` already holds a saved detector; save a new version to a new folder.
    """
    detector.fitted.pipeline().write().save(f"{folder}/model")
    detector.profile_df.write.mode("errorifexists").parquet(f"{folder}/profile")
    if isinstance(detector.fitted.model, MixtureModel):
        detector.fitted.model.table(detector.profile_df.sparkSession).write.mode("errorifexists").parquet(f"{folder}/mixture")


@dataclass
class LoadedDetector:
    """A detector read back from storage: flags new rows without refitting."""

    pipeline: PipelineModel
    profile: SmallTable | DataFrame
    spec_numeric: list[str]
    spec_categorical: list[str]
    vocab: dict[str, list[str]]
    d: int
    keeps_unseen: bool = False
    mixture: MixtureModel | None = None

    def score(self, df: DataFrame) -> DataFrame:
        usable = FX.finite(FX.complete(df, self.spec_numeric + self.spec_categorical), self.spec_numeric)
        if not self.keeps_unseen:
            for c in self.spec_categorical:
                usable = usable.where(F.col(c).isin(self.vocab[c]))
        predicted = self.pipeline.transform(usable)
        if self.mixture is not None:
            placed = join_model(self.mixture.transform(predicted), self.profile, "prediction", columns=["prediction", "centroid", "threshold"])
            return placed.withColumn("anomaly", flag_column())
        arr = predicted.withColumn("_x", FX.as_array("features"))
        joined = join_model(arr, self.profile, "prediction", columns=["prediction", "centroid", "threshold"])
        dist = S.euclidean(S.items("_x", self.d), S.items("centroid", self.d))
        return joined.withColumn("dist", dist).drop("_x").withColumn("anomaly", flag_column())


def load_detector(spark: SparkSession, folder: str) -> LoadedDetector:
    pipeline = PipelineModel.load(f"{folder}/model")
    profile = collect_small(spark.read.parquet(f"{folder}/profile"))
    vocab, cats, numeric = {}, [], []
    for stage in pipeline.stages:
        if isinstance(stage, StringIndexerModel):
            cats.append(stage.getInputCol())
            vocab[stage.getInputCol()] = list(stage.labels)
        if isinstance(stage, VectorAssembler):
            numeric = [c for c in stage.getInputCols() if not c.endswith("__vec")]
    kept = sum(isinstance(s, StringIndexerModel) and s.getHandleInvalid() == "keep" for s in pipeline.stages)
    d = len(numeric) + sum(len(v) for v in vocab.values()) + kept
    clusterer = isinstance(pipeline.stages[-1], (KMeansModel, BisectingKMeansModel))
    mixture = None if clusterer else MixtureModel.from_table(spark.read.parquet(f"{folder}/mixture"))
    return LoadedDetector(pipeline, profile, numeric, cats, vocab, d, kept > 0, mixture)


def detect_outliers(train: DataFrame, test: DataFrame, spec: FX.FeatureSpec, k: int, seed: int = 1,
                    algorithm: str = "kmeans", keep: list[str] | None = None) -> Detection:
    """Detection on any table: ``spec`` names its feature columns, ``keep`` the id columns."""
    rec = Recipe(f"{algorithm}_custom", spec, algorithm)
    features = prepare(train, spec, keep=keep)
    result = detect(train, test, rec, k, seed, features)
    features.release()
    return result
