"""Jobs that show each feature-preparation step on the training records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators import features as FX
from farpoint.schema import CATEGORICAL_COLUMNS
from farpoint.session import read_table

BLOCKS_ONLY = FX.FeatureSpec(numeric=(), categorical=tuple(CATEGORICAL_COLUMNS))


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "conn_train")


def string_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index of every category value, most frequent first."""
    return FX.category_counts(_train(spark, folder), CATEGORICAL_COLUMNS)


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """The three one-hot blocks of every training row with known categories."""
    train = _train(spark, folder)
    vocab = FX.fit_vocabulary(train, CATEGORICAL_COLUMNS)
    rows = FX.usable(train, BLOCKS_ONLY)
    model = FX.fit_features(rows, BLOCKS_ONLY, vocab)
    return model.transform(rows).select("conn_id", FX.as_array().alias("onehot"))


def _assembled(spark: SparkSession, folder: str, spec: FX.FeatureSpec):
    train = _train(spark, folder)
    vocab = FX.fit_vocabulary(train, spec.categorical)
    rows = FX.usable(train, spec)
    return FX.fit_features(rows, spec, vocab), rows, vocab


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """38 numeric values then the one-hot blocks, for every complete training row."""
    model, rows, _ = _assembled(spark, folder, FX.ONEHOT)
    return model.transform(rows).select("conn_id", FX.as_array().alias("features"))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """The assembled vectors divided per dimension by the sample standard deviation."""
    model, rows, _ = _assembled(spark, folder, FX.ONEHOT_SCALED)
    return model.transform(rows).select("conn_id", FX.as_array().alias("scaled"))


def scaler_stddevs(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension: name, mean and sample standard deviation learnt by the scaler."""
    model, _, vocab = _assembled(spark, folder, FX.ONEHOT_SCALED)
    scaler = model.stages[-1]
    names = FX.dimension_names(FX.ONEHOT_SCALED, vocab)
    rows = [(i, n, float(m), float(s)) for i, (n, m, s) in enumerate(zip(names, scaler.mean, scaler.std))]
    return spark.createDataFrame(rows, "dim int, name string, mean double, stddev double")


def encode_with_unseen(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows one-hot encoded with the training vocabulary plus one slot for new values."""
    vocab = FX.fit_vocabulary(_train(spark, folder), CATEGORICAL_COLUMNS)
    test = FX.usable(read_table(spark, folder, "conn_test"), BLOCKS_ONLY)
    spec = FX.FeatureSpec(numeric=(), categorical=tuple(CATEGORICAL_COLUMNS), unseen="keep")
    model = FX.fit_features(test.limit(0), spec, vocab)
    out = model.transform(test)
    n_unseen = sum(
        (F.col(f"{c}__idx") == F.lit(float(vocab.size(c)))).cast("int") for c in CATEGORICAL_COLUMNS
    )
    return out.select("conn_id", FX.as_array().alias("onehot"), n_unseen.cast("int").alias("n_unseen"))
