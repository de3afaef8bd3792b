"""Feature preparation: category vocabularies, one-hot blocks, assembly and scaling.

A ``FeatureSpec`` names the numeric and categorical columns.  The vocabulary of each
category is counted in one distributed aggregation and ordered by row count
descending, ties by value in binary order; it becomes a ``StringIndexerModel`` built
from those labels, so the whole preparation is a chain of standard MLlib stages that
can be saved, reloaded and applied to new rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions.sql import all_not_null, ident
from farpoint.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from farpoint.session import SmallTable, collect_small


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns feed the feature vector, and how.

    Numeric columns come first in the given order, then one one-hot block per
    categorical column.  ``scale`` divides every dimension by its sample standard
    deviation (no centring; a constant dimension becomes 0).
    """

    numeric: tuple[str, ...] = tuple(NUMERIC_COLUMNS)
    categorical: tuple[str, ...] = ()
    scale: bool = False
    unseen: str = "error"  # "error" or "keep": an unseen category goes to an extra slot

    @property
    def input_columns(self) -> list[str]:
        return list(self.numeric) + list(self.categorical)


RAW_NUMERIC = FeatureSpec()
ONEHOT = FeatureSpec(categorical=tuple(CATEGORICAL_COLUMNS))
ONEHOT_SCALED = FeatureSpec(categorical=tuple(CATEGORICAL_COLUMNS), scale=True)


def complete(df: DataFrame, columns) -> DataFrame:
    """Rows where none of ``columns`` is NULL."""
    columns = list(columns)
    return df.where(all_not_null(columns)) if columns else df


def category_counts(df: DataFrame, columns) -> DataFrame:
    """``column_name, value, n, idx`` for every non-NULL value of each column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = (
        df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per distinct value: ranking the aggregate per column is cheap.
    order = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


@dataclass
class Vocabulary:
    """Per categorical column, its values in index order."""

    labels: dict[str, list[str]]
    table: SmallTable | None = field(default=None, repr=False)

    def size(self, column: str) -> int:
        return len(self.labels[column])


def fit_vocabulary(df: DataFrame, columns) -> Vocabulary:
    """Count each category over ``df`` (copies count) and order the values."""
    if not columns:
        return Vocabulary({})
    table = collect_small(category_counts(df, columns))
    labels: dict[str, list[str]] = {c: [] for c in columns}
    for row in sorted(table.rows, key=lambda r: (r.column_name, r.idx)):
        labels[row.column_name].append(row.value)
    return Vocabulary(labels, table)


def dimension_names(spec: FeatureSpec, vocab: Vocabulary, extra_slot: bool = False) -> list[str]:
    """Name of every feature dimension: the column, or ``column=value`` for a one-hot slot."""
    names = list(spec.numeric)
    for c in spec.categorical:
        names += [f"{c}={v}" for v in vocab.labels[c]]
        if extra_slot:
            names.append(f"{c}=<unseen>")
    return names


def feature_stages(spec: FeatureSpec, vocab: Vocabulary, output: str = "features") -> list:
    """MLlib stages turning the spec's columns into one vector column ``output``."""
    stages: list = []
    blocks: list[str] = []
    cats = list(spec.categorical)
    if cats:
        idx_cols = [f"{c}__idx" for c in cats]
        blocks = [f"{c}__vec" for c in cats]
        # One indexer per column: the multi-column constructor pads short label lists.
        for c, out in zip(cats, idx_cols):
            stages.append(
                StringIndexerModel.from_labels(vocab.labels[c], inputCol=c, outputCol=out, handleInvalid=spec.unseen)
            )
        stages.append(OneHotEncoder(inputCols=idx_cols, outputCols=blocks, dropLast=False))
    assembled = f"{output}__raw" if spec.scale else output
    stages.append(VectorAssembler(inputCols=list(spec.numeric) + blocks, outputCol=assembled, handleInvalid="keep"))
    if spec.scale:
        stages.append(StandardScaler(inputCol=assembled, outputCol=output, withStd=True, withMean=False))
    return stages


def fit_features(train: DataFrame, spec: FeatureSpec, vocab: Vocabulary | None = None, output: str = "features") -> PipelineModel:
    """Fit the preparation stages on ``train`` (the rows the model will learn from)."""
    if vocab is None:
        vocab = fit_vocabulary(train, spec.categorical)
    return Pipeline(stages=feature_stages(spec, vocab, output)).fit(train)


def finite(df: DataFrame, columns) -> DataFrame:
    """Rows without NaN in these columns: models can neither learn from others nor place them."""
    floating = [c for c in columns if df.schema[c].dataType.typeName() in ("double", "float")]
    return df.where(" AND ".join(f"NOT isnan({ident(c)})" for c in floating)) if floating else df


def usable(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rows the spec can encode: no NULL numeric value and no NULL category."""
    return complete(df, spec.input_columns)


def as_array(vec: str = "features") -> Column:
    return vector_to_array(F.col(vec), "float64")


def array_columns(df: DataFrame, column: str, dim: int, prefix: str = "x") -> tuple[DataFrame, tuple[str, ...]]:
    """Spread a fixed-length numeric array column into ``dim`` double columns.

    Rows whose array is NULL, has another length or holds a NULL element are left
    out, so the result can feed a numeric ``FeatureSpec`` directly.
    """
    names = tuple(f"{prefix}{i}" for i in range(dim))
    arr = F.col(column)
    sized = df.where(arr.isNotNull() & (F.size(arr) == dim))
    spread_out = sized.select("*", *[F.expr(f"CAST(`{column}`[{i}] AS DOUBLE) AS `{n}`") for i, n in enumerate(names)])
    return complete(spread_out, names), names


def drop_label(df: DataFrame, label: str = "label") -> DataFrame:
    """The rows without their ground truth, as fitted and scored."""
    return df.drop(label)


def select_feature_columns(df: DataFrame, spec: FeatureSpec, keep=()) -> DataFrame:
    """Only the columns the spec encodes (numeric first, then categorical), plus ``keep``."""
    return df.select(*keep, *spec.input_columns)


def numeric_columns_of(df: DataFrame, exclude=("label",)) -> tuple[str, ...]:
    """Every numeric column of ``df`` in schema order, except ``exclude``: a spec for any table."""
    numeric = ("int", "bigint", "smallint", "tinyint", "double", "float")
    return tuple(f.name for f in df.schema.fields if f.dataType.simpleString() in numeric and f.name not in exclude)
