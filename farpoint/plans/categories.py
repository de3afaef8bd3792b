"""A classifier that names the traffic category of a connection record.

Numbers go in as they are, missing ones as -1, and the text columns as hashed indicators, so no
vocabulary has to be held anywhere.  Floods repeat one record many times: equal records are
counted first, and the trees see each of them once with its weight.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions import sql as S
from farpoint.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

INPUTS = [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]


def fit_categories(records: DataFrame, trees: int = 20, depth: int = 12, text_slots: int = 256, seed: int = 1) -> PipelineModel:
    """Learn ``category`` from the record columns; every category weighs the square root of its number of records."""
    counted = records.groupBy(*INPUTS, "category").agg(F.count("*").alias("n")).persist()
    sizes = counted.groupBy("category").agg(F.sum("n").alias("size"))
    weighted = counted.join(F.broadcast(sizes), "category").withColumn("weight", F.col("n") / F.sqrt("size"))

    filled = ", ".join(f"coalesce(nanvl({S.as_double(c)}, NULL), -1D) AS {S.ident('_' + c)}" for c in NUMERIC_COLUMNS)
    stages = [
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        FeatureHasher(inputCols=CATEGORICAL_COLUMNS, outputCol="_text", numFeatures=text_slots),
        VectorAssembler(inputCols=[*(f"_{c}" for c in NUMERIC_COLUMNS), "_text"], outputCol="_inputs"),
    ]
    indexer = StringIndexer(inputCol="category", outputCol="_category", stringOrderType="alphabetAsc").fit(counted)
    forest = RandomForestClassifier(featuresCol="_inputs", labelCol="_category", weightCol="weight", numTrees=trees, maxDepth=depth, seed=seed,
                                    predictionCol="_prediction", probabilityCol="_probability", rawPredictionCol="_raw")
    names = IndexToString(inputCol="_prediction", outputCol="predicted_category", labels=indexer.labels)
    try:
        return Pipeline(stages=[*stages, forest, names]).fit(indexer.transform(weighted))
    finally:
        counted.unpersist()


def predict_categories(model: PipelineModel, records: DataFrame) -> DataFrame:
    """``records`` with the likeliest ``category`` and its ``probability``; a ``category`` that they have is not read."""
    placed = model.transform(records.drop("category"))
    likeliest = F.get(vector_to_array("_probability"), F.col("_prediction").cast("int"))
    kept = [c for c in records.columns if c != "category"]
    return placed.select(*kept, F.col("predicted_category").alias("category"), likeliest.alias("probability"))
