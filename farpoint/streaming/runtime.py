"""Stream plumbing: read a Parquet table as a stream, write it exactly once.

Progress lives in the query's checkpoint folder.  Append-mode streams use Spark's
file sink, whose commit log makes every micro-batch visible exactly once.
Update-mode aggregations go through ``foreachBatch`` into an append-only table of
updates tagged with the batch id; readers keep the newest update per key, so a batch
replayed after a restart (same input, same updates) changes nothing.  Nothing is
ever deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_glob(path: str) -> str:
    """A glob matching exactly ``path``; lets a single-file table be read as a stream."""
    return re.sub(r"(.)$", r"[\1]", path.rstrip("/"))


def table_stream(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder of files, or one file)."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_glob(path))


def to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Append a stream to files at ``path`` exactly once; stop when the input is drained."""
    query = (
        stream.writeStream.format(fmt).outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
    query.awaitTermination()


def read_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """What a file sink committed at ``path``; empty when the stream delivered nothing."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def updates_writer(root: str):
    """A ``foreachBatch`` function appending each batch's updates, tagged with the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch", F.lit(batch_id).cast("long"))
        tagged.write.mode("errorifexists").parquet(f"{root}/attempt={uuid.uuid4().hex}")

    return write


def run_updates(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Run an update-mode aggregation until the input is drained, recording every update."""
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(updates_writer(root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_latest(spark: SparkSession, root: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """The newest recorded update of each key."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
    w = Window.partitionBy(*key).orderBy(F.col("batch").desc())
    latest = df.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return latest.select(*[f.name for f in schema.fields])
