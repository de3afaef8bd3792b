"""Helpers shared by the text operators: stored intermediate tables and bounded Arrow slices."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.session import run_folder

SLICE_BYTES = 8 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps restart from these files when an executor is lost, not from the texts.
    """
    path = f"{run_folder(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``limit`` bytes a slice, or a single row."""
    for batch in batches:
        sizes = batch.column(column).cast(pa.large_string())
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(batch) + 1]
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_columns(docs: DataFrame, added: str, describe: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``docs`` with the columns ``added`` ("name type, ..."), which ``describe`` makes from slices of ``text``.

    The rows pass through the tasks whole, so no join has to bring text and result together.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*batch.columns, *describe(batch.column("text"))], names=names)

    schema = T.StructType([*docs.schema.fields, *T.StructType.fromDDL(added).fields])
    names = schema.names
    return docs.mapInArrow(rows, schema)


def labelled_sample(rows: DataFrame, labels: DataFrame, label: str, most: int, then=lambda rows: rows, each: bool = False) -> pa.Table:
    """At most ``most`` of the ``rows`` that have a non-NULL ``label``, by ``doc_id``, on the driver.

    With ``each``, at most ``most`` for every value of the label, so that rare ones are not missed.

    Which rows are taken depends on a hash of the id alone, so the sample is the same for
    any layout of the table.  Tasks apply ``then`` to the chosen rows before they are sent.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    if each:
        # Only rows whose hash is low enough for their label's number are put in order.
        counts = known.groupBy("label").agg(F.count("*").alias("n"))
        low = F.xxhash64("doc_id") / 2.0**64 + 0.5 <= 3.0 * most / F.col("n")
        place = F.row_number().over(Window.partitionBy("label").orderBy(*order))
        chosen = known.join(counts, "label").where(low).select("doc_id", "label", place.alias("place")).where(F.col("place") <= most).drop("place")
    else:
        chosen = known.orderBy(*order).limit(most)
    return then(rows.join(stored(chosen, "sample"), "doc_id")).toArrow()
