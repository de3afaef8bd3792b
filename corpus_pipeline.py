"""Turn raw documents into packed training sequences: the stages of the text pipeline in order.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  Its result is written as
Parquet and read again as the next stage's ``docs``, so a lost executor costs one stage's
work at most.  All but the last stage return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.common import stored, tokenizer_file
from farpoint.llm.decontamination import benchmark_hits
from farpoint.llm.jaccard_join import near_duplicates
from farpoint.llm.language_crf import UNKNOWN, with_languages
from farpoint.llm.packing import pack_sequences
from farpoint.llm.quality_model import GOOD, with_quality
from farpoint.session import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model doesn't call good."""
    scored = with_quality(docs, read_table(spark, folder, "labels"))
    return scored.where(F.col("_quality") >= GOOD).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str, wanted: list[str] | None = None) -> DataFrame:
    """Drop documents without a language that most of their words have, or whose language isn't ``wanted``.

    All languages of the labelled documents are kept if ``wanted`` is not given.
    """
    found = with_languages(docs, docs.select("doc_id", "lang"))
    known = F.col("_lang").isin(wanted) if wanted else F.col("_lang") != UNKNOWN
    return found.where(known & (F.col("_sure") >= 0.5)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates, and all that have none."""
    groups = near_duplicates(docs)
    return _kept(docs.dropDuplicates(["doc_id"]), groups.where("component_id = doc_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return _kept(docs, benchmark_hits(docs, read_table(spark, folder, "benchmark")).where("not contaminated"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_sequences(docs, tokenizer_file(), end_id=0)


def _kept(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among the ``chosen``."""
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
