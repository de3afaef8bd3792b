"""Run reports: three short lines written after each clustering run.

::

    K-means (20) simple
    Score=1.5E7
    Duration=2.25

The file is named ``results<yyyyMMddHHmm>_<line 1 with spaces as underscores>.txt``.
Reports are parsed with column expressions, so a folder of any size becomes a typed
results table in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Title of each clustering technique (with <k> for the cluster count) and its recipe name.
TECHNIQUES: list[tuple[str, str]] = [
    ("K-means (<k>) simple", "kmeans_simple"),
    ("K-means (<k>) with one-hot encoder", "kmeans_onehot"),
    ("K-means (<k>) with one-hot encoder with normalization", "kmeans_onehot_scaled"),
    ("Bisecting K-means (<k>) with one-hot encoder with normalization", "bisecting_onehot_scaled"),
    ("GaussianMixture (<k>) with one-hot encoder with normalization", "gmm_onehot_scaled"),
]
RECIPES: list[str] = [recipe for _, recipe in TECHNIQUES]
TITLE_OF: dict[str, str] = {recipe: title for title, recipe in TECHNIQUES}

# A decimal number with optional exponent, or NaN.
NUMBER = r"^[+-]?(NaN|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"


def title(recipe: str, k: int) -> str:
    return TITLE_OF[recipe].replace("<k>", str(k))


def report_text(recipe: str, k: int, score: float, duration_s: float) -> str:
    return f"{title(recipe, k)}\nScore={score!r}\nDuration={duration_s!r}\n"


def report_file_name(recipe: str, k: int, stamp: str) -> str:
    return f"results{stamp}_{title(recipe, k).replace(' ', '_')}.txt"


def _title_regex(template: str) -> str:
    escaped = "".join("\\" + ch if ch in "().+*?[]{}|^$\\" else ch for ch in template)
    return "^" + escaped.replace("<k>", "([0-9]+)") + "$"


def _value_after(line: Column, key: str) -> Column:
    text = F.when(line.startswith(key), F.trim(F.substring(line, len(key) + 1, 1 << 30)))
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def parse_reports(df: DataFrame, id_col: str = "report_id", path_col: str = "path", content_col: str = "content") -> DataFrame:
    """``report_id, folder, recipe, k, score, duration_s, finished_at`` from report texts.

    Line 1, trimmed, must be one of the five titles with a positive k, else recipe and k
    are NULL.  Score and duration are the numbers after ``Score=`` on line 2 and
    ``Duration=`` on line 3 (exponent form and NaN allowed), NULL otherwise.  The finish
    time is the UTC stamp after ``results`` in the file name.
    """
    lines = F.transform(F.split(F.col(content_col), "\n", -1), lambda s: F.regexp_replace(s, r"\r\z", ""))
    l1 = F.trim(F.get(lines, 0))
    l2 = F.get(lines, 1)
    l3 = F.get(lines, 2)
    recipe = F.lit(None).cast("string")
    k_text = F.lit(None).cast("string")
    for template, name in reversed(TECHNIQUES):
        rx = _title_regex(template)
        hit = l1.rlike(rx)
        recipe = F.when(hit, F.lit(name)).otherwise(recipe)
        k_text = F.when(hit, F.regexp_extract(l1, rx, 1)).otherwise(k_text)
    k = k_text.try_cast("int")
    ok = recipe.isNotNull() & k.isNotNull() & (k > 0)
    path = F.col(path_col)
    file_name = F.regexp_extract(path, r"([^/]*)$", 1)
    stamp = F.regexp_extract(file_name, r"results([0-9]{12})", 1)
    finished = F.when(stamp != "", F.try_to_timestamp(F.concat(stamp, F.lit("+0000")), F.lit("yyyyMMddHHmmZ")))
    return df.select(
        F.col(id_col).alias("report_id"),
        F.when(path.contains("/"), F.regexp_extract(path, r"^(.*)/", 1)).alias("folder"),
        F.when(ok, recipe).alias("recipe"),
        F.when(ok, k).alias("k"),
        _value_after(l2, "Score=").alias("score"),
        _value_after(l3, "Duration=").alias("duration_s"),
        finished.alias("finished_at"),
    )


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Reports from a folder tree of text files, one row per file, parsed.

    ``report_id`` is a stable hash of the file path, so the same file read twice
    gives the same id.
    """
    raw = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )
    keyed = raw.withColumn("report_id", F.xxhash64("path"))
    return parse_reports(keyed)


def finite(c: str) -> Column:
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
