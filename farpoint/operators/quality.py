"""Checks and summaries of connection tables before anything is fitted.

Each report is one or two grouped aggregations with map-side combining.  Reports
that need one row per record id first collapse copies with a group-by on
``conn_id``; copies are identical, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions import sql as S
from farpoint.functions.text import is_attack
from farpoint.functions.time import seconds_between, utc_day
from farpoint.schema import DOUBLE_COLUMNS, INT_COLUMNS, NUMERIC_COLUMNS, RECORD_COLUMNS, RECORD_FIELDS, check_record_columns

# Any leading or trailing white-space character.
EDGE_SPACE = r"^[ \t\n\r\f\x0B]|[ \t\n\r\f\x0B]$"
MAX_LABEL_LENGTH = 64


def one_per_id(df: DataFrame) -> DataFrame:
    """One row per ``conn_id``; re-delivered copies are identical and collapse."""
    return df.dropDuplicates(["conn_id"])


def _stacked(one: DataFrame, keys: Sequence[str], measures: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Turn a one-row aggregate with ``<key>__<measure>`` columns into one row per key."""
    args = ", ".join(
        ", ".join([S.literal(k)] + [S.ident(f"{k}__{m}") for m in measures]) for k in keys
    )
    names = ", ".join(["column_name", *measures])
    return one.select(*extra, F.expr(f"stack({len(keys)}, {args}) AS ({names})"))


def repeated_records(df: DataFrame, source: str) -> DataFrame:
    """rows, distinct_ids, repeated_ids and extra_rows of one table."""
    per_id = df.groupBy("conn_id").agg(F.count(F.lit(1)).alias("c"))
    return per_id.agg(
        F.lit(source).alias("source"),
        F.sum("c").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_ids"),
        F.sum(F.when(F.col("c") > 1, 1).otherwise(0)).cast("long").alias("repeated_ids"),
    ).withColumn("extra_rows", F.col("rows") - F.col("distinct_ids"))


def duplicate_content(df: DataFrame) -> DataFrame:
    """Per label: ids, ids in groups of identical records, number and size of those groups."""
    ids = df.select(*RECORD_COLUMNS, "conn_id").distinct()  # collapses copies of an id
    groups = ids.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("size"))
    return groups.groupBy("label").agg(
        F.sum("size").cast("long").alias("n_ids"),
        F.sum(F.when(F.col("size") >= 2, F.col("size")).otherwise(0)).cast("long").alias("n_in_groups"),
        F.sum(F.when(F.col("size") >= 2, 1).otherwise(0)).cast("long").alias("n_groups"),
        F.max(F.when(F.col("size") >= 2, F.col("size")).otherwise(0)).cast("long").alias("max_group"),
    )


def category_counts(train: DataFrame, test: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, value) in each table; values missing from one table count 0 there."""

    def stacked(df: DataFrame, is_train: bool) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        return df.select(F.explode(pairs).alias("p"), F.lit(1 if is_train else 0).alias("t")).select("p.*", "t")

    both = stacked(train, True).unionByName(stacked(test, False)).where(F.col("value").isNotNull())
    return both.groupBy("column_name", "value").agg(
        F.sum("t").cast("long").alias("n_train"), F.sum(1 - F.col("t")).cast("long").alias("n_test")
    )


def service_traffic(df: DataFrame) -> DataFrame:
    """Per service: records, byte means, labelled records and their attack share."""
    return one_per_id(df).groupBy("service").agg(
        F.count(F.lit(1)).alias("n_conn"),
        F.avg(F.col("src_bytes").cast("double")).alias("mean_src_bytes"),
        F.avg(F.col("dst_bytes").cast("double")).alias("mean_dst_bytes"),
        F.count("label").alias("n_labelled"),
        F.when(F.count("label") > 0, F.sum(F.when(is_attack("label"), 1).otherwise(0)) / F.count("label"))
        .alias("attack_share"),
    )


def feature_quantiles(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """n, p50, p90 and p99 of every numeric column from one pass of mergeable sketches."""
    aggs = []
    for c in columns:
        x = S.as_double(c)
        aggs.append(f"count({x}) AS {S.ident(c + '__n')}")
        aggs.append(f"percentile_approx({x}, array(0.5D, 0.9D, 0.99D), {accuracy}) AS {S.ident(c + '__q')}")
    out = _stacked(df.agg(*S.exprs(aggs)), columns, ["n", "q"])
    return out.select(
        "column_name", F.col("n").cast("long").alias("n"),
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def distinct_counts(df: DataFrame, columns: Sequence[str] = RECORD_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """Exact non-NULL count and HyperLogLog++ distinct estimate of every column, in one pass.

    Each row is stacked into ``(column_name, value)`` pairs and one sketch is kept per
    column name.  Partial aggregation right after the stack means no raw pairs are
    shuffled, and the aggregation buffer holds one sketch per group rather than one
    per column.  Values are compared by their text form.
    """
    pairs = ", ".join(
        f"named_struct('column_name', {S.literal(c)}, 'value', CAST({S.ident(c)} AS STRING))" for c in columns
    )
    stacked = df.select(F.expr(f"inline(array({pairs}))"))
    return stacked.groupBy("column_name").agg(
        F.count("value").cast("long").alias("n_nonnull"),
        F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"),
    )


def out_of_domain_sql(name: str) -> str:
    """SQL that is true for a non-NULL value outside the column's domain."""
    c = S.ident(name)
    if name in INT_COLUMNS:
        return f"{c} < 0"
    if name in DOUBLE_COLUMNS:
        return f"({c} < 0 OR {c} > 1 OR isnan({c}))"
    spaced = f"{c} RLIKE {S.literal(EDGE_SPACE)}"
    if name == "flag":
        return f"({spaced} OR {c} <> upper({c}))"
    extra = f" OR length({c}) > {MAX_LABEL_LENGTH}" if name == "label" else ""
    return f"({spaced} OR {c} <> lower({c}){extra})"


def record_quality(df: DataFrame, source: str) -> DataFrame:
    """rows, nulls and out-of-domain values per record column, after a schema check."""
    check_record_columns(df, RECORD_FIELDS)
    aggs = ["count(1) AS rows"]
    for c in RECORD_COLUMNS:
        aggs.append(f"sum(CASE WHEN {S.ident(c)} IS NULL THEN 1 ELSE 0 END) AS {S.ident(c + '__nulls')}")
        aggs.append(f"sum(CASE WHEN {out_of_domain_sql(c)} THEN 1 ELSE 0 END) AS {S.ident(c + '__bad')}")
    out = _stacked(df.agg(*S.exprs(aggs)), RECORD_COLUMNS, ["nulls", "bad"], extra=["rows"])
    return out.select(
        F.lit(source).alias("source"), "column_name", F.col("rows").cast("long"),
        F.col("nulls").cast("long").alias("nulls"), F.col("bad").cast("long").alias("bad"),
    )


def late_arrivals(df: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per UTC day of connection start: rows, rows that arrived late and the longest delay."""
    delay = seconds_between("recv_ts", "start_ts")
    return df.groupBy(utc_day("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(delay > late_after_s, 1).otherwise(0)).cast("long").alias("n_late"),
        F.max(delay).alias("max_delay_s"),
    )


def sample_rows(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement; the same input, layout and seed give the same rows."""
    if fraction >= 1.0:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def dataset_size(df: DataFrame, fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """One row: ``sampled`` (rows the sample keeps) and ``total``, counted in one job."""
    tagged = sample_rows(df, fraction, seed).select(F.lit(1).alias("s")).unionByName(df.select(F.lit(0).alias("s")))
    return tagged.agg(
        F.sum("s").cast("long").alias("sampled"), F.sum(1 - F.col("s")).cast("long").alias("total")
    )
