"""Reports over scored rows: which rows are flagged, where and why.

Every function takes rows that already carry ``prediction``, ``dist``, ``threshold``
and ``anomaly`` (see ``ThresholdModel.score`` and ``plans.detection``) and is a plain
grouped aggregation or a bounded top-k, so it runs map-side-combined at any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions.text import label_key
from farpoint.functions.time import utc_hour
from farpoint.functions import sql as S
from farpoint.operators.ordered import with_running_totals
from farpoint.session import collect_small, join_model


def flagged(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("anomaly") == 1)


def by_service_hour(scored: DataFrame) -> DataFrame:
    """Flagged rows per (service, UTC hour of connection start)."""
    return (
        flagged(scored)
        .groupBy(F.col("service"), utc_hour("start_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_anomalies"), F.countDistinct("conn_id").alias("n_ids"))
    )


def by_label(scored: DataFrame) -> DataFrame:
    """Scored and flagged rows per raw label value, with the flag rate."""
    return scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum("anomaly").cast("long").alias("n_anomalies"),
    ).withColumn("rate", F.col("n_anomalies") / F.col("n_test"))


def attack_lookup(attack_types: DataFrame) -> DataFrame:
    """Attack name (lower case) to category; names whose entries disagree map to 'unknown'."""
    return attack_types.groupBy(F.lower("attack").alias("attack_key")).agg(
        F.when(F.countDistinct("category") == 1, F.min("category")).otherwise(F.lit("unknown")).alias("category")
    )


def attack_category(scored: DataFrame, attack_types: DataFrame) -> DataFrame:
    """Adds ``category``: normal, the attack type's category, or unknown."""
    lookup = attack_lookup(attack_types)
    keyed = scored.withColumn("attack_key", label_key("label"))
    joined = keyed.join(lookup, "attack_key", "left")
    return joined.withColumn(
        "category",
        F.when(F.col("attack_key") == "normal", F.lit("normal"))
        .when(F.col("category").isNotNull(), F.col("category"))
        .otherwise(F.lit("unknown")),
    ).drop("attack_key")


def by_attack_category(scored: DataFrame, attack_types: DataFrame) -> DataFrame:
    return attack_category(scored, attack_types).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_test"), F.sum("anomaly").cast("long").alias("n_anomalies")
    )


def top_anomalies(scored: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` flagged records (one per conn_id) exceeding their threshold the most.

    Copies of a record are identical, so one is kept per id before ranking.  The
    ordered limit runs as a per-task top-n merged once, never a full sort.
    """
    one_each = flagged(scored).dropDuplicates(["conn_id"])
    ranked = (
        one_each.select("conn_id", "prediction", "dist", "threshold", (F.col("dist") - F.col("threshold")).alias("excess"))
        .orderBy(F.desc("excess"), F.asc("conn_id"))
        .limit(n)
    )
    order = Window.orderBy(F.desc("excess"), F.asc("conn_id"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "conn_id", "prediction", "dist", "threshold", "excess"
    )


def top_dimension(scored: DataFrame, features: Sequence[str], names: Sequence[str], centroid: str = "centroid") -> DataFrame:
    """For each flagged conn_id, the feature that adds most to its squared distance.

    ``features`` are SQL expressions of the feature values.  Ties go to the earlier
    feature; ``share`` is that term over the squared distance.
    """
    terms = S.squared_terms(features, S.items(centroid, len(features)))
    one_each = flagged(scored).dropDuplicates(["conn_id"]).withColumn("_sq", F.expr("array(" + ", ".join(terms) + ")"))
    name_list = F.expr("array(" + ", ".join(S.literal(n) for n in names) + ")")
    pos = F.array_position("_sq", F.array_max("_sq"))
    return one_each.select(
        "conn_id",
        F.element_at(name_list, pos.cast("int")).alias("column_name"),
        (F.array_max("_sq") / (F.col("dist") * F.col("dist"))).alias("share"),
    )


def quantile_thresholds(train_scored: DataFrame, test_scored: DataFrame, profile: DataFrame, q: float = 0.99,
                        accuracy: int = 10_000) -> DataFrame:
    """Per cluster, an approximate ``q`` quantile of training distances and the test rows above it.

    ``percentile_approx`` keeps a mergeable sketch per task, so the quantile costs one
    aggregation however skewed the clusters are; its rank error is ``1/accuracy``.
    """
    qs = train_scored.groupBy("prediction").agg(F.percentile_approx("dist", q, accuracy).alias("threshold_q"))
    qsmall = collect_small(qs)
    above = join_model(test_scored.select("prediction", "dist"), qsmall, "prediction")
    counts = above.where((F.col("dist") > F.col("threshold_q")) & ~F.isnan("dist")).groupBy("prediction").agg(
        F.count(F.lit(1)).alias("n_flagged")
    )
    out = profile.select("prediction", "n").join(qsmall.df, "prediction", "left")
    return out.join(counts, "prediction", "left").select(
        "prediction", "n", "threshold_q", F.coalesce("n_flagged", F.lit(0)).cast("long").alias("n_flagged")
    )


def incidents(scored: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Flagged rows of one service grouped while each starts at most ``gap_seconds`` after the one before.

    Returns ``service, first_ts, last_ts, n_records, max_dist``.  Rows within a slice of time as
    long as the gap always belong together, so they are summed up before the shuffle and only
    slices are put in order, few for any number of rows.
    """
    gap = gap_seconds * 1_000_000
    slices = flagged(scored).groupBy("service", F.floor(F.unix_micros("start_ts") / gap).alias("slice")).agg(
        F.min("start_ts").alias("first"), F.max("start_ts").alias("last"), F.count("*").alias("n"), F.max("dist").alias("dist"))
    order = Window.partitionBy("service").orderBy("slice")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > gap
    numbered = slices.withColumn("apart", F.when(apart, 1).otherwise(0)).withColumn("incident", F.sum("apart").over(order))
    return numbered.groupBy("service", "incident").agg(
        F.min("first").alias("first_ts"), F.max("last").alias("last_ts"), F.sum("n").alias("n_records"), F.max("dist").alias("max_dist")).drop("incident")


def ranking_quality(scored: DataFrame) -> DataFrame:
    """Per category of ``category, ratio`` rows how well the ratio ranks its rows above ``normal`` ones.

    Returns ``category, n, n_normal, auc``: the share of pairs of a row of the category and a
    normal one in which the former has the larger ratio, equal ratios counting half; NULL
    without normal rows.  Pairs aren't built: rows are counted per distinct ratio, and the
    normal rows below each ratio are a running total.
    """
    normal = F.col("category") == "normal"
    counts = scored.groupBy("ratio", "category").agg(F.count("*").alias("n"))
    ratios = counts.groupBy("ratio").agg(
        F.coalesce(F.sum(F.when(normal, F.col("n"))), F.lit(0)).alias("equal"),
        F.collect_list(F.when(~normal, F.struct("category", "n"))).alias("others"))
    ranked = with_running_totals(ratios, ["ratio"], {"below": F.col("equal")})
    total = ranked.agg(F.coalesce(F.sum("equal"), F.lit(0))).first()[0]
    wins = F.col("n").cast("decimal(19,0)") * (2 * F.col("below") + F.col("equal"))
    found = ranked.select("below", "equal", F.inline("others")).groupBy("category").agg(F.sum("n").alias("n"), F.sum(wins).cast("double").alias("wins"))
    auc = F.when(F.lit(total > 0), F.col("wins") / (2.0 * F.col("n") * F.lit(max(total, 1))))
    return found.select("category", "n", F.lit(total).cast("long").alias("n_normal"), auc.alias("auc"))
