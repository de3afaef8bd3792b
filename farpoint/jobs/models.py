"""Jobs that fit clustering models on the training records and use them."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions import sql as S
from farpoint.operators import features as FX
from farpoint.operators.clustering import centres, cluster_members, squared_distances, with_nearest
from farpoint.operators.flag_baseline import complete_rows, fit_flag_baseline
from farpoint.operators.iterative import LloydResult, Mixture, em_rounds, lloyd
from farpoint.operators.quality import dataset_size
from farpoint.plans import detection as D
from farpoint.plans import recipes as R
from farpoint.schema import NUMERIC_COLUMNS
from farpoint.session import collect_small, cut_lineage, join_model, model_df, read_table, run_folder
from farpoint.sources.sinks import new_attempt, write_report, write_result

TEST_ID = ["conn_id"]


def _train(spark, folder):
    return read_table(spark, folder, "conn_train")


def _centre_rows(model, k: int, counts: dict[int, int]) -> list[tuple]:
    cs = centres(model)
    return [(i, cs[i] if i < len(cs) else None, int(counts.get(i, 0))) for i in range(k)]


def _nearest_counts(vectors: DataFrame, cs: list[list[float]], d: int) -> tuple[DataFrame, dict]:
    assigned = with_nearest(vectors, FX.as_array("features"), cs)
    counts = {r.prediction: r.n for r in assigned.groupBy("prediction").agg(F.count(F.lit(1)).alias("n")).collect()}
    return assigned, counts


def kmeans_fit(spark: SparkSession, folder: str, k: int = 20, seed: int = 1) -> DataFrame:
    """Centroids of k-means on raw numeric features with the rows nearest to each."""
    feats = R.prepare(_train(spark, folder), FX.RAW_NUMERIC, keep=TEST_ID)
    fitted = R.fit(feats, R.RECIPES["kmeans_simple"], k, seed)
    _, counts = _nearest_counts(feats.rows, centres(fitted.model), feats.d)
    feats.release()
    return spark.createDataFrame(_centre_rows(fitted.model, k, counts), "prediction int, centroid array<double>, n bigint")


def bisecting_kmeans_fit(spark: SparkSession, folder: str, k: int = 20, seed: int = 1) -> DataFrame:
    """Leaf centres of bisecting k-means on scaled one-hot features, sized by the tree's assignment."""
    feats = R.prepare(_train(spark, folder), FX.ONEHOT_SCALED, keep=TEST_ID)
    fitted = R.fit(feats, R.RECIPES["bisecting_onehot_scaled"], k, seed)
    counts = {r.prediction: r.n for r in fitted.model.transform(feats.rows).groupBy("prediction").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    feats.release()
    return spark.createDataFrame(_centre_rows(fitted.model, k, counts), "prediction int, centroid array<double>, n bigint")


def gaussian_mixture_fit(spark: SparkSession, folder: str, k: int = 20, seed: int = 1) -> DataFrame:
    """Weights, means and full covariances of a Gaussian mixture on scaled one-hot features."""
    feats = R.prepare(_train(spark, folder), FX.ONEHOT_SCALED, keep=TEST_ID)
    fitted = R.fit(feats, R.RECIPES["gmm_onehot_scaled"], k, seed)
    counts = fitted.model.transform(feats.rows).groupBy("prediction").agg(F.count(F.lit(1)).alias("n"))
    sizes = collect_small(counts.withColumnRenamed("prediction", "component"))
    feats.release()
    found = join_model(fitted.model.table(spark), sizes, "component", "left")
    return found.select("component", "weight", "mean", "cov", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def assign_clusters(spark: SparkSession, folder: str, k: int = 20, seed: int = 1) -> DataFrame:
    """Held-out rows assigned to the nearest k-means centre fitted on training rows."""
    feats = R.prepare(_train(spark, folder), FX.RAW_NUMERIC, keep=TEST_ID)
    fitted = R.fit(feats, R.RECIPES["kmeans_simple"], k, seed)
    test = FX.usable(read_table(spark, folder, "conn_test"), FX.RAW_NUMERIC)
    assigned = with_nearest(feats.transform(test), FX.as_array("features"), centres(fitted.model))
    feats.release()  # the assignment needs only the fitted stages and centres
    return assigned.select("conn_id", "prediction", "dist")


def cluster_label_purity(spark: SparkSession, folder: str, k: int = 20, seed: int = 1) -> DataFrame:
    """Per k-means cluster: size, number of labels, the main label and its share."""
    feats = R.prepare(_train(spark, folder), FX.RAW_NUMERIC, keep=["conn_id", "label"])
    fitted = R.fit(feats, R.RECIPES["kmeans_simple"], k, seed)
    assigned = with_nearest(feats.rows, FX.as_array("features"), centres(fitted.model))
    per_label = assigned.select("prediction", "label").groupBy("prediction", "label").agg(
        F.count(F.lit(1)).alias("c")
    )
    labelled = F.col("label").isNotNull()
    out = per_label.groupBy("prediction").agg(
        F.sum("c").cast("long").alias("n"),
        F.count("label").cast("int").alias("n_labels"),
        F.min_by(F.when(labelled, F.col("label")), F.when(labelled, F.struct(-F.col("c"), F.col("label")))).alias("top_label"),
        F.coalesce(F.max(F.when(labelled, F.col("c"))), F.lit(0)).cast("long").alias("top_n"),
    ).withColumn("purity", F.col("top_n") / F.col("n"))
    table = collect_small(out)
    feats.release()
    return model_df(table)


def rarest_cluster_members(spark: SparkSession, folder: str, k: int = 20, seed: int = 1) -> DataFrame:
    """The training records of the smallest k-means cluster, ties to the lower one: the rarest kind of traffic."""
    feats = R.prepare(_train(spark, folder), FX.RAW_NUMERIC, keep=["conn_id", "service", "label"])
    fitted = R.fit(feats, R.RECIPES["kmeans_simple"], k, seed)
    assigned, counts = _nearest_counts(feats.rows, centres(fitted.model), feats.d)
    rarest = min(counts, key=lambda p: (counts[p], p))
    members = cut_lineage(cluster_members(assigned, rarest, ["prediction", "conn_id", "service", "label", "dist"]))
    feats.release()
    return members


def assigned_vs_nearest(spark: SparkSession, folder: str, k: int = 20, seed: int = 1) -> DataFrame:
    """How many training rows a bisecting k-means tree sends to a centre other than the nearest."""
    feats = R.prepare(_train(spark, folder), FX.ONEHOT_SCALED, keep=TEST_ID)
    fitted = R.fit(feats, R.RECIPES["bisecting_onehot_scaled"], k, seed)
    cs = centres(fitted.model)
    # Squared distance to every centre: centres are model-sized literals, one pass over the rows.
    sq = squared_distances(FX.as_array("features"), cs)
    rows = fitted.model.transform(feats.rows).select("prediction", sq.alias("sq"))
    rows = rows.select(
        "prediction",
        F.sqrt(F.element_at("sq", F.col("prediction") + 1)).alias("own"),
        F.sqrt(F.array_min("sq")).alias("best"),
    )
    gap = F.col("own") - F.col("best")
    out = rows.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("own") > F.col("best"), 1).otherwise(0)).cast("long").alias("n_not_nearest"),
        F.max(F.when(F.col("own") > F.col("best"), gap).otherwise(0.0)).alias("max_gap"),
    )
    table = collect_small(out)
    feats.release()
    return model_df(table)


def _run(spark: SparkSession, folder: str, name: str, k: int, seed: int, fraction: float = 1.0,
         with_detection: bool = False) -> DataFrame:
    """One recipe run: counts, fit, k-row profile, score and its report; optionally detection."""
    out = run_folder(spark, name)
    train = _train(spark, folder)
    rec = R.recipe(name, fraction)
    counts = dataset_size(train, fraction).collect()[0]
    feats = R.prepare(train, rec.spec)
    result = R.run(feats, rec, k, seed)
    attempt = new_attempt()
    write_result(spark, f"{out}/results", name, k, result.score, result.n_nonempty, result.duration_s,
                 result.finished_at, attempt)
    write_report(spark, f"{out}/reports", out, name, k, result.score, result.duration_s, result.finished_at, attempt)
    spark.createDataFrame([(counts.sampled, counts.total, feats.skipped)], "sampled long, total long, skipped long") \
        .write.parquet(f"{out}/counts")
    if with_detection:
        test = read_table(spark, folder, "conn_test")
        detector = D.Detector(result.fitted, collect_small(result.profile))
        D.write_anomalies(detector.score(test).where("anomaly = 1"), test.columns, f"{out}/anomalies")
    feats.release()
    return result.profile


def kmeans_simple_run(spark: SparkSession, folder: str, k: int = 20, seed: int = 1, fraction: float = 1.0) -> DataFrame:
    """K-means on raw numeric features: profile, score, report and anomalous held-out rows."""
    return _run(spark, folder, "kmeans_simple", k, seed, fraction, with_detection=True)


def kmeans_onehot_run(spark: SparkSession, folder: str, k: int = 20, seed: int = 1) -> DataFrame:
    return _run(spark, folder, "kmeans_onehot", k, seed)


def kmeans_onehot_scaled_run(spark: SparkSession, folder: str, k: int = 20, seed: int = 1) -> DataFrame:
    return _run(spark, folder, "kmeans_onehot_scaled", k, seed)


def bisecting_onehot_scaled_run(spark: SparkSession, folder: str, k: int = 20, seed: int = 1) -> DataFrame:
    return _run(spark, folder, "bisecting_onehot_scaled", k, seed)


def gmm_onehot_scaled_run(spark: SparkSession, folder: str, k: int = 20, seed: int = 1) -> DataFrame:
    return _run(spark, folder, "gmm_onehot_scaled", k, seed)


def gmm_separated_run(spark: SparkSession, folder: str, k: int = 20, seed: int = 1) -> DataFrame:
    """The components of a mixture on scaled one-hot features, which start from k-means clusters and stay apart.

    Writes the run's report like the other recipes.
    """
    profile = _run(spark, folder, "gmm_onehot_scaled", k, seed)
    return profile.select("prediction", "centroid", "weight", "n", "mean_dist", "threshold")


def detect_anomalies(spark: SparkSession, folder: str, recipe: str = "kmeans_simple", k: int = 20, seed: int = 1,
                     out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Held-out rows farther from their assigned centre than any training row of that cluster.

    The flagged rows are written once as a table in the run folder and as JSON lines;
    the returned DataFrame reads that table back.
    """
    out = out or run_folder(spark, "detect_anomalies")
    train, test = _train(spark, folder), read_table(spark, folder, "conn_test")
    rec = R.recipe(recipe)
    result = D.detect(train, test, rec, k, seed)
    flagged = f"{out}/flagged"
    result.anomalies.select(*test.columns, "features", "prediction", "dist", "threshold", "anomaly") \
        .write.mode(mode).parquet(flagged)
    saved = spark.read.parquet(flagged)
    D.write_anomalies(saved, test.columns, f"{out}/anomalies", mode)
    spark.createDataFrame([(result.skipped,)], "skipped long").write.mode(mode).parquet(f"{out}/skipped")
    result.detector.fitted.features.release()
    return saved.select("conn_id", "prediction", "dist", "threshold")


def fit_and_save_profile(spark: SparkSession, folder: str, recipe: str = "kmeans_simple", k: int = 20,
                         seed: int = 1, out: str | None = None) -> DataFrame:
    """Fit once, save the pipeline model and the k-row profile, and return the saved profile."""
    out = out or run_folder(spark, "fit_and_save_profile")
    rec = R.recipe(recipe)
    feats = R.prepare(_train(spark, folder), rec.spec)
    detector = D.fit_detector(feats, rec, k, seed)
    D.save_detector(detector, out)
    feats.release()
    flag_with_saved(spark, out, read_table(spark, folder, "conn_test"), f"{out}/flagged")
    return spark.read.parquet(f"{out}/profile").select("prediction", "centroid", "n", "mean_dist", "threshold")


def flag_with_saved(spark: SparkSession, model_folder: str, rows: DataFrame, out: str) -> DataFrame:
    """A later job: reload a saved detector and write the rows it flags, without refitting."""
    loaded = D.load_detector(spark, model_folder)
    flagged = loaded.score(rows).where(F.col("anomaly") == 1)
    flagged.select(*rows.columns, "prediction", "dist", "threshold").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def sampled_fit_full_profile(spark: SparkSession, folder: str, k: int = 20, seed: int = 1,
                             fraction: float = 0.01) -> DataFrame:
    """Mixture fitted on a sample; profile and thresholds from every usable training row."""
    rec = R.recipe("gmm_onehot_scaled", fraction)
    feats = R.prepare(_train(spark, folder), rec.spec, keep=TEST_ID)
    fitted = R.fit(feats, rec, k, seed)
    prof = collect_small(fitted.profile())
    feats.release()
    return prof.df.select("prediction", "centroid", "n", "mean_dist", "threshold")


LINEITEM_SPEC = FX.FeatureSpec(
    numeric=("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
    categorical=("l_returnflag", "l_linestatus"),
    scale=True,
)


def lineitem_outliers(spark: SparkSession, folder: str, cutoff: str = "1997-01-01", k: int = 10, seed: int = 1) -> DataFrame:
    """Order lines shipped from ``cutoff`` on that lie beyond every earlier line of their cluster."""
    items = read_table(spark, folder, "lineitem").where(F.col("l_shipdate").isNotNull())
    boundary = F.lit(cutoff).cast(items.schema["l_shipdate"].dataType)
    train = items.where(F.col("l_shipdate") < boundary)
    test = items.where(F.col("l_shipdate") >= boundary)
    rec = R.Recipe("lineitem_kmeans", LINEITEM_SPEC, "kmeans")
    feats = R.prepare(train, LINEITEM_SPEC, keep=["l_orderkey", "l_linenumber"])
    result = D.detect(train, test, rec, k, seed, feats)
    feats.release()  # scoring the later lines needs only the fitted stages and the profile
    return result.anomalies.select("l_orderkey", "l_linenumber", "prediction", "dist", "threshold")


def _flag_start(spark: SparkSession, folder: str):
    train = _train(spark, folder)
    baseline = fit_flag_baseline(train)
    start = [list(r.centroid) for r in sorted(baseline.centroids.rows, key=lambda r: r.prediction)]
    return complete_rows(train), baseline, start


def fixed_start_model(spark: SparkSession, folder: str, rounds: int = 10) -> LloydResult:
    """The centres after ``rounds`` k-means rounds on the training records from the mean of each connection flag."""
    rows, _, start = _flag_start(spark, folder)
    return lloyd(rows, NUMERIC_COLUMNS, start, rounds)


def kmeans_fixed_start(spark: SparkSession, folder: str, rounds: int = 10) -> DataFrame:
    """Exactly ``rounds`` k-means rounds from one centroid per connection flag (its mean vector)."""
    result = fixed_start_model(spark, folder, rounds)
    out = [(i, c, n, s) for i, (c, n, s) in enumerate(zip(result.centres, result.counts, result.sse))]
    return spark.createDataFrame(out, "prediction int, centroid array<double>, n bigint, sse double")


def gmm_em_fixed_start(spark: SparkSession, folder: str, rounds: int = 10, ridge: float = 1e-3) -> DataFrame:
    """Exactly ``rounds`` EM rounds for a full-covariance mixture, one component per flag.

    Features are the 38 numeric columns divided by their sample standard deviation.
    Each flag's complete rows give the starting weight (their share), mean and
    covariance.  Returns weight, mean, covariance (row-major), the rows each component
    is most probable for, and the log-likelihood before the last round.
    """
    rows, baseline, _ = _flag_start(spark, folder)
    std_row = rows.agg(*S.exprs([f"stddev_samp({S.as_double(c)}) AS {S.ident(c)}" for c in NUMERIC_COLUMNS])).collect()[0]
    inv = [0.0 if not std_row[c] else 1.0 / std_row[c] for c in NUMERIC_COLUMNS]
    scaled = rows.select("flag", *S.exprs([f"{S.as_double(c)} * {s!r}D AS {S.ident(c)}" for c, s in zip(NUMERIC_COLUMNS, inv)]))
    order = {r.flag: r.prediction for r in baseline.centroids.rows}
    k, d = len(order), len(NUMERIC_COLUMNS)
    means = np.zeros((k, d))
    covs = np.zeros((k, d, d))
    weights = np.zeros(k)
    moments = [f"avg({S.ident(c)}) AS {S.ident('m_' + c)}" for c in NUMERIC_COLUMNS] + [
        f"avg({S.ident(a)} * {S.ident(b)}) AS p_{i}_{j}"
        for i, a in enumerate(NUMERIC_COLUMNS) for j, b in enumerate(NUMERIC_COLUMNS) if j >= i
    ]
    stats = scaled.groupBy("flag").agg(F.count(F.lit(1)).alias("n"), *S.exprs(moments)).collect()
    for r in stats:
        p = order[r.flag]
        weights[p] = r.n
        means[p] = [r[f"m_{c}"] for c in NUMERIC_COLUMNS]
        for i in range(d):
            for j in range(i, d):
                covs[p, i, j] = covs[p, j, i] = r[f"p_{i}_{j}"] - means[p, i] * means[p, j]
    start = Mixture(weights / weights.sum(), means, covs)
    mix, counts, history = em_rounds(scaled, NUMERIC_COLUMNS, start, rounds, ridge)
    ll = history[-1] if history else None
    out = [(j, float(mix.weights[j]), mix.means[j].tolist(), mix.covs[j].reshape(-1).tolist(), counts[j], ll)
           for j in range(k)]
    return spark.createDataFrame(
        out, "component int, weight double, mean array<double>, cov array<double>, n bigint, log_likelihood double"
    )


def detection_by_recipe(spark: SparkSession, folder: str, k: int = 20, seed: int = 1) -> DataFrame:
    """How the five recipes disagree on the same held-out rows.

    Features of each kind are prepared once; every recipe is fitted at ``k`` and flags
    the held-out rows it can score.  One row per recipe: scorable and flagged rows
    (copies included), flagged record ids, and how many of those the raw-numeric
    k-means flags too.
    """
    from farpoint.plans.sweep import SWEEP_RECIPES

    train, test = _train(spark, folder), read_table(spark, folder, "conn_test")
    prepared: dict = {}
    flagged_parts, count_parts = [], []
    try:
        for name in SWEEP_RECIPES:
            rec = R.RECIPES[name]
            if rec.spec not in prepared:
                prepared[rec.spec] = R.prepare(train, rec.spec)
            detector = D.fit_detector(prepared[rec.spec], rec, k, seed)
            scored = detector.score(test).select(F.lit(name).alias("recipe"), "conn_id", "anomaly")
            # Materialised now: the persisted features are released before the result is read.
            flagged_parts.append(cut_lineage(scored.where("anomaly = 1").select("recipe", "conn_id")))
            count_parts.append(model_df(collect_small(scored.groupBy("recipe").agg(
                F.count(F.lit(1)).alias("n_scored"), F.sum("anomaly").cast("long").alias("n_flagged")))))
    finally:
        for feats in prepared.values():
            feats.release()
    flagged = reduce(DataFrame.unionByName, flagged_parts)
    counts = reduce(DataFrame.unionByName, count_parts)
    ids = flagged.dropDuplicates(["recipe", "conn_id"])
    simple = ids.where(F.col("recipe") == "kmeans_simple").select("conn_id", F.lit(1).alias("_simple"))
    shared = ids.join(simple, "conn_id", "left").groupBy("recipe").agg(
        F.count(F.lit(1)).alias("n_flagged_ids"), F.count("_simple").alias("n_shared_with_simple")
    )
    out = counts.join(shared, "recipe", "left").select(
        "recipe", F.lit(k).cast("int").alias("k"), "n_scored", "n_flagged",
        F.coalesce("n_flagged_ids", F.lit(0)).cast("long").alias("n_flagged_ids"),
        F.coalesce("n_shared_with_simple", F.lit(0)).cast("long").alias("n_shared_with_simple"),
    )
    return out
