"""Jobs around the catalog clustering: choosing its settings, trusting them, and placing new shows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.kmeans import fit_kmeans
from marquee.operators.records import current_records_without
from marquee.plans.cleaning import load_clean_catalog, write_parquet
from marquee.plans.clustering import (
    SWEEP_KS,
    SWEEP_SEEDS,
    sweep_input,
    best_run,
    cluster_features,
    clustering_features,
    place_in_clusters,
    run_cluster_catalog,
    run_kmeans_sweep,
    write_run_log,
)
from marquee.plans.features import build_features
from marquee.session import materialize, work_dir
from marquee.sources.tables import read_table


def write_sweep_labels(spark: SparkSession, source: str, output: str, ks: Sequence[int] = SWEEP_KS,
                       seeds: Sequence[int] = SWEEP_SEEDS, parallel_fits: int = 6, replace: bool = False) -> DataFrame:
    """Fit every (k, seed) and write each feature row's cluster in every run, one column ``k_seed`` per run."""
    _, data = sweep_input(spark, source)
    try:
        grid = [(k, seed) for k in ks for seed in seeds]
        with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
            models = list(pool.map(lambda run: fit_kmeans(data, *run), grid))
        labelled = data
        for (k, seed), model in zip(grid, models):
            labelled = model.setPredictionCol(f"{k}_{seed}").transform(labelled)
        columns = [f"{k}_{seed}" for k, seed in grid]
        write_parquet(labelled.select("show_id", "vote_average", "vote_count", *columns), output, replace)
    finally:
        data.unpersist()
    return spark.read.parquet(output)


def cluster_agreement(labels: DataFrame, ks: Sequence[int] = SWEEP_KS,
                      seeds: Sequence[int] = SWEEP_SEEDS) -> DataFrame:
    """Adjusted Rand index of every two runs with the same k: 1 when they group the rows alike.

    One pass counts the rows per pair of clusters; all else works on those few counts.
    """
    pairs = F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(a).alias("seed_a"), F.lit(b).alias("seed_b"),
                 F.col(f"{k}_{a}").alias("_a"), F.col(f"{k}_{b}").alias("_b"))
        for k in ks for a, b in combinations(sorted(seeds), 2)
    ])
    run = ["k", "seed_a", "seed_b"]
    shared = labels.select(F.explode(pairs).alias("_p")).groupBy("_p").agg(F.count(F.lit(1)).alias("_n")).select(
        "_p.*", "_n")

    def couples(n: Column) -> Column:
        return n.cast("double") * (n - 1) / 2

    def within(side: str) -> DataFrame:
        sizes = shared.groupBy(*run, side).agg(F.sum("_n").alias("_n"))
        return sizes.groupBy(*run).agg(F.sum(couples(F.col("_n"))).alias(f"{side}_couples"))

    both = shared.groupBy(*run).agg(F.sum("_n").alias("nb_series"), F.sum(couples(F.col("_n"))).alias("_both"))
    a, b = F.col("_a_couples"), F.col("_b_couples")
    # A single row makes no couples: the runs then agree.
    expected = F.coalesce(F.try_divide(a * b, couples(F.col("nb_series"))), F.lit(0.0))
    most = (a + b) / 2 - expected
    agreement = F.when(most == 0, F.lit(1.0)).otherwise(F.try_divide(F.col("_both") - expected, most))
    return both.join(within("_a"), run).join(within("_b"), run).select(*run, "nb_series", agreement.alias("agreement"))


def tune_and_cluster(spark: SparkSession, source: str, output: str, replace: bool = False) -> DataFrame:
    """Sweep, choose a run, cluster the catalog with its settings, and report on the result.

    The chosen run has no cluster of a single row, unless every run has one.
    """
    out = output.rstrip("/")
    log = run_kmeans_sweep(spark, source, out, replace)
    chosen = best_run(log, 2)
    if chosen.isEmpty():
        chosen = best_run(log)
    write_run_log(chosen, f"{out}/chosen_run_csv", replace)
    setting = chosen.first()
    run = run_cluster_catalog(spark, source, out, setting["k"], setting["seed"], replace)
    return run.sizes.agg(
        F.lit(setting["k"]).alias("k"), F.lit(setting["seed"]).alias("seed"),
        F.lit(setting["silhouette"]).cast("double").alias("sweep_silhouette"),
        F.round(F.lit(run.silhouette).cast("double"), 4).alias("silhouette"),
        F.round(F.lit(run.cost).cast("double"), 2).alias("cout"),
        F.sum("size").alias("nb_series"), F.count(F.lit(1)).cast("int").alias("clusters"),
        F.min("size").alias("min_cluster_size"), F.max("size").alias("max_cluster_size"),
    )


def feature_drift(established: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """How far each feature's values in ``new`` differ from those in ``established``.

    Per feature its mean in both parts, null for a part without rows, and the population
    stability index over its distinct values, each counted once more than it occurs: 0 when
    both parts have the same shares, and the same when the parts are exchanged.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                                 for c in cols])).alias("_f")
    rows = established.select(values, F.lit(1).alias("_old")).unionByName(new.select(values, F.lit(0).alias("_old")))
    counts = rows.groupBy("_f.feature", "_f.value").agg(F.sum("_old").alias("a"), F.sum(1 - F.col("_old")).alias("b"))
    # From here on there is one row per distinct value of a feature.
    whole = Window.partitionBy("feature")
    distinct = F.count(F.lit(1)).over(whole)
    p = (F.col("a") + 1) / (F.sum("a").over(whole) + distinct)
    q = (F.col("b") + 1) / (F.sum("b").over(whole) + distinct)

    def mean(n: str) -> Column:
        return F.try_divide(F.sum(F.col("value") * F.col(n)), F.sum(n))

    drift = counts.select("*", ((p - q) * F.log(p / q)).alias("_part")).groupBy("feature").agg(
        mean("a").alias("established_mean"), mean("b").alias("new_mean"), F.sum("_part").alias("drift"))
    named = established.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return named.join(drift, "feature", "left").select(
        "feature", "established_mean", "new_mean", F.coalesce("drift", F.lit(0.0)).alias("drift"))


# Queries over a catalog folder -------------------------------------------------

NEW_SINCE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _dated_features(spark: SparkSession, path: str, since: dt.datetime) -> tuple[list[str], DataFrame]:
    """The genre labels, and the feature rows with ``_known``: last exported before ``since``."""
    catalog = load_clean_catalog(spark, path)
    labels = catalog.genre_labels()
    records = current_records_without(read_table(spark, path, "shows"))
    known = F.coalesce(F.col("updated_at") < F.lit(since), F.lit(False))
    return labels, materialize(
        build_features(catalog, labels).join(records.select("show_id", known.alias("_known")), "show_id"), "features")


def clustering_drift_query(spark: SparkSession, path: str, since: dt.datetime = NEW_SINCE) -> DataFrame:
    """Drift of the clustering features from the shows last exported before ``since`` to all others."""
    labels, features = _dated_features(spark, path, since)
    return feature_drift(features.filter("_known"), features.filter("NOT _known"), clustering_features(labels))


def cluster_new_shows_query(spark: SparkSession, path: str, since: dt.datetime = NEW_SINCE) -> DataFrame:
    """Cluster the shows last exported before ``since``, then place all others in that clustering."""
    labels, features = _dated_features(spark, path, since)
    run = cluster_features(features.filter("_known"), labels, work_dir(spark, "cluster_catalog"))
    return place_in_clusters(features.filter("NOT _known"), run)


def cluster_stability_query(spark: SparkSession, path: str) -> DataFrame:
    return cluster_agreement(write_sweep_labels(spark, path, work_dir(spark, "sweep_labels")))


def tune_and_cluster_query(spark: SparkSession, path: str) -> DataFrame:
    return tune_and_cluster(spark, path, work_dir(spark, "tuned_clusters"))
