"""Clustering jobs: standardize features, fit k-means, evaluate, sweep and choose a run.

The clustering job standardizes 23 features (20 genre flags, decade,
serie_length, popularity_cat), fits k-means (k = 15, seed 456) and writes
``shows_clustered`` with the unscaled feature values and the cluster id.  The
sweep fits k in {3, 5, 8, 10, 12, 15} x seed in {42, 123, 456} on 22 features
(no popularity_cat) and logs cost, silhouette and cluster sizes per run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from marquee.operators.features import genre_columns
from marquee.operators.kmeans import (
    assemble,
    assign_nearest,
    centre_table,
    cluster_size_range,
    cluster_sizes,
    feature_moments,
    fit_kmeans,
    silhouette,
    standardized_columns,
)
from marquee.plans.cleaning import load_clean_catalog, write_parquet
from marquee.plans.features import build_features
from marquee.session import materialize, work_dir
from marquee.sources.sinks import write_mode

SWEEP_KS = [3, 5, 8, 10, 12, 15]
SWEEP_SEEDS = [42, 123, 456]
CLUSTER_K = 15
CLUSTER_SEED = 456
RUN_LOG_SCHEMA = StructType([
    StructField("date", StringType()),
    StructField("k", IntegerType()),
    StructField("seed", IntegerType()),
    StructField("cout", DoubleType()),
    StructField("silhouette", DoubleType()),
    StructField("nb_series", IntegerType()),
    StructField("nb_features", IntegerType()),
    StructField("min_cluster_size", IntegerType()),
    StructField("max_cluster_size", IntegerType()),
])
CLUSTER_OUTPUTS = ["shows_clustered", "cluster_sizes", "cluster_centres", "feature_scaling", "cluster_report"]
CLUSTERED_LEAD = ["show_id", "name", "popularity", "vote_quality", "vote_count", "decade", "serie_length",
                  "popularity_cat", "content_density"]


def clustering_features(labels: Sequence[str], with_popularity: bool = True) -> list[str]:
    """Flags in vocabulary order, then decade, serie_length and (optionally) popularity_cat."""
    tail = ["decade", "serie_length"] + (["popularity_cat"] if with_popularity else [])
    return genre_columns(labels) + tail


def scaled_features(features: DataFrame, cols: Sequence[str], moments: dict | None = None) -> DataFrame:
    """Feature rows plus standardized copies of ``cols`` (named ``z_...``) and their MLlib vector."""
    moments = moments or feature_moments(features, cols)
    z = [c.alias(f"z_{name}") for c, name in zip(standardized_columns(cols, moments), cols)]
    return assemble(features.select("*", *z), [f"z_{c}" for c in cols])


@dataclass
class ClusterRun:
    clustered: DataFrame
    silhouette: float | None
    sizes: DataFrame
    centres: DataFrame
    scaling: DataFrame
    cost: float
    paths: dict[str, str]


def sweep_input(spark: SparkSession, source: str) -> tuple[list[str], DataFrame]:
    """The sweep's features and the persisted rows with their standardized vectors."""
    catalog = load_clean_catalog(spark, source)
    labels = catalog.genre_labels()
    cols = clustering_features(labels, with_popularity=False)
    # Written once: the scaling and the vectors both read the rows.
    features = materialize(build_features(catalog, labels), "features")
    # Every fit reads the rows many times, so only what fits and labels need is kept.
    data = scaled_features(features, cols).select("show_id", "vote_average", "vote_count", "features")
    return cols, data.persist(StorageLevel.MEMORY_AND_DISK)


def run_cluster_catalog(spark: SparkSession, source: str, output: str, k: int = CLUSTER_K,
                        seed: int = CLUSTER_SEED, replace: bool = False) -> ClusterRun:
    """Cluster the feature rows of a catalog folder; see ``cluster_features``."""
    catalog = load_clean_catalog(spark, source)
    labels = catalog.genre_labels()
    return cluster_features(build_features(catalog, labels), labels, output, k, seed, replace)


def cluster_features(features: DataFrame, labels: Sequence[str], output: str, k: int = CLUSTER_K,
                     seed: int = CLUSTER_SEED, replace: bool = False) -> ClusterRun:
    """Standardize, fit, assign; write the clustered rows and all that is needed to place others.

    Under ``output``: ``shows_clustered``, the cluster sizes, the centres, the scaling of the
    features, and a report with silhouette and cost.  With ``replace=True`` a previous run's
    outputs there are replaced.
    """
    spark = features.sparkSession
    cols = clustering_features(labels)
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    moments = feature_moments(features, cols)
    data = scaled_features(features, cols, moments).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_kmeans(data, k, seed)
        assigned = model.transform(data)
        paths = {name: f"{output.rstrip('/')}/{name}" for name in CLUSTER_OUTPUTS}
        result = assigned.select(*CLUSTERED_LEAD, F.col("cluster_id").cast("int").alias("cluster_id"),
                                 *genre_columns(labels))
        centres = [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
        nearest = assign_nearest(data.select(*[f"z_{c}" for c in cols]), [f"z_{c}" for c in cols], centres)
        # Independent actions over the persisted input run as concurrent jobs.
        with ThreadPoolExecutor(max_workers=4) as pool:
            written = pool.submit(write_parquet, result, paths["shows_clustered"], replace)
            scored = pool.submit(silhouette, assigned, "cluster_id", None, "features")
            counted = pool.submit(lambda: cluster_sizes(assigned).collect())
            costed = pool.submit(lambda: nearest.agg(F.sum("sq_distance")).first()[0])
            written.result()
            score, sizes, cost = scored.result(), counted.result(), costed.result()
        centre_df = centre_table(spark, centres, {int(r["cluster_id"]): int(r["size"]) for r in sizes})
        write_parquet(centre_df, paths["cluster_centres"], replace)
        write_parquet(centre_df.filter(F.col("size") > 0).select("cluster_id", "size"), paths["cluster_sizes"], replace)
        scaling = [(i, c, *moments[c]) for i, c in enumerate(cols)]
        write_parquet(spark.createDataFrame(scaling, "position int, feature string, mean double, deviation double"),
                      paths["feature_scaling"], replace)
        report = spark.createDataFrame([(k, seed, score, cost)], "k int, seed int, silhouette double, cost double")
        write_parquet(report, paths["cluster_report"], replace)
    finally:
        data.unpersist()
        features.unpersist()
    return saved_cluster_run(spark, output)


def saved_cluster_run(spark: SparkSession, output: str) -> ClusterRun:
    """A finished clustering, read back from its folder, to serve requests without fitting again."""
    paths = {name: f"{output.rstrip('/')}/{name}" for name in CLUSTER_OUTPUTS}
    report = spark.read.parquet(paths["cluster_report"]).first()
    return ClusterRun(
        clustered=spark.read.parquet(paths["shows_clustered"]),
        silhouette=report["silhouette"],
        cost=report["cost"],
        sizes=spark.read.parquet(paths["cluster_sizes"]),
        centres=spark.read.parquet(paths["cluster_centres"]),
        scaling=spark.read.parquet(paths["feature_scaling"]),
        paths=paths,
    )


def place_in_clusters(features: DataFrame, run: ClusterRun) -> DataFrame:
    """Put feature rows into the nearest cluster of a finished run, without fitting again.

    Each row depends on the saved scaling and centres alone (one row per feature and cluster).
    """
    moments = {r["feature"]: (r["mean"], r["deviation"]) for r in run.scaling.orderBy("position").collect()}
    cols = list(moments)
    centres = [(r["cluster_id"], r["centre"]) for r in run.centres.orderBy("cluster_id").collect()]
    z = [c.alias(f"z_{name}") for c, name in zip(standardized_columns(cols, moments), cols)]
    placed = assign_nearest(features.select("show_id", "name", "vote_count", *z), [f"z_{c}" for c in cols], centres)
    own = F.element_at(F.create_map(*[part for i, centre in centres for part in (
        F.lit(i), F.array(*[F.lit(float(v)) for v in centre]))]), F.col("cluster_id"))
    return placed.select("show_id", "name", "vote_count", "cluster_id", own.alias("centre"),
                         F.sqrt("sq_distance").alias("distance"))


def _sweep_run(data: DataFrame, k: int, seed: int, rows: int, n_features: int,
               clock: Callable[[], dt.datetime]) -> tuple:
    model = fit_kmeans(data, k, seed)
    assigned = model.transform(data)
    cost = float(model.summary.trainingCost)
    score = silhouette(assigned, "cluster_id", features_col="features")
    smallest, largest = cluster_size_range(assigned)
    return (
        clock().strftime("%Y-%m-%d %H:%M"), int(k), int(seed), round(cost, 2),
        None if score is None else round(score, 4), int(rows), n_features, smallest, largest,
    )


def kmeans_sweep(spark: SparkSession, source: str, ks: Sequence[int] = SWEEP_KS,
                 seeds: Sequence[int] = SWEEP_SEEDS,
                 clock: Callable[[], dt.datetime] = dt.datetime.now, parallel_fits: int = 6) -> DataFrame:
    """Fit every (k, seed) on one persisted standardized input; one log row per run, in grid order.

    Fits are independent distributed jobs, so up to ``parallel_fits`` of them
    are submitted at once from driver threads and share the executors.
    """
    cols, data = sweep_input(spark, source)
    try:
        rows = data.count()
        grid = [(k, seed) for k in ks for seed in seeds]
        with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
            runs = list(pool.map(lambda ks_: _sweep_run(data, ks_[0], ks_[1], rows, len(cols), clock), grid))
    finally:
        data.unpersist()
    return spark.createDataFrame(runs, RUN_LOG_SCHEMA)


def write_run_log(log: DataFrame, path: str, replace: bool = False) -> None:
    """Write the run log as one headed UTF-8 CSV file in grid order (``replace`` swaps out an old log)."""
    (log.coalesce(1).sortWithinPartitions("k", "seed")
     .write.mode(write_mode(replace)).option("header", True).option("encoding", "UTF-8").csv(path))


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).option("header", True).csv(path)


def best_run(log: DataFrame, min_cluster_size: int = 1, seeds: Sequence[int] = SWEEP_SEEDS) -> DataFrame:
    """The run with the highest silhouette among runs whose smallest cluster has at least
    ``min_cluster_size`` rows; ties go to the earliest run in grid order."""
    pos = F.array_position(F.array(*[F.lit(s) for s in seeds]), F.col("seed"))
    # Seeds outside the grid come after the grid's seeds, in seed order.
    seed_pos = F.when(pos > 0, pos).otherwise(F.lit(len(seeds) + 1) + F.col("seed"))
    ranked = log.filter(F.col("min_cluster_size") >= min_cluster_size).withColumn("_pos", seed_pos)
    return ranked.orderBy(F.col("silhouette").desc_nulls_last(), F.col("k").asc(), F.col("_pos").asc()).limit(
        1
    ).drop("_pos")


def cluster_profile(clustered: DataFrame, labels: Sequence[str], top_genres: int = 3) -> DataFrame:
    """Per cluster: size, mean popularity, vote_quality and decade, and its most common genres.

    One aggregate over the clustered rows (one row per cluster comes out); the
    genre shares are means of the 0/1 flags, and the top genres are the
    labels with the highest shares (ties: vocabulary order).
    """
    flags = genre_columns(labels)
    stats = clustered.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("popularity").alias("mean_popularity"),
        F.avg("vote_quality").alias("mean_vote_quality"),
        F.avg("decade").alias("mean_decade"),
        *[F.avg(c).alias(c) for c in flags],
    )
    shares = F.array(*[
        F.struct((-F.col(c)).alias("neg_share"), F.lit(i).alias("pos"), F.lit(label).alias("genre"),
                 F.col(c).alias("share"))
        for i, (c, label) in enumerate(zip(flags, labels))
    ])
    top = F.slice(F.filter(F.array_sort(shares), lambda s: s["share"] > 0), 1, top_genres)
    return stats.select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.col("size").cast("bigint").alias("size"),
        "mean_popularity",
        "mean_vote_quality",
        "mean_decade",
        F.transform(top, lambda s: s["genre"]).alias("top_genres"),
        F.transform(top, lambda s: s["share"]).alias("top_genre_shares"),
    )


# Queries over a catalog folder -------------------------------------------------


def feature_standardize_query(spark: SparkSession, path: str) -> DataFrame:
    catalog = load_clean_catalog(spark, path)
    labels = catalog.genre_labels()
    cols = clustering_features(labels)
    # Two passes (moments, then z-scores) read one written copy of the feature rows.
    features = materialize(build_features(catalog, labels), "features")
    return features.select("show_id", *standardized_columns(cols, feature_moments(features, cols)))


def _cluster_run(spark: SparkSession, path: str) -> ClusterRun:
    return run_cluster_catalog(spark, path, work_dir(spark, "cluster_catalog"))


def cluster_catalog_job_query(spark: SparkSession, path: str) -> DataFrame:
    return _cluster_run(spark, path).clustered


def cluster_sizes_query(spark: SparkSession, path: str) -> DataFrame:
    return _cluster_run(spark, path).sizes


def kmeans_fit_centres_query(spark: SparkSession, path: str) -> DataFrame:
    return _cluster_run(spark, path).centres


def cluster_profile_query(spark: SparkSession, path: str) -> DataFrame:
    """Fit the catalog clustering and describe each cluster for users."""
    catalog = load_clean_catalog(spark, path)
    return cluster_profile(_cluster_run(spark, path).clustered, catalog.genre_labels())


def run_kmeans_sweep(spark: SparkSession, source: str, output: str, replace: bool = False) -> DataFrame:
    """Run the sweep, write its log and its best run as CSV under ``output``, and return the log as read back."""
    log_path = f"{output.rstrip('/')}/results_csv"
    write_run_log(kmeans_sweep(spark, source), log_path, replace)
    log = read_run_log(spark, log_path)
    write_run_log(best_run(log), f"{output.rstrip('/')}/best_run_csv", replace)
    return log


def kmeans_sweep_job_query(spark: SparkSession, path: str) -> DataFrame:
    return run_kmeans_sweep(spark, path, work_dir(spark, "kmeans_sweep"))


def best_run_selection_query(spark: SparkSession, path: str, min_cluster_size: int = 1) -> DataFrame:
    return best_run(kmeans_sweep_job_query(spark, path), min_cluster_size)
