"""K-means building blocks over plain numeric feature columns.

Features stay as ordinary double columns; distance arithmetic is unrolled
into native expressions.  The only values brought to the Spark driver are bounded
by the number of clusters: per-feature moments, centres and cluster sizes.
Fitting uses MLlib's distributed k-means (k-means|| start), and silhouette
uses MLlib's evaluator, whose squared-Euclidean form is exact in O(N * k)
from per-cluster sums instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from marquee.functions.vectors import squared_distance


def feature_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample standard deviation of each column (one aggregate, 2 values per column)."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_samp(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardized_columns(cols: Sequence[str], moments: dict[str, tuple[float, float]]) -> list[Column]:
    """(x - mean) / s per column; 0.0 when s is 0 or undefined."""
    out = []
    for c in cols:
        mean, std = moments[c]
        if mean is None or std is None or std == 0 or std != std:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(std)).alias(c))
    return out


def standardize(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ("show_id",)) -> DataFrame:
    """Z-score ``cols`` over all rows; ``keep`` columns pass through first."""
    moments = feature_moments(df, cols)
    return df.select(*keep, *standardized_columns(cols, moments))


def label_centres(df: DataFrame, label_col: str, cols: Sequence[str]) -> DataFrame:
    """Mean vector of the rows of each label (labels without rows have no centre)."""
    return df.groupBy(label_col).agg(*[F.avg(F.col(c)).alias(c) for c in cols])


def collect_centres(centres: DataFrame, label_col: str, cols: Sequence[str]) -> list[tuple[int, list[float]]]:
    """Centres as (label, coordinates), label order: one row per cluster."""
    rows = centres.orderBy(label_col).collect()
    return [(int(r[label_col]), [float(r[c]) for c in cols]) for r in rows]


def nearest_centre(cols: Sequence[str], centres: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """struct(sq_distance, cluster_id) of the nearest centre; ties go to the smaller id."""
    x = [F.col(c) for c in cols]
    candidates = [
        F.struct(squared_distance(x, [F.lit(v) for v in coords]).alias("sq_distance"),
                 F.lit(label).cast("int").alias("cluster_id"))
        for label, coords in centres
    ]
    return candidates[0] if len(candidates) == 1 else F.least(*candidates)


def assign_nearest(df: DataFrame, cols: Sequence[str], centres: Sequence[tuple[int, Sequence[float]]]) -> DataFrame:
    """Add cluster_id and sq_distance of each row's nearest centre."""
    best = nearest_centre(cols, centres)
    return df.withColumn("_best", best).select(
        *df.columns, F.col("_best.cluster_id").alias("cluster_id"), F.col("_best.sq_distance").alias("sq_distance")
    )


def own_centre_cost(df: DataFrame, label_col: str, cols: Sequence[str]) -> DataFrame:
    """One row: cost (squared distances to each row's own label centre), rows, clusters.

    The centre table has one row per label and is joined back on the label,
    so the planner broadcasts it when it is small and shuffles otherwise.
    """
    centres = label_centres(df, label_col, cols).select(label_col, *[F.col(c).alias(f"_c_{c}") for c in cols])
    joined = df.join(centres, label_col)
    d = squared_distance([F.col(c) for c in cols], [F.col(f"_c_{c}") for c in cols])
    return joined.agg(
        F.sum(d).alias("cost"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(label_col).cast("int").alias("clusters"),
    )


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack columns into an MLlib vector; rows with NULL or NaN features are skipped."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip").transform(df)


def silhouette(df: DataFrame, label_col: str, cols: Sequence[str] | None = None,
               features_col: str = "features") -> float | None:
    """Mean silhouette on squared Euclidean distance; None when fewer than two clusters have rows.

    A row alone in its cluster scores 0.
    """
    data = assemble(df, cols, features_col) if cols is not None else df
    clusters = data.select(label_col).distinct().limit(2).count()
    if clusters < 2:
        return None
    evaluator = ClusteringEvaluator(featuresCol=features_col, predictionCol=label_col, metricName="silhouette",
                                    distanceMeasure="squaredEuclidean")
    return float(evaluator.evaluate(data.withColumn(label_col, F.col(label_col).cast("double"))))


def cluster_sizes(assigned: DataFrame, label_col: str = "cluster_id") -> DataFrame:
    """Members per non-empty cluster (at most one row per cluster)."""
    return assigned.groupBy(label_col).agg(F.count(F.lit(1)).cast("bigint").alias("size"))


def cluster_size_range(assigned: DataFrame, label_col: str = "cluster_id") -> tuple[int, int]:
    """Smallest and largest non-empty cluster, from one aggregate over the cluster sizes."""
    row = cluster_sizes(assigned, label_col).agg(F.min("size"), F.max("size")).first()
    return int(row[0]), int(row[1])


def fit_kmeans(df: DataFrame, k: int, seed: int, features_col: str = "features", max_iter: int = 20,
               tol: float = 1e-4) -> KMeansModel:
    """MLlib k-means with Euclidean distance and the parallel k-means++ start."""
    return KMeans(featuresCol=features_col, predictionCol="cluster_id", k=k, seed=seed, maxIter=max_iter,
                  tol=tol).fit(df)


def _partial_sums(centres: np.ndarray):
    """mapInPandas body: per partition, each centre's row count, coordinate sums and cost."""

    def run(batches):
        k, dim = centres.shape
        count = np.zeros(k, dtype=np.int64)
        sums = np.zeros((k, dim))
        cost = np.zeros(k)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["v"].to_numpy()).astype(float)
            d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
            nearest = d.argmin(axis=1)
            count += np.bincount(nearest, minlength=k)
            np.add.at(sums, nearest, x)
            cost += np.bincount(nearest, weights=d[np.arange(len(x)), nearest], minlength=k)
        yield pd.DataFrame({"idx": np.arange(k), "n": count, "sums": list(sums), "cost": cost})

    return run


def _round_stats(vectors: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One distributed pass: counts, coordinate sums and within-costs per centre index."""
    partial = vectors.mapInPandas(_partial_sums(centres), "idx int, n long, sums array<double>, cost double")
    dims = centres.shape[1]
    totals = partial.groupBy("idx").agg(
        F.sum("n").alias("n"), F.sum("cost").alias("cost"),
        *[F.sum(F.col("sums")[j]).alias(f"s{j}") for j in range(dims)],
    ).collect()
    k = centres.shape[0]
    count, cost, sums = np.zeros(k, dtype=np.int64), np.zeros(k), np.zeros((k, dims))
    for r in totals:
        i = int(r["idx"])
        count[i], cost[i] = int(r["n"]), float(r["cost"])
        sums[i] = [float(r[f"s{j}"]) for j in range(dims)]
    return count, sums, cost


def lloyd(df: DataFrame, cols: Sequence[str], start: Sequence[tuple[int, Sequence[float]]], max_rounds: int = 20,
          tol: float = 1e-4) -> tuple[list[tuple[int, list[float]]], dict[int, int], dict[int, float], int]:
    """Lloyd's algorithm from fixed centres.

    Each round is one distributed pass: every task assigns its rows to the
    nearest centre (ties to the smaller index) with NumPy and emits, per
    centre, a count, coordinate sums and cost -- at most k rows per task,
    summed by an aggregate.  A centre that receives no rows stays put.  The
    loop stops after ``max_rounds`` rounds or once no centre moved more than
    ``tol``.  Returns the final centres, their sizes and within-costs under
    the final assignment, and the number of rounds run.
    """
    labels = [label for label, _ in start]
    centres = np.array([list(coords) for _, coords in start], dtype=float)
    vectors = df.select(F.array(*[F.col(c).cast("double") for c in cols]).alias("v"))
    rounds = 0
    for _ in range(max_rounds):
        rounds += 1
        count, sums, _cost = _round_stats(vectors, centres)
        moved_to = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
        shift = np.sqrt(((moved_to - centres) ** 2).sum(axis=1)).max() if len(centres) else 0.0
        centres = moved_to
        if shift <= tol:
            break
    count, _sums, cost = _round_stats(vectors, centres)
    final = [(label, [float(v) for v in centres[i]]) for i, label in enumerate(labels)]
    sizes = {label: int(count[i]) for i, label in enumerate(labels)}
    costs = {label: float(cost[i]) for i, label in enumerate(labels)}
    return final, sizes, costs, rounds


def centre_table(spark, centres: Sequence[tuple[int, Sequence[float]]], sizes: dict[int, int],
                 costs: dict[int, float] | None = None) -> DataFrame:
    """A small DataFrame of centres: cluster_id, size, [within_cost], centre."""
    fields = [StructField("cluster_id", IntegerType(), False), StructField("size", LongType(), False)]
    if costs is not None:
        fields.append(StructField("within_cost", DoubleType(), True))
    fields.append(StructField("centre", ArrayType(DoubleType(), False), False))
    rows = []
    for label, coords in centres:
        row = [int(label), int(sizes.get(label, 0))]
        if costs is not None:
            row.append(float(costs.get(label, 0.0)))
        row.append([float(v) for v in coords])
        rows.append(tuple(row))
    return spark.createDataFrame(rows, StructType(fields))
