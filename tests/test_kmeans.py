"""K-means operators on separated blobs and small exact cases."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.operators.kmeans import (
    assign_nearest,
    collect_centres,
    fit_kmeans,
    assemble,
    label_centres,
    lloyd,
    own_centre_cost,
    silhouette,
    standardize,
)


def test_silhouette_small_example(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 0), (10.0, 1), (11.0, 1), (40.0, 2)], "x double, label int")
    assert silhouette(df, "label", ["x"]) == pytest.approx(0.791960, abs=1e-6)


def test_silhouette_single_cluster_is_null(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 0)], "x double, label int")
    assert silhouette(df, "label", ["x"]) is None


def _blobs(spark, per=60, seed=1):
    rng = random.Random(seed)
    centres = [(0.0, 0.0), (10.0, 10.0), (-10.0, 10.0)]
    rows = [(i * 1000 + j, c, cx + rng.gauss(0, 0.5), cy + rng.gauss(0, 0.5))
            for i, (cx, cy) in enumerate(centres) for j, c in enumerate([i] * per)]
    return spark.createDataFrame(rows, "id long, truth int, x double, y double")


def test_lloyd_recovers_blobs_and_sizes_sum(spark):
    df = _blobs(spark)
    start = [(0, [1.0, 1.0]), (1, [8.0, 8.0]), (2, [-8.0, 8.0]), (3, [100.0, 100.0])]
    final, sizes, costs, rounds = lloyd(df, ["x", "y"], start)
    assert sizes == {0: 60, 1: 60, 2: 60, 3: 0}
    assert final[3][1] == [100.0, 100.0]  # a centre without rows stays
    assigned = assign_nearest(df, ["x", "y"], final)
    recomputed = assigned.groupBy("cluster_id").agg(F.sum("sq_distance").alias("c")).collect()
    for r in recomputed:
        assert costs[r.cluster_id] == pytest.approx(r.c)


def test_assign_nearest_ties_to_smaller_label(spark):
    df = spark.createDataFrame([(0.0,)], "x double")
    out = assign_nearest(df, ["x"], [(2, [1.0]), (5, [-1.0])]).first()
    assert (out.cluster_id, out.sq_distance) == (2, 1.0)


def test_own_centre_cost_matches_recomputation(spark):
    df = _blobs(spark).withColumn("label", F.col("truth"))
    cost = own_centre_cost(df, "label", ["x", "y"]).first()
    centres = collect_centres(label_centres(df, "label", ["x", "y"]), "label", ["x", "y"])
    by_label = dict(centres)
    expected = sum((r.x - by_label[r.label][0]) ** 2 + (r.y - by_label[r.label][1]) ** 2 for r in df.collect())
    assert cost.cost == pytest.approx(expected) and cost.rows == 180 and cost.clusters == 3


def test_standardize_constant_column_is_zero(spark):
    df = spark.createDataFrame([(1, 3.0, 1.0), (2, 5.0, 1.0)], "show_id long, a double, b double")
    rows = standardize(df, ["a", "b"]).orderBy("show_id").collect()
    assert [(r.a, r.b) for r in rows] == [(pytest.approx(-0.7071067811865475), 0.0), (pytest.approx(0.7071067811865475), 0.0)]


def test_fit_kmeans_separates_blobs(spark):
    df = assemble(_blobs(spark), ["x", "y"])
    assigned = fit_kmeans(df, k=3, seed=456).transform(df)
    pairs = assigned.select("truth", "cluster_id").distinct().count()
    assert pairs == 3
