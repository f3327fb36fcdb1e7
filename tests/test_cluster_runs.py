"""Placing rows in a finished clustering, and how far two clusterings agree."""

import math
from collections import Counter
from itertools import combinations

import numpy as np

from marquee.plans.cluster_runs import cluster_agreement, clustering_drift_query, feature_drift, tune_and_cluster
from marquee.plans.clustering import (
    cluster_features,
    cluster_profile,
    place_in_clusters,
    read_run_log,
    saved_cluster_run,
)
from marquee.operators.features import genre_columns
from marquee.plans.cleaning import load_clean_catalog
from marquee.plans.features import build_features


def test_rows_are_placed_in_the_nearest_saved_cluster(spark, data_root, scratch):
    catalog = load_clean_catalog(spark, f"{data_root}/sf0.001")
    labels = catalog.genre_labels()
    features = build_features(catalog, labels)
    known, new = features.filter("show_id % 3 > 0"), features.filter("show_id % 3 = 0")
    run = cluster_features(known, labels, f"{scratch}/run", k=5)
    placed = place_in_clusters(new, run)
    rows = {r.show_id: r for r in placed.collect()}
    centres = {r.cluster_id: r.centre for r in run.centres.collect()}
    scaling = run.scaling.orderBy("position").collect()
    assert len(scaling) == 23 and placed.count() == new.count()
    for show in new.collect():
        z = np.array([(show[s.feature] - s["mean"]) / s.deviation if s.deviation else 0.0 for s in scaling])
        distances = {i: float(np.linalg.norm(z - np.array(c))) for i, c in centres.items()}
        row = rows[show.show_id]
        assert math.isclose(distances[row.cluster_id], min(distances.values()), abs_tol=1e-9)
        assert row.centre == centres[row.cluster_id]
    # Rows that were fitted go where the fit put them.
    again = {(r.show_id, r.vote_count, r.cluster_id) for r in place_in_clusters(known, run).collect()}
    assert again == {(r.show_id, r.vote_count, r.cluster_id) for r in run.clustered.collect()}


def test_agreement_equals_counting_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [tuple(int(v) for v in r) for r in rng.integers(0, 3, (40, 2))]
    rows = [(a, b, (a + 1) % 3) for a, b in rows]
    got = {(r.seed_a, r.seed_b): r.agreement
           for r in cluster_agreement(spark.createDataFrame(rows, "3_1 int, 3_2 int, 3_3 int"), [3], [1, 2, 3]).collect()}
    for i, j in combinations(range(3), 2):
        pairs = list(combinations(rows, 2))
        same_i, same_j = ([p[c] == q[c] for p, q in pairs] for c in (i, j))
        expected = sum(same_i) * sum(same_j) / len(pairs)
        both = sum(a and b for a, b in zip(same_i, same_j))
        index = (both - expected) / ((sum(same_i) + sum(same_j)) / 2 - expected)
        assert math.isclose(got[i + 1, j + 1], index, abs_tol=1e-12)
    assert got[1, 3] == 1


def drift_of(old, new):
    values = sorted(set(old) | set(new))
    shares = [((old.count(v) + 1) / (len(old) + len(values)), (new.count(v) + 1) / (len(new) + len(values))) for v in values]
    return sum((p - q) * math.log(p / q) for p, q in shares)


def test_drift_equals_counting_values(spark):
    old = [(0, 1990, 7), (0, 2000, 7), (1, 2000, 7), (1, 2000, 7), (0, 1980, 7)]
    new = [(1, 2010, 7), (1, 2000, 7), (1, 2010, 7)]
    cols = ["flag", "decade", "constant"]
    a, b = (spark.createDataFrame(rows, "flag int, decade int, constant int") for rows in (old, new))
    got = {r.feature: r for r in feature_drift(a, b, cols).collect()}
    swapped = {r.feature: r.drift for r in feature_drift(b, a, cols).collect()}
    for i, c in enumerate(cols):
        left, right = [r[i] for r in old], [r[i] for r in new]
        assert math.isclose(got[c].drift, drift_of(left, right), abs_tol=1e-12)
        assert math.isclose(got[c].drift, swapped[c], abs_tol=1e-12)
        assert math.isclose(got[c].established_mean, np.mean(left)) and math.isclose(got[c].new_mean, np.mean(right))
    assert got["constant"].drift == 0


def test_drift_without_rows(spark):
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    (row,) = feature_drift(rows, rows.limit(0), ["x"]).collect()
    assert row.established_mean == 1.5 and row.new_mean is None and row.drift == 0
    (row,) = feature_drift(rows.limit(0), rows.limit(0), ["x"]).collect()
    assert row.established_mean is None and row.new_mean is None and row.drift == 0


def test_drift_covers_every_clustering_feature(spark, data_root):
    rows = clustering_drift_query(spark, f"{data_root}/sf0.001").collect()
    assert len({r.feature for r in rows}) == len(rows) == 23 and all(r.drift >= 0 for r in rows)


def test_profile_equals_plain_means(spark):
    labels = ["Drama", "Comedy", "News", "Western"]
    rows = [(i % 3, float(i), i / 7, 1990 + i % 4 * 10, int(i % 2 == 0), 1, 0, int(i % 5 == 0)) for i in range(31)]
    rows.append((2, 1.0, None, 2000, 0, 0, 0, 0))
    clustered = spark.createDataFrame(rows, ", ".join(
        ["cluster_id int, popularity double, vote_quality double, decade int"] + [f"`{f}` int" for f in genre_columns(labels)]))
    got = cluster_profile(clustered, labels).collect()
    assert len(got) == 3
    for r in got:
        own = [x for x in rows if x[0] == r.cluster_id]
        shares = {label: np.mean([x[4 + i] for x in own]) for i, label in enumerate(labels)}
        top = [label for label in sorted(labels, key=lambda g: (-shares[g], labels.index(g))) if shares[label] > 0][:3]
        assert r["size"] == len(own) and math.isclose(r.mean_popularity, np.mean([x[1] for x in own]))
        assert math.isclose(r.mean_vote_quality, np.mean([x[2] for x in own if x[2] is not None]))
        assert math.isclose(r.mean_decade, np.mean([x[3] for x in own]))
        assert r.top_genres == top and np.allclose(r.top_genre_shares, [shares[g] for g in top])


def test_tuned_clustering_uses_the_best_run(spark, data_root, scratch):
    report = tune_and_cluster(spark, f"{data_root}/sf0.001", f"{scratch}/tuned").first()
    log = read_run_log(spark, f"{scratch}/tuned/results_csv").collect()
    fit_for_use = [r for r in log if r.min_cluster_size > 1] or log
    best = max(fit_for_use, key=lambda r: (r.silhouette, -r.k, -r.seed))
    assert len(log) == 18 and (report.k, report.seed, report.sweep_silhouette) == (best.k, best.seed, best.silhouette)
    saved = saved_cluster_run(spark, f"{scratch}/tuned")
    sizes = Counter(r.cluster_id for r in saved.clustered.collect())
    assert (report.clusters, report.nb_series) == (len(sizes), sum(sizes.values()))
    assert (report.min_cluster_size, report.max_cluster_size) == (min(sizes.values()), max(sizes.values()))
    assert report.silhouette == round(saved.silhouette, 4) and report.cout == round(saved.cost, 2)
