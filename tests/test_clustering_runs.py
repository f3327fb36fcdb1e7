"""Clustering jobs report their figures, can replace an earlier run, and serve requests from a saved one."""

import numpy as np

from marquee.plans import clustering
from marquee.plans.cleaning import load_clean_catalog
from marquee.plans.clustering import (
    best_run,
    read_run_log,
    run_cluster_catalog,
    run_kmeans_sweep,
    sweep_input,
)
from marquee.plans.features import build_features


def test_rows_lie_in_their_nearest_cluster(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    run = run_cluster_catalog(spark, folder, f"{scratch}/run", k=5, seed=2)
    centres = {r.cluster_id: np.array(r.centre) for r in run.centres.collect()}
    own = {(r.show_id, r.vote_count): r.cluster_id for r in run.clustered.collect()}
    catalog = load_clean_catalog(spark, folder)
    labels = catalog.genre_labels()
    data = clustering.scaled_features(build_features(catalog, labels), clustering.clustering_features(labels))
    for r in data.select("show_id", "vote_count", "features").collect():
        away = {i: ((c - r.features.toArray()) ** 2).sum() for i, c in centres.items()}
        assert away[own[r.show_id, r.vote_count]] <= min(away.values()) + 1e-9


def test_sweep_writes_its_best_run(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(clustering.kmeans_sweep, "__defaults__", ([2, 3], [42], *clustering.kmeans_sweep.__defaults__[2:]))
    for replace in (False, True):
        log = run_kmeans_sweep(spark, f"{data_root}/sf0.001", f"{scratch}/sweep", replace)
    assert log.count() == 2
    assert read_run_log(spark, f"{scratch}/sweep/best_run_csv").collect() == best_run(log).collect()


def test_sweep_keeps_only_what_fits_need(spark, data_root):
    _, data = sweep_input(spark, f"{data_root}/sf0.001")
    data.unpersist()
    assert data.columns == ["show_id", "vote_average", "vote_count", "features"]
