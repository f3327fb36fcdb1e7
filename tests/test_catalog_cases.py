"""Hand-built catalogs for the documented edge behaviours of cleaning, features and ranking."""

import datetime as dt

import pytest

from marquee.functions.display import NO_GENRE_LABEL
from marquee.plans.catalog import serving_catalog
from marquee.plans.cleaning import build_clean_catalog, clean_rows
from marquee.plans.clustering import best_run, clustering_features
from marquee.plans.features import build_features, genre_multi_hot
from marquee.sources.schemas import CATALOG_SCHEMAS
from marquee.sources.tables import CatalogTables

GENRES = ["Drama", "Comedy", "Crime", "Documentary", "Animation", "Reality", "Thriller", "Music", "Musical",
          "Kids", "Family", "Mystery", "Romance", "Horror", "Sport", "History", "Science Fiction",
          "Talk & Variety", "News & Current Affairs", "Travel & Food"]


@pytest.fixture(scope="module")
def tables(spark):
    ts = dt.datetime(2025, 1, 1)
    # Made-up catalog rows for the test.
    shows = [
        ("1", "Alpha", "a", 10.0, 2, 20, 30, 0, 1, 1, ts),      # two genres, three networks
        ("2", "Beta", "b", 5.0, 1, 8, 45, 0, 1, 1, ts),         # voted, no air date
        ("3", "Gamma", "c", 7.0, 3, 30, 50, 0, 2, 2, ts),       # no genre row
        ("4", "Alpha", "d", 3.0, 1, 6, 20, 0, 1, 1, ts),        # namesake of Alpha
        ("5", "Delta", "e", 2.0, 1, 6, 20, 0, 1, 1, ts),        # 9 votes
        ("6", "Epsilon", "f", 2.5, 1, 6, 20, 0, 1, 1, ts),      # 10 votes
    ]
    votes = [(1, 8.0, 100), (2, 7.0, 50), (3, 6.0, 20), (4, 5.0, 30), (5, 5.0, 9), (6, 5.5, 10)]
    genres = [(1, 3), (1, 1), (2, 1), (4, 1), (5, 1), (6, 1)]
    networks = [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (4, 1), (5, 1), (6, 1)]
    air = [(1, 1, dt.date(2001, 5, 1)), (3, 1, dt.date(1995, 1, 1)), (4, 1, dt.date(2003, 1, 1)),
           (5, 1, dt.date(2004, 1, 1)), (6, 1, dt.date(2005, 1, 1)), (2, 0, dt.date(2010, 1, 1))]
    genre_types = [(1, "Drama"), (2, "Comedy"), (3, "Crime")]
    frames = {
        "shows": shows, "show_votes": votes, "genres": genres, "networks": networks, "air_dates": air,
        "network_types": [(1, "N1"), (2, "N2"), (3, "N3")],
        "genre_types": genre_types,
        "status_types": [(1, "Ended"), (2, "Running")], "show_types": [(1, "Scripted"), (2, "News")],
    }
    dfs = {name: spark.createDataFrame(rows, CATALOG_SCHEMAS[name]) for name, rows in frames.items()}
    return CatalogTables(**dfs)


def test_fan_out_and_single_catalog_row(tables):
    catalog = build_clean_catalog(tables)
    rows = clean_rows(catalog).filter("show_id = 1").collect()
    assert len(rows) == 6
    assert sorted({(r.genre_name, r.network_name) for r in rows}) == sorted(
        (g, n) for g in ("Crime", "Drama") for n in ("N1", "N2", "N3"))
    served = serving_catalog(catalog).filter("show_id = 1").collect()
    assert len(served) == 1 and served[0].genres == "Crime, Drama" and served[0].network == "N1"


def test_undated_show_trains_with_decade_zero(tables):
    catalog = build_clean_catalog(tables)
    feats = {r.show_id: r for r in build_features(catalog, ["Drama", "Comedy", "Crime"]).collect()}
    assert feats[2].decade == 0
    strict = {r.show_id for r in build_features(catalog, ["Drama", "Comedy", "Crime"], strict=True).collect()}
    assert 2 not in strict and 1 in strict
    served = {r.show_id: r for r in serving_catalog(catalog).collect()}
    assert served[2].decade is None


def test_genreless_show(tables):
    catalog = build_clean_catalog(tables)
    flags = genre_multi_hot(catalog, ["Drama", "Comedy", "Crime"]).filter("show_id = 3").first()
    assert (flags.genre_drama, flags.genre_comedy, flags.genre_crime) == (0, 0, 0)
    served = serving_catalog(catalog).filter("show_id = 3").first()
    assert served.genres == NO_GENRE_LABEL


def test_feature_lists():
    assert len(clustering_features(GENRES)) == 23
    assert len(clustering_features(GENRES, with_popularity=False)) == 22
    assert clustering_features(GENRES)[-3:] == ["decade", "serie_length", "popularity_cat"]


def test_best_run_with_minimum_cluster_size(spark):
    log = spark.createDataFrame(
        [("d", 3, 456, 1.0, 0.53, 10, 22, 1, 9), ("d", 15, 456, 1.0, 0.35, 10, 22, 21, 30),
         ("d", 15, 42, 1.0, 0.35, 10, 22, 21, 30)],
        "date string, k int, seed int, cout double, silhouette double, nb_series int, nb_features int, "
        "min_cluster_size int, max_cluster_size int")
    assert best_run(log).first().k == 3
    chosen = best_run(log, min_cluster_size=2).first()
    assert (chosen.k, chosen.seed) == (15, 42)
    assert best_run(log, min_cluster_size=100).count() == 0


def test_run_log_round_trip(spark, scratch):
    from marquee.plans.clustering import RUN_LOG_SCHEMA, read_run_log, write_run_log

    rows = [("2026-07-21 15:59", k, s, 1000.5 + k, 0.3 + s / 1000, 100, 22, 1, 90) for k in (5, 3) for s in (123, 42)]
    log = spark.createDataFrame(rows, RUN_LOG_SCHEMA)
    write_run_log(log, f"{scratch}/log")
    with pytest.raises(Exception):
        write_run_log(log, f"{scratch}/log")  # an existing log is kept unless replacing is asked for
    write_run_log(log, f"{scratch}/log", replace=True)
    back = read_run_log(spark, f"{scratch}/log").collect()
    assert [(r.k, r.seed) for r in back] == [(3, 42), (3, 123), (5, 42), (5, 123)]
    assert sorted(map(tuple, back)) == sorted(rows)


def test_repeated_votes_of_a_hot_show_collapse_before_the_join(spark, tables):
    copies = spark.range(50_000).selectExpr("1L AS show_id", "8.0D AS vote_average", "100 AS vote_count")
    hot = build_clean_catalog(tables.replace(show_votes=tables.show_votes.unionByName(copies)))
    for build in (serving_catalog, build_features):
        rows = build(hot)
        assert sorted(map(str, rows.collect())) == sorted(map(str, build(build_clean_catalog(tables)).collect()))
        plan = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
        votes = next(i for i, line in enumerate(plan) if "Aggregate" in line and "vote_average" in line and "vote_count" in line)
        assert any("Join Inner" in line for line in plan[:votes])
