"""Genres learned from words, checked on made-up synopses whose words tell the genre."""

import random

from marquee.plans.genre_suggestions import (
    fit_genre_model,
    run_suggest_genres,
    save_genre_model,
    saved_genre_model,
    shows_with_genres,
    suggest_genres,
)

LABELS = ["Drama", "Comedy", "Western"]
TELLING = {"Drama": "tears farewell letter", "Comedy": "prank laughter clown", "Western": "saloon sheriff horse"}
SCHEMA = "show_id long, name string, overview string, genres array<string>"


def made_up_shows(first, n, telling=True):
    rng = random.Random(first)
    rows = []
    for i in range(first, first + n):
        genre = rng.choices(LABELS, (5, 3, 2))[0]
        words = rng.choices("one two three four five six seven eight nine ten".split(), k=8)
        words += rng.sample(TELLING[genre].split(), 2) if telling else []
        rows.append((i, f"Show {i}", " ".join(words), [genre]))
    return rows


def test_telling_words_name_the_genre(spark, scratch):
    model = fit_genre_model(spark.createDataFrame(made_up_shows(0, 600), SCHEMA), LABELS)
    save_genre_model(spark, model, f"{scratch}/model")
    new = spark.createDataFrame(made_up_shows(5000, 200) + [(1, None, None, []), (2, "", "", [])], SCHEMA)
    rows = suggest_genres(new, saved_genre_model(spark, f"{scratch}/model")).collect()
    assert len(rows) == 202 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.genre_name in r.genres for r in rows) >= 190
    assert {(r.show_id, r.genre_name, r.score) for r in rows} == {
        (r.show_id, r.genre_name, r.score) for r in suggest_genres(new, model).collect()}


def test_words_that_tell_nothing_give_the_commonest_genre(spark):
    model = fit_genre_model(spark.createDataFrame(made_up_shows(0, 600, telling=False), SCHEMA), LABELS)
    new = made_up_shows(5000, 400, telling=False)
    rows = suggest_genres(spark.createDataFrame(new, SCHEMA), model).collect()
    hits = sum(r.genre_name in r.genres for r in rows) / len(rows)
    assert hits >= 0.95 * sum(r[3] == ["Drama"] for r in new) / len(new)
    assert abs(sum(r.score for r in rows) / len(rows) - hits) < 0.15


def test_nothing_to_learn_from(spark):
    assert fit_genre_model(spark.createDataFrame([(1, "a", "b", [])], SCHEMA), LABELS) is None
    assert fit_genre_model(spark.createDataFrame([(1, "a", "b", ["Unlisted"])], SCHEMA), LABELS) is None


def test_every_show_without_a_genre_gets_one(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    rows = run_suggest_genres(spark, source, f"{scratch}/run").collect()
    shows = shows_with_genres(spark, source).collect()
    assert sorted((r.show_id, r.held_out) for r in rows) == sorted(
        (s.show_id, bool(s.genres)) for s in shows if not s.genres or s.show_id % 10 == 0)
    genres = {s.show_id: s.genres for s in shows}
    held_out = [r.genre_name in genres[r.show_id] for r in rows if r.held_out]
    report = spark.read.parquet(f"{scratch}/run/held_out_report").first()
    assert report.shows == len(held_out) and abs(report.hit_share - sum(held_out) / len(held_out)) < 1e-9
