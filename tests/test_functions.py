"""Hand-built edge cases for the column functions and small operators."""

import math

from pyspark.sql import Row
from pyspark.sql import functions as F

from marquee.functions import (
    content_density,
    cosine_distance,
    decade,
    in_decade_range,
    length_bucket,
    parse_show_key,
    popularity_bucket,
    rating_band,
    rounded_rating,
    vote_quality,
)
from marquee.operators.ordering import first_per_key, global_rank, top_k
from marquee.operators.profile import describe_numeric, null_profile
from marquee.operators.ranking import genre_match, search_filter


def test_parse_show_key(spark):
    keys = [" 7 ", "x", "1.5", "12a", "N/A", "-", "", "007", "+5", "99999999999999999999", "9223372036854775807"]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select(parse_show_key("k").alias("v")).collect()
    assert [r.v for r in rows] == [7, None, None, None, None, None, None, 7, None, None, 9223372036854775807]


def test_decade_and_range(spark):
    df = spark.createDataFrame([("1899-05-01",), ("1900-01-01",), ("2029-12-31",), ("2030-01-01",), (None,)],
                               "d string").select(F.col("d").cast("date").alias("d"))
    out = df.select(decade("d").alias("dec")).select("dec", in_decade_range("dec").alias("keep")).collect()
    assert [(r.dec, r.keep) for r in out] == [(1890, False), (1900, True), (2020, True), (2030, False), (None, True)]


def test_derived_scores(spark):
    df = spark.createDataFrame([(s,) for s in [0, 1, 2, 3, 4, 7, 8]], "s int")
    assert [r[0] for r in df.select(length_bucket("s")).collect()] == [2, 1, 2, 2, 3, 3, 4]
    row = spark.createDataFrame([(8.0, 100, 24, 2, 0)], "a double, v int, e int, s int, z int").select(
        vote_quality("a", "v").alias("q"), content_density("e", "s").alias("c1"), content_density("e", "z").alias("c0")
    ).first()
    assert (row.q, row.c1, row.c0) == (4.0, 12.0, 0.0)
    pops = spark.createDataFrame([(p,) for p in [49.9, 50.0, 199.9, 200.0]], "p double")
    assert [r[0] for r in pops.select(popularity_bucket("p")).collect()] == [1, 2, 2, 3]


def test_rating_display(spark):
    df = spark.createDataFrame([(7.25,), (6.45,), (4.99,), (None,)], "r double")
    out = df.select(rounded_rating("r").alias("x")).select("x", rating_band("x").alias("b")).collect()
    assert [(r.x, r.b) for r in out] == [(7.3, "high"), (6.5, "middle"), (5.0, "middle"), (None, "low")]


def test_cosine_distance(spark):
    df = spark.createDataFrame([(2.0, 0.0), (0.0, 1.0), (-1.0, 0.0), (0.0, 0.0)], "x double, y double")
    d = cosine_distance([F.lit(1.0), F.lit(0.0)], [F.col("x"), F.col("y")])
    got = [r[0] for r in df.select(d).collect()]
    assert [round(v, 12) for v in got] == [0.0, 1.0, 2.0, 1.0]


def test_null_profile_counts_nulls_only(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, ""), (float("nan"), None), (None, " ")], "p double, s string")
    row = null_profile(df).first()
    assert (row.p, row.s) == (2, 1)


def test_describe_numeric(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None), (None, 5)], "a double, b int")
    rows = {r.measure: r for r in describe_numeric(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 2 and rows["a"].mean == 2.0 and math.isclose(rows["a"].stddev, math.sqrt(2))
    assert rows["b"]["count"] == 1 and rows["b"].stddev is None and rows["b"]["min"] == 5.0


def test_first_per_key_prefers_latest_then_popular(spark):
    rows = [
        Row(k=1, ts=2, pop=1.0, name="b"),
        Row(k=1, ts=2, pop=5.0, name="z"),
        Row(k=1, ts=1, pop=9.0, name="a"),
        Row(k=2, ts=None, pop=1.0, name="late"),
        Row(k=2, ts=0, pop=0.0, name="x"),
    ]
    df = spark.createDataFrame(rows)
    out = first_per_key(df, ["k"], [("ts", "desc"), ("pop", "desc"), ("name", "asc")]).orderBy("k").collect()
    assert [(r.k, r.name) for r in out] == [(1, "z"), (2, "x")]


def test_global_rank_is_dense_and_ordered(spark):
    values = [f"n{i:04d}" for i in range(500)] + ["É", "a", ""]
    df = spark.createDataFrame([(v,) for v in values], "name string")
    ranked = global_rank(df, [("name", "asc")], partitions=7).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(values) + 1))
    names = [r.name for r in ranked]
    assert names == sorted(values, key=lambda s: s.encode("utf-8"))


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None), (4, 7.0)], "show_id long, vote_quality double")
    out = top_k(df, [("vote_quality", "desc"), ("show_id", "asc")], 3).collect()
    assert [(r["rank"], r.show_id) for r in out] == [(1, 4), (2, 1), (3, 2)]


def test_genre_match_substring_and_exact(spark):
    df = spark.createDataFrame([("Comedy, Musical",), (None,), ("Music",)], "g string")
    sub = [r[0] for r in df.select(genre_match("g", "Music")).collect()]
    exact = [r[0] for r in df.select(genre_match("g", "Music", exact=True)).collect()]
    assert sub == [True, False, True] and exact == [False, False, True]


def test_search_min_rating_zero_keeps_missing_ratings(spark):
    df = spark.createDataFrame([(1, None, 20), (2, 0.7, 20), (3, 0.4, 20), (4, 9.0, 9)],
                               "show_id long, vote_average double, vote_count int")
    kept = lambda r: sorted(x.show_id for x in search_filter(df, min_rating=r).collect())
    assert kept(0) == [1, 2, 3]
    assert kept(0.5) == [2]


def test_narrow_record_choice_equals_full_choice(spark):
    from marquee.operators.records import current_records, current_records_without
    from marquee.sources.schemas import SHOWS
    import datetime as dt

    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    # Made-up records: ties on (updated_at, popularity, name) decided by overview, copies, late rows.
    rows = [
        ("1", "A", "b-text", 5.0, 1, 1, 30, 0, 1, 1, t2),
        ("1", "A", "a-text", 5.0, 9, 9, 30, 0, 1, 1, t2),
        ("1", "A", None, 5.0, 0, 0, 30, 0, 1, 1, t2),
        ("2", "B", "x", 1.0, 2, 2, 20, 0, 1, 1, t1),
        ("2", "B", "x", 1.0, 2, 2, 20, 0, 1, 1, t1),
        (" 2", "B", "y", 1.0, 2, 2, 20, 0, 1, 1, t1),
        ("3", "C", "late", 9.0, 3, 3, 10, 0, 1, 1, t1),
        ("3", "C", "new", 1.0, 4, 4, 10, 0, 1, 1, t2),
        ("x", "D", "bad key", 1.0, 1, 1, 1, 0, 1, 1, t1),
    ]
    df = spark.createDataFrame(rows, SHOWS)
    full = current_records(df).drop("overview")
    narrow = current_records_without(df, "overview")
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, narrow.collect()))
    seasons = {r.show_id: r.number_of_seasons for r in narrow.collect()}
    assert seasons == {1: 9, 2: 2, 3: 4}


def test_value_counts_and_preview(spark):
    from marquee.operators.profile import preview, value_counts

    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,), (None,), ("c",)], "g string")
    rows = [(r["rank"], r.g, r["count"]) for r in value_counts(df, "g").collect()]
    assert sorted(rows) == [(1, None, 2), (2, "a", 2), (3, "b", 1), (4, "c", 1)]
    top = [(r["rank"], r.g) for r in value_counts(df, "g", n=2).collect()]
    assert top == [(1, None), (2, "a")]
    assert [r.g for r in preview(df.filter("g is not null"), [("g", "asc")], 2).collect()] == ["a", "a"]


def test_csv_scan_infers_or_declares(spark, scratch):
    from marquee.sources.sinks import csv_scan, parquet_overwrite

    # Made-up rows for the test.
    df = spark.createDataFrame([(1, 'x, "y"'), (2, None)], "id int, label string")
    df.coalesce(1).write.option("header", True).option("escape", '"').csv(f"{scratch}/csv")
    inferred = csv_scan(spark, f"{scratch}/csv")
    assert dict(inferred.dtypes)["id"] == "int"
    declared = csv_scan(spark, f"{scratch}/csv", df.schema)
    assert sorted(map(tuple, declared.collect()), key=lambda t: t[0]) == [(1, 'x, "y"'), (2, None)]
    parquet_overwrite(declared, f"{scratch}/pq", partition_by=["id"])
    parquet_overwrite(declared.filter("id = 1"), f"{scratch}/pq", replace=True)
    assert spark.read.parquet(f"{scratch}/pq").count() == 1


def test_key_with_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("7\n",), ("\n7",), (" 7 ",)], "k string").select(parse_show_key("k").alias("v")).collect()
    assert [r.v for r in rows] == [None, None, 7]


def test_weighted_deviation_of_large_close_values(spark):
    from marquee.operators.profile import describe_numeric, describe_weighted

    rows = spark.createDataFrame([(1e6 + i / 1000, i % 3 + 1, None) for i in range(10)], "x double, w long, y double")
    repeated = rows.selectExpr("x", "y", "explode(sequence(1, w)) AS i")
    got, want = (df.orderBy("measure").collect() for df in (
        describe_weighted(rows, ["x", "y"]), describe_numeric(repeated, ["x", "y"])))
    assert abs(got[0]["stddev"] / want[0]["stddev"] - 1) < 1e-6 and got[0]["count"] == want[0]["count"]
    assert got[1] == want[1]
