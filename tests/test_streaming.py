"""Streaming jobs end where the batch jobs end, across batches, restarts and replays."""

import os
import shutil

from pyspark.sql import functions as F

from marquee.operators.profile import null_profile
from marquee.operators.records import bad_key_records, current_records
from marquee.plans.catalog import serving_catalog
from marquee.plans.cleaning import build_clean_catalog, clean_rows
from marquee.sources.tables import load_catalog
from marquee.streaming.catalog_stream import (
    catalog_changes_since,
    clean_catalog_stream_query,
    run_clean_catalog_stream,
    run_serving_catalog_stream,
    serving_catalog_stream_query,
)
from marquee.streaming.changelog import ChangeLog, quarantine_table
from marquee.streaming.null_profile import run_null_profile_stream, shows_null_profile_stream_query
from marquee.streaming.upsert import run_show_upsert, show_upsert_stream_query
from tests.oracle import normalized


def _stage_in_parts(spark, shows, folder, parts=4):
    """Write the show records as several files, in shuffled order, to arrive batch by batch."""
    shuffled = shows.withColumn("_part", F.pmod(F.xxhash64(*shows.columns), F.lit(parts)))
    for i in range(parts):
        shuffled.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def _arrive(spark, part_dir, source, name):
    files = [f for f in os.listdir(part_dir) if f.endswith(".parquet")]
    os.makedirs(source, exist_ok=True)
    for f in files:
        os.link(os.path.join(part_dir, f), os.path.join(source, f"{name}-{f}"))


def _same(a, b):
    assert normalized(tuple(r) for r in a.collect()) == normalized(tuple(r) for r in b.collect())


def test_upsert_survives_restart_and_replays(spark, data_root, scratch):
    tables = load_catalog(spark, f"{data_root}/odd")
    parts = _stage_in_parts(spark, tables.shows, f"{scratch}/parts")
    source, target = f"{scratch}/incoming", f"{scratch}/target"
    _arrive(spark, parts[0], source, "a")
    _arrive(spark, parts[1], source, "b")
    run_show_upsert(spark, source, target, max_files_per_trigger=1)
    # restart from the saved progress with the remaining records, one part seen twice
    _arrive(spark, parts[2], source, "c")
    _arrive(spark, parts[3], source, "d")
    _arrive(spark, parts[1], source, "b-again")
    final = run_show_upsert(spark, source, target, max_files_per_trigger=1, snapshot_every=2)
    assert os.path.isdir(f"{target}/snapshots")
    _same(final, current_records(tables.shows))


def test_catalog_streams_match_batch(spark, data_root, scratch):
    tables = load_catalog(spark, f"{data_root}/odd")
    parts = _stage_in_parts(spark, tables.shows, f"{scratch}/parts", parts=3)
    source = f"{scratch}/incoming"
    for i, p in enumerate(parts):
        _arrive(spark, p, source, f"p{i}")
    clean = run_clean_catalog_stream(spark, source, tables, f"{scratch}/clean", max_files_per_trigger=1,
                                     snapshot_every=2)
    _same(clean, clean_rows(build_clean_catalog(tables)))
    _same(quarantine_table(spark, ChangeLog(f"{scratch}/clean")), bad_key_records(tables.shows))
    serving = run_serving_catalog_stream(spark, source, tables, f"{scratch}/serving", max_files_per_trigger=2)
    _same(serving, serving_catalog(build_clean_catalog(tables)))


def test_null_profile_stream_counts_every_record_once(spark, data_root, scratch):
    tables = load_catalog(spark, f"{data_root}/odd")
    parts = _stage_in_parts(spark, tables.shows, f"{scratch}/parts", parts=3)
    source, target = f"{scratch}/incoming", f"{scratch}/profile"
    _arrive(spark, parts[0], source, "a")
    run_null_profile_stream(spark, source, target, max_files_per_trigger=1)
    _arrive(spark, parts[1], source, "b")
    _arrive(spark, parts[2], source, "c")
    final = run_null_profile_stream(spark, source, target, max_files_per_trigger=1)
    _same(final, null_profile(tables.shows))


def test_streams_read_a_table_of_part_files(spark, data_root, scratch):
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    for name in os.listdir(f"{data_root}/odd"):
        if name != "shows.parquet":  # the content only: the tables may be read-only
            shutil.copyfile(f"{data_root}/odd/{name}", f"{folder}/{name}")
    shows = spark.read.parquet(f"{data_root}/odd/shows.parquet")
    shows.repartition(3).write.parquet(f"{folder}/shows.parquet")
    tables = load_catalog(spark, folder)
    catalog = build_clean_catalog(tables)
    expected = {
        show_upsert_stream_query: current_records(tables.shows),
        shows_null_profile_stream_query: null_profile(tables.shows),
        clean_catalog_stream_query: clean_rows(catalog),
        serving_catalog_stream_query: serving_catalog(catalog),
    }
    for query, rows in expected.items():
        _same(query(spark, folder), rows)


def test_changes_bring_an_older_catalog_up_to_date(spark, data_root, scratch):
    tables = load_catalog(spark, f"{data_root}/odd")
    parts = _stage_in_parts(spark, tables.shows, f"{scratch}/parts", parts=3)
    # Made up for the test: a last batch in which a served show turns into one for adults.
    leaving = serving_catalog(build_clean_catalog(tables)).select(F.min("show_id")).first()[0]
    last = current_records(tables.shows).filter(F.col("show_id") == leaving).withColumn("adult", F.lit(1)).withColumn(
        "updated_at", F.lit("2099-01-01").cast("timestamp")).withColumn("show_id", F.col("show_id").cast("string"))
    last.select(*tables.shows.columns).coalesce(1).write.parquet(f"{scratch}/parts/last")
    source, target, after = f"{scratch}/incoming", f"{scratch}/serving", []
    for i, part in enumerate([*parts, f"{scratch}/parts/last"]):
        _arrive(spark, part, source, f"p{i}")
        rows = run_serving_catalog_stream(spark, source, tables, target, snapshot_every=2)
        after.append(normalized(tuple(r) for r in rows.collect()))
    for batch, older in enumerate(after):
        changes = catalog_changes_since(spark, target, batch).collect()
        listed = {r.show_id for r in changes}
        kept = normalized(row for row in older.elements() if row[0] not in listed)
        assert kept + normalized(tuple(r)[1:] for r in changes if r.change == "upsert") == after[-1]
        assert [r.show_id for r in changes if r.change == "delete"].count(leaving) == (leaving in {
            row[0] for row in older.elements()})
