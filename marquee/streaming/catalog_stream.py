"""Streaming maintenance of ``shows_clean`` and the serving catalog.

Show records arrive as a stream; the other eight tables are read whole.  For
every show whose current record changed in a batch, the batch recomputes
that show's rows only, joining the changed records with the fixed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.catalog import CATALOG_COLUMNS, serving_catalog
from marquee.plans.cleaning import CLEAN_COLUMNS, CleanCatalog, build_clean_catalog, clean_rows
from marquee.session import work_dir
from marquee.sources.tables import CatalogTables, load_catalog, table_path
from marquee.streaming.changelog import ChangeLog, changed_keys, derived_table, run_until_caught_up


def _catalog_for(tables: CatalogTables, changed: DataFrame) -> CleanCatalog:
    """The clean catalog of the changed shows only.

    Every fixed table keyed by show is cut to the batch's keys with a semi
    join before anything is aggregated or joined, so a batch costs a scan of
    the fixed tables plus work proportional to the shows it changed.
    """
    keys = changed.select("show_id")

    def only_changed(df: DataFrame) -> DataFrame:
        return df.join(keys, "show_id", "left_semi")

    narrowed = tables.replace(
        show_votes=only_changed(tables.show_votes),
        genres=only_changed(tables.genres),
        networks=only_changed(tables.networks),
        air_dates=only_changed(tables.air_dates),
    )
    return build_clean_catalog(narrowed, current=changed)


def run_clean_catalog_stream(spark: SparkSession, shows_source: str, tables: CatalogTables, target: str,
                             max_files_per_trigger: int | None = None,
                             snapshot_every: int | None = 50) -> DataFrame:
    log = ChangeLog(target)
    run_until_caught_up(spark, shows_source, log, lambda changed: clean_rows(_catalog_for(tables, changed)),
                        max_files_per_trigger, snapshot_every)
    return derived_table(spark, log, CLEAN_COLUMNS)


def run_serving_catalog_stream(spark: SparkSession, shows_source: str, tables: CatalogTables, target: str,
                               max_files_per_trigger: int | None = None,
                               snapshot_every: int | None = 50) -> DataFrame:
    log = ChangeLog(target)
    run_until_caught_up(spark, shows_source, log, lambda changed: serving_catalog(_catalog_for(tables, changed)),
                        max_files_per_trigger, snapshot_every)
    return derived_table(spark, log, CATALOG_COLUMNS)


def catalog_changes_since(spark: SparkSession, target: str, batch: int) -> DataFrame:
    """What a copy of the serving catalog taken after ``batch`` needs to catch up with ``target``.

    A changed show gives all its present rows as ``upsert``; one that has left the catalog
    gives a single ``delete`` row that holds its show_id alone.
    """
    log = ChangeLog(target)
    changed = changed_keys(spark, log, batch)
    present = derived_table(spark, log, CATALOG_COLUMNS).join(changed, "show_id", "left_semi")
    earlier = derived_table(spark, log, ["show_id"], before=batch + 1).distinct()
    gone = earlier.join(changed, "show_id", "left_semi").join(present.select("show_id"), "show_id", "left_anti")
    upserts = present.select(F.lit("upsert").alias("change"), *CATALOG_COLUMNS)
    return upserts.unionByName(gone.withColumn("change", F.lit("delete")), allowMissingColumns=True)


def clean_catalog_stream_query(spark: SparkSession, path: str) -> DataFrame:
    return run_clean_catalog_stream(spark, table_path(path, "shows"), load_catalog(spark, path),
                                    work_dir(spark, "clean_catalog_stream"))


def serving_catalog_stream_query(spark: SparkSession, path: str) -> DataFrame:
    return run_serving_catalog_stream(spark, table_path(path, "shows"), load_catalog(spark, path),
                                      work_dir(spark, "serving_catalog_stream"))
