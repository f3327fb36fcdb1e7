"""Streaming upsert of show records: keep the current record of every show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import work_dir
from marquee.sources.tables import table_path
from marquee.streaming.changelog import ChangeLog, current_table, run_until_caught_up


def run_show_upsert(spark: SparkSession, source: str, target: str, max_files_per_trigger: int | None = None,
                    snapshot_every: int | None = 50) -> DataFrame:
    """Merge every available show record under ``source`` into the target at ``target``."""
    log = ChangeLog(target)
    run_until_caught_up(spark, source, log, None, max_files_per_trigger, snapshot_every)
    return current_table(spark, log)


def show_upsert_stream_query(spark: SparkSession, path: str) -> DataFrame:
    """Stream the catalog folder's show records into a fresh target and return its current table."""
    return run_show_upsert(spark, table_path(path, "shows"), work_dir(spark, "show_upsert"))
