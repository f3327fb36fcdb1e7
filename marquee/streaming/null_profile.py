"""Running NULL counts per column of the show records stream.

A streaming global aggregate keeps the counts in Spark's state store; each
batch writes the running row into a new folder under its ``batch_id`` (a
replay writes the same counts again, nothing is removed), and the current
profile is the row of the latest batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.profile import null_profile
from marquee.session import work_dir
from marquee.sources.schemas import SHOW_COLUMNS
from marquee.sources.tables import table_path
from marquee.streaming.changelog import path_exists, read_show_stream


def run_null_profile_stream(spark: SparkSession, source: str, target: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    root = target.rstrip("/")
    counts = null_profile(read_show_stream(spark, source, max_files_per_trigger), SHOW_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        # A fresh folder per attempt: a replayed batch writes the same running counts again.
        attempt = "run" + uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{root}/profile/batch_id={batch_id}/attempt={attempt}")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_profile(spark, root)


def current_profile(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/profile"
    if not path_exists(spark, path):
        raise ValueError("no batch has been processed yet")
    rows = spark.read.parquet(path)
    latest = rows.agg(F.max("batch_id").alias("batch_id"))
    one = rows.join(latest, "batch_id").agg(F.min("attempt").alias("attempt"))
    return rows.join(latest, "batch_id").join(one, "attempt").select(*SHOW_COLUMNS)


def shows_null_profile_stream_query(spark: SparkSession, path: str) -> DataFrame:
    return run_null_profile_stream(spark, table_path(path, "shows"), work_dir(spark, "null_profile_stream"))
