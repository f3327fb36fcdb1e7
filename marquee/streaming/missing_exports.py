"""Shows that the export has stopped delivering, kept current from the stream of show records.

Spark's state holds the latest delivery of every show.  Each batch appends those that it changed;
the latest of all rows counts, so a batch that is written twice changes nothing, and no batch
reads what earlier ones wrote.  A show is reported against the newest export of any show, whether
or not a record of its own arrives again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.keys import parse_show_key
from marquee.session import work_dir
from marquee.sources.tables import table_path
from marquee.streaming.changelog import read_show_stream

DAY = 86_400_000_000  # microseconds


def run_missing_exports_stream(spark: SparkSession, source: str, target: str, days: int = 30,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every record that is new under ``source`` and return the shows missing since."""
    root = target.rstrip("/")
    records = read_show_stream(spark, source, max_files_per_trigger)
    latest = records.groupBy(parse_show_key("show_id").alias("show_id")).agg(F.max("updated_at").alias("last_exported"))
    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(f"{root}/deliveries"))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return missing_exports(spark.read.parquet(f"{root}/deliveries"), days)


def missing_exports(deliveries: DataFrame, days: int = 30) -> DataFrame:
    """Shows whose latest delivery is over ``days`` days older than the newest of any; those without a key only set the time."""
    latest = deliveries.groupBy("show_id").agg(F.max("last_exported").alias("last_exported"))
    clock = latest.agg(F.max("last_exported").alias("_clock"))  # one row
    gap = F.unix_micros("_clock") - F.unix_micros("last_exported")
    return latest.filter(F.col("show_id").isNotNull()).join(F.broadcast(clock)).filter(gap > days * DAY).select(
        "show_id", "last_exported", F.floor(gap / DAY).cast("int").alias("days_missing"))


def missing_exports_stream_query(spark: SparkSession, path: str) -> DataFrame:
    return run_missing_exports_stream(spark, table_path(path, "shows"), work_dir(spark, "missing_exports"))
