"""Popularity over time: at air dates, and its percentiles per day, month and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.as_of import as_of_join
from marquee.operators.records import complete_records
from marquee.plans.history import show_history
from marquee.session import materialize, work_dir
from marquee.sources.tables import read_table
from marquee.streaming.changelog import path_exists

PERIODS = ("day", "month", "year")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SKETCH_SIZE = 1000  # keeps ranks within half a percent


def popularity_at_air_dates(shows: DataFrame, air_dates: DataFrame) -> DataFrame:
    """Each show's popularity as known at 00:00 UTC of its air dates, beside its popularity now.

    Repeated air dates count once.  Dates before a show's first export give no row.
    """
    history = materialize(show_history(shows).select("show_id", "valid_from", "version", "popularity", "is_current"),
                          "popularity_history")
    dates = air_dates.filter(F.col("date").isNotNull()).select("show_id", "is_first", "date").distinct()
    dates = dates.withColumn("_midnight", F.timestamp_seconds(F.unix_date("date").cast("long") * 86400))
    known = as_of_join(dates, history.drop("is_current"), "show_id", "_midnight", "valid_from")
    now = history.filter("is_current").select("show_id", F.col("popularity").alias("popularity_now"))
    return known.join(now, "show_id").select("show_id", "is_first", "date", "version", "popularity", "popularity_now")


def _utc_day(spark: SparkSession):
    return F.to_date(F.to_utc_timestamp("updated_at", spark.conf.get("spark.sql.session.timeZone")))


def update_daily_summaries(shows: DataFrame, folder: str, arrived: DataFrame | None = None) -> None:
    """Summarise the popularity of every export day of ``shows`` in ``folder``, one small sketch a day.

    With ``arrived``, records that are new in ``shows``, only their days are summarised again.
    A day's newest summary replaces the ones before; nothing is removed.  Exact copies count once.
    """
    spark = shows.sparkSession
    day = _utc_day(spark)
    if arrived is not None:
        days = complete_records(arrived).select(day.alias("day")).distinct()
        shows = shows.withColumn("day", day).join(days, "day", "left_semi").drop("day")
    # A digest stands for the long text, so that it is not shuffled.
    records = complete_records(shows.withColumn("overview", F.sha2("overview", 256)).distinct())
    number = 0
    if path_exists(spark, folder):
        number = spark.read.parquet(folder).agg(F.max("summary")).first()[0] + 1
    records.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.kll_sketch_agg_double("popularity", SKETCH_SIZE).alias("sketch"),
    ).withColumn("summary", F.lit(number)).coalesce(1).write.mode("append").parquet(folder)  # one row per day


def popularity_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Records and popularity percentiles per day, month and year, from the daily summaries alone."""
    days = spark.read.parquet(folder).groupBy("day").agg(F.max_by(F.struct("records", "sketch"), "summary").alias("s"))
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start") if p != "day" else
                                F.col("day").alias("start")) for p in PERIODS])
    rows = days.select("s.*", F.inline(starts))
    merged = rows.groupBy("period", "start").agg(
        F.sum("records").alias("records"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("period", "start", "records", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


# Queries over a catalog folder -------------------------------------------------


def popularity_at_air_dates_query(spark: SparkSession, path: str) -> DataFrame:
    return popularity_at_air_dates(read_table(spark, path, "shows"), read_table(spark, path, "air_dates"))


def popularity_percentiles_query(spark: SparkSession, path: str) -> DataFrame:
    """Summarise all export days, then answer from the summaries."""
    folder = work_dir(spark, "popularity_summaries")
    update_daily_summaries(read_table(spark, path, "shows"), folder)
    return popularity_percentiles(spark, folder)
