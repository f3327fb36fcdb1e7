"""Shows over time: the versions of every record, and how many series were on air each year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.lookups import first_air_dates, label_links
from marquee.operators.ordering import first_per_key
from marquee.operators.records import CURRENT_RECORD_ORDER, complete_records, current_records_without
from marquee.session import materialize, work_dir
from marquee.sources.sinks import parquet_overwrite
from marquee.sources.tables import CatalogTables, load_catalog, read_table

YEARS = (1900, 2029)


def show_history(shows: DataFrame) -> DataFrame:
    """Every version of every show with the period in which it held.

    Records are cut into ranges by show and time, so a show with very many versions spans
    several tasks.  What a range must know of its neighbours (the record before it, the number
    of versions before it, the start of the next one) travels in one row per show and range.
    A record without a time counts as the oldest.
    """
    spark = shows.sparkSession
    one_per_time = first_per_key(complete_records(shows), ["show_id", "updated_at"], CURRENT_RECORD_ORDER)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    records = materialize(
        one_per_time.repartitionByRange(ranges, "show_id", "updated_at")
        .withColumn("_range", F.spark_partition_id()),
        "show_records",
    )
    values = [c for c in shows.columns if c not in ("show_id", "updated_at")]
    part, across = ["show_id", "_range"], Window.partitionBy("show_id").orderBy("_range")
    inside = Window.partitionBy(*part).orderBy(F.col("updated_at").asc_nulls_first())

    last = records.groupBy(*part).agg(F.max(F.struct("updated_at", F.struct(*values).alias("v"))).alias("_last"))
    edge = last.select(*part, F.lag("_last.v").over(across).alias("_edge"))
    before = F.coalesce(F.lag(F.struct(*values)).over(inside), F.col("_edge"))
    versions = (
        records.join(edge, part).withColumn("_before", before)
        .filter(F.col("_before").isNull() | ~F.struct(*values).eqNullSafe(F.col("_before")))
        .drop("_before", "_edge")
    )
    counts = versions.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.min("updated_at").alias("_first"))
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.select(*part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                           F.lead("_first").over(across).alias("_next"))
    local = F.row_number().over(inside)
    until = F.coalesce(F.lead("updated_at").over(inside), F.col("_next"))
    return versions.join(placed, part).select(
        "show_id", (F.col("_offset") + local).cast("int").alias("version"), F.col("updated_at").alias("valid_from"),
        until.alias("valid_to"), until.isNull().alias("is_current"), *values,
    )


def on_air_by_year(tables: CatalogTables) -> DataFrame:
    """Series on air and series started per year, overall (NULL genre) and per genre.

    Shows are counted by first year, last year and genre before they are spread over the
    years, so what is spread does not grow with the number of shows.
    """
    first, last = YEARS
    shows = current_records_without(tables.shows, "overview").select("show_id")
    ends = tables.air_dates.filter(F.col("is_first") == 0).groupBy("show_id").agg(F.max("date").alias("last_air_date"))
    spans = (
        shows.join(first_air_dates(tables.air_dates), "show_id").join(ends, "show_id", "left")
        .select("show_id", F.year("first_air_date").alias("_from"), F.year("last_air_date").alias("_to"))
        .filter(F.col("_from").between(first, last))
        .withColumn("_to", F.least(F.greatest("_from", "_to"), F.lit(last)))
    )
    genres = label_links(tables.genres, tables.genre_types, "genre_type_id").select("show_id", "genre_name")
    by_genre = spans.join(genres.filter(F.col("genre_name").isNotNull()).distinct(), "show_id")
    every = spans.withColumn("genre_name", F.lit(None).cast("string")).unionByName(by_genre)
    counts = every.groupBy("_from", "_to", "genre_name").agg(F.count(F.lit(1)).alias("_n"))
    years = counts.select("*", F.explode(F.sequence("_from", "_to")).alias("year"))
    return years.groupBy("year", "genre_name").agg(
        F.sum("_n").alias("on_air"),
        F.sum(F.when(F.col("year") == F.col("_from"), F.col("_n")).otherwise(0)).alias("started"),
    )


def run_show_history(spark: SparkSession, source: str, output: str, replace: bool = False) -> DataFrame:
    """Write the history of a folder's shows as Parquet at ``output`` and read it back."""
    parquet_overwrite(show_history(read_table(spark, source, "shows")), output, replace=replace)
    return spark.read.parquet(output)


# Queries over a catalog folder -------------------------------------------------


def show_history_query(spark: SparkSession, path: str) -> DataFrame:
    return run_show_history(spark, path, work_dir(spark, "show_history"))


def on_air_by_year_query(spark: SparkSession, path: str) -> DataFrame:
    return on_air_by_year(load_catalog(spark, path))
