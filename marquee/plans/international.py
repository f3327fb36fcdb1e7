"""The serving catalog with countries and languages, and the counts shown beside its filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.display import NO_GENRE_LABEL
from marquee.operators.lookups import label_links
from marquee.plans.catalog import serving_catalog_query
from marquee.session import work_dir
from marquee.sources.sinks import parquet_overwrite
from marquee.sources.tables import read_table


def labels_per_show(links: DataFrame, lookup: DataFrame, id_col: str, label_col: str, out: str) -> DataFrame:
    """show_id and its distinct trimmed labels in binary order; links without a label do not count."""
    named = label_links(links, lookup, id_col).select("show_id", F.trim(label_col).alias("_label"))
    return named.filter(F.col("_label") != "").groupBy("show_id").agg(
        F.array_sort(F.collect_set("_label")).alias(out))


def with_countries_and_languages(catalog_rows: DataFrame, countries: DataFrame, languages: DataFrame) -> DataFrame:
    """Catalog rows plus both label lists, empty for a show without labels."""
    none = F.array().cast("array<string>")
    return (
        catalog_rows.join(countries, "show_id", "left").join(languages, "show_id", "left")
        .select(*catalog_rows.columns, F.coalesce("countries", none).alias("countries"),
                F.coalesce("languages", none).alias("languages"))
    )


def international_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The serving catalog of a folder with each show's countries of origin and spoken languages."""
    countries, languages = (
        labels_per_show(read_table(spark, path, f"show_{many}"), read_table(spark, path, f"{one}_types"),
                        f"{one}_type_id", f"{one}_name", many)
        for one, many in (("country", "countries"), ("language", "languages"))
    )
    return with_countries_and_languages(serving_catalog_query(spark, path), countries, languages)


def run_international_catalog(spark: SparkSession, source: str, output: str, replace: bool = False) -> DataFrame:
    """Write the international catalog as Parquet at ``output`` and read it back."""
    parquet_overwrite(international_catalog(spark, source), output, replace=replace)
    return spark.read.parquet(output)


def facet_counts(rows: DataFrame, genre: str | None = None, decade: int | None = None, country: str | None = None,
                 language: str | None = None, min_votes: int = 10) -> DataFrame:
    """Shows that each genre, decade, country and language would leave under the other filters.

    A row is read once and gives its values for every facet whose other filters it passes.
    """
    values = {
        "genre": F.split("genres", ", "),
        "decade": F.array(F.col("decade").cast("string")),
        "country": F.col("countries"),
        "language": F.col("languages"),
    }
    chosen = {"genre": genre, "decade": None if decade is None else str(decade), "country": country,
              "language": language}

    def passes(facet: str) -> Column:
        wanted = chosen[facet]
        return F.lit(True) if wanted is None else F.coalesce(F.array_contains(values[facet], wanted), F.lit(False))

    def offered(facet: str) -> Column:
        others = F.lit(True)
        for other in values:
            if other != facet:
                others = others & passes(other)
        pairs = F.transform(values[facet], lambda v: F.struct(F.lit(facet).alias("facet"), v.alias("value")))
        return F.when(others, pairs).otherwise(F.array().cast("array<struct<facet:string,value:string>>"))

    pairs = rows.filter(F.col("vote_count") >= min_votes).select(
        "show_id", F.explode(F.concat(*[offered(facet) for facet in values])).alias("_v"))
    kept = pairs.select("_v.*", "show_id").filter(F.col("value") != NO_GENRE_LABEL).distinct()
    return kept.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("shows"))


def most_common_country(rows: DataFrame, min_votes: int = 10) -> str | None:
    """The country with the most shows (ties: smallest label)."""
    counts = facet_counts(rows, min_votes=min_votes).filter(F.col("facet") == "country")
    first = counts.orderBy(F.col("shows").desc(), "value").first()
    return None if first is None else first["value"]


# Queries over a catalog folder -------------------------------------------------


def international_catalog_query(spark: SparkSession, path: str) -> DataFrame:
    return run_international_catalog(spark, path, work_dir(spark, "international_catalog"))


def facet_counts_query(spark: SparkSession, path: str, decade: int = 2010) -> DataFrame:
    """Counts beside the pickers for a decade and the most common country."""
    rows = international_catalog_query(spark, path)
    return facet_counts(rows, decade=decade, country=most_common_country(rows))
