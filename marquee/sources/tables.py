"""Loading the raw catalog tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``; any Hadoop
URI works.  Lookups stay lazy: the planner decides how to join them, and the
operators only hint a broadcast after checking a lookup's size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.schemas import CATALOG_SCHEMAS, INTERNATIONAL_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet dataset, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw catalog table with its declared schema."""
    return parquet_scan(spark, table_path(folder, name), (CATALOG_SCHEMAS | INTERNATIONAL_SCHEMAS)[name])


@dataclass(frozen=True)
class CatalogTables:
    """The nine raw tables of one catalog dump."""

    shows: DataFrame
    show_votes: DataFrame
    genres: DataFrame
    networks: DataFrame
    air_dates: DataFrame
    network_types: DataFrame
    genre_types: DataFrame
    status_types: DataFrame
    show_types: DataFrame

    def replace(self, **tables: DataFrame) -> "CatalogTables":
        values = {name: getattr(self, name) for name in CATALOG_SCHEMAS}
        values.update(tables)
        return CatalogTables(**values)


def load_catalog(spark: SparkSession, folder: str) -> CatalogTables:
    """Read the nine raw tables of a catalog dump under ``folder``."""
    return CatalogTables(**{name: read_table(spark, folder, name) for name in CATALOG_SCHEMAS})
