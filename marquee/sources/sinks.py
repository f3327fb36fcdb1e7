"""Sinks: replacing a stage's Parquet output and generic headed CSV scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_mode(replace: bool) -> str:
    """Spark save mode: replace only when the caller says the path is theirs to replace."""
    return "overwrite" if replace else "errorifexists"


def parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None, replace: bool = False) -> None:
    """Write ``df`` as Parquet at ``path`` (optionally partitioned, e.g. by cluster_id).

    A stage's output is replaced only with ``replace=True``; by default an
    existing dataset at ``path`` is left alone and the write fails.
    """
    writer = df.write.mode(write_mode(replace))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None, multiline: bool = False) -> DataFrame:
    """Read headed CSV files; with no schema the types are inferred (one extra pass).

    Quotes are escaped by doubling them, so a quoted field may hold commas and
    quotes; ``multiline`` lets quoted fields span lines (such a file cannot be
    split across tasks, so convert it to Parquet once).
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    if multiline:
        reader = reader.option("multiLine", True)
    return reader.csv(path)
