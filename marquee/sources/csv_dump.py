"""Headed CSV dumps of show records, with quoted multi-line fields.

Writer and reader agree on one dialect: fields are quoted when needed with
quotes doubled (``"`` escapes ``"``), a NULL is an empty unquoted field, an
empty string is ``""``, and timestamps keep microseconds with their offset.
Records may span lines, so the reader runs in multi-line mode; a multi-line
file cannot be split, so convert dumps to Parquet once and read that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from marquee.sources.sinks import write_mode

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    # Keep surrounding spaces: they are part of the data (the writer trims them by default).
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_dump(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` as headed UTF-8 CSV files (an existing dump is replaced only when asked)."""
    df.write.mode(write_mode(replace)).options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


# Placeholder the reader gives a quoted empty field, so that it stays apart from an
# unquoted empty field (NULL); it is turned back into '' right after parsing.
_EMPTY_MARK = "\u0001"


def read_csv_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV dump with a declared schema; quoted fields may contain line breaks."""
    options = dict(CSV_OPTIONS)
    options["emptyValue"] = _EMPTY_MARK
    raw = (
        spark.read.schema(schema)
        .options(**options)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])


def ingest_csv_dump(spark: SparkSession, csv_path: str, schema: StructType, parquet_path: str,
                    replace: bool = False) -> DataFrame:
    """Read a CSV dump with its declared schema and store it as Parquet; returns the stored table."""
    read_csv_dump(spark, csv_path, schema).write.mode(write_mode(replace)).parquet(parquet_path)
    return spark.read.parquet(parquet_path)
