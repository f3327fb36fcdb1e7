"""Joining ids to labels and reducing satellite tables to one value per show.

Lookup joins carry no broadcast hint: the planner broadcasts a lookup when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE
re-checks at run time), and falls back to a shuffle join when a lookup grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_links(links: DataFrame, lookup: DataFrame, id_col: str) -> DataFrame:
    """Attach a lookup's label to every link row; unknown or NULL ids give NULL.

    The lookup's id column is unique, so no link row is repeated.
    """
    return links.join(lookup, id_col, "left").select(*links.columns, *[c for c in lookup.columns if c != id_col])


def first_air_dates(air_dates: DataFrame) -> DataFrame:
    """show_id and the earliest date among rows flagged is_first = 1.

    A show whose flagged rows all lack a date gets NULL; rows with a NULL flag
    do not count.  ``min`` is aggregated partially before the shuffle.
    """
    return (
        air_dates.filter(F.col("is_first") == 1)
        .groupBy("show_id")
        .agg(F.min("date").alias("first_air_date"))
    )


def lookup_vocabulary(lookup: DataFrame, id_col: str, label_col: str) -> list[str]:
    """The lookup's distinct labels in id order, for tables that hold a column per label."""
    named = lookup.filter(F.col(label_col).isNotNull()).groupBy(label_col).agg(F.min(id_col).alias("first"))
    return [row[label_col] for row in named.orderBy("first", label_col).collect()]


def with_missing_keys(satellite: DataFrame, keys: DataFrame, key: str = "show_id") -> DataFrame:
    """The satellite plus one all-NULL row for every key in ``keys`` it has no row for.

    Joining a table to the completed satellite with an *inner* join gives the
    rows of a left outer join for every key in ``keys``.  Inner joins can have
    skewed partitions split on either side by adaptive execution, while a
    left outer join can only split its left side -- and the fan-out side (a
    bridge table where one show may hold a large share of rows) is the right
    one.  The missing keys come from an anti join against the satellite's
    distinct keys, a partial aggregate, so a hot key costs one row per task.
    """
    present = satellite.select(key).distinct()
    others = [c for c in satellite.columns if c != key]
    missing = keys.select(key).distinct().join(present, key, "left_anti").select(
        key, *[F.lit(None).cast(satellite.schema[c].dataType).alias(c) for c in others]
    )
    return satellite.unionByName(missing)
