"""Input validation: records, exact copies, bad keys, orphans and unknown lookup ids per table.

Each table is read once: its rows are grouped into distinct rows with their
copy counts (a partial aggregate, so heavy copying is combined map-side),
the distinct rows are flagged against the valid show keys and the lookup
ids with joins, and one aggregate yields every check of the table.  The
per-table results are unpivoted into (table_name, check, rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.keys import parse_show_key
from marquee.operators.records import with_valid_key
from marquee.sources.tables import CatalogTables, load_catalog

SATELLITES = ["show_votes", "genres", "networks", "air_dates"]
LABELLED = {"genres": ("genre_types", "genre_type_id"), "networks": ("network_types", "network_type_id")}


def _distinct_with_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def _known(ids: DataFrame, id_col: str, flag: str) -> DataFrame:
    return ids.select(id_col).filter(F.col(id_col).isNotNull()).distinct().withColumn(flag, F.lit(True))


def _sum_where(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")


def _long(table: str, wide: DataFrame, checks: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("rows")) for c in checks])
    return wide.select(F.lit(table).alias("table_name"), F.inline(pairs))


def input_validation_report(tables: CatalogTables) -> DataFrame:
    valid_keys = with_valid_key(tables.shows).select("show_id").distinct().withColumn("_valid", F.lit(True))

    shows = _distinct_with_copies(tables.shows)
    shows = shows.join(_known(tables.status_types, "status_id", "_status_ok"), "status_id", "left")
    shows = shows.join(_known(tables.show_types, "type_id", "_type_ok"), "type_id", "left")
    unknown = (F.col("status_id").isNotNull() & F.col("_status_ok").isNull()) | (
        F.col("type_id").isNotNull() & F.col("_type_ok").isNull()
    )
    wide = shows.agg(
        _sum_where(F.lit(True)).alias("records"),
        F.count(F.lit(1)).alias("_distinct"),
        _sum_where(parse_show_key("show_id").isNull()).alias("invalid_key"),
        _sum_where(unknown).alias("unknown_ids"),
    ).withColumn("exact_copies", F.col("records") - F.col("_distinct"))
    parts = [_long("shows", wide, ["records", "exact_copies", "invalid_key", "unknown_ids"])]

    for name in SATELLITES:
        rows = _distinct_with_copies(getattr(tables, name)).join(valid_keys, "show_id", "left")
        checks = ["records", "exact_copies", "orphan_rows"]
        aggs = [
            _sum_where(F.lit(True)).alias("records"),
            F.count(F.lit(1)).alias("_distinct"),
            _sum_where(F.col("_valid").isNull()).alias("orphan_rows"),
        ]
        if name in LABELLED:
            lookup_name, id_col = LABELLED[name]
            rows = rows.join(_known(getattr(tables, lookup_name), id_col, "_id_ok"), id_col, "left")
            aggs.append(_sum_where(F.col(id_col).isNotNull() & F.col("_id_ok").isNull()).alias("unknown_ids"))
            checks.append("unknown_ids")
        wide = rows.agg(*aggs).withColumn("exact_copies", F.col("records") - F.col("_distinct"))
        parts.append(_long(name, wide, checks))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def input_validation_report_query(spark: SparkSession, path: str) -> DataFrame:
    return input_validation_report(load_catalog(spark, path))
