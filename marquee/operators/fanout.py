"""Joining one row per key to tables where a single key may hold most of the rows.

A key's result is the product of its rows in every table.  Keys that hold more than their
share of a table are cut into blocks there, and their product into cells, one per choice of a
block from each table, so that adaptive execution or more machines can spread the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.lookups import with_missing_keys

# Repeated rows travel as one row with a count, at most this many at a time.
MOST_COPIES = 10_000


def _packed(table: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies, in bundles of at most ``MOST_COPIES``."""
    counted = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
    bundle = F.explode(F.sequence(F.lit(0), F.expr(f"(_n - 1) div {MOST_COPIES}"))).alias("_bundle")
    copies = F.least(F.lit(MOST_COPIES), F.col("_n") - F.col("_bundle") * MOST_COPIES).cast("int")
    return counted.select("*", bundle).withColumn("_copies", copies).drop("_n")


def _hot_keys(table: DataFrame, packed: DataFrame, key: str, parts: int, name: str) -> DataFrame:
    """Keys with over 1/parts of the table's rows (so fewer than ``parts``) and their number of blocks."""
    rows = packed.groupBy(key).agg(F.sum("_copies").alias("_rows"))
    total = table.agg(F.count(F.lit(1)).alias("_total")).scalar()
    share = F.col("_rows") * F.lit(parts) / total
    return rows.filter(F.col(key).isNotNull() & (share > 1)).select(
        key, F.lit(name).alias("_table"), F.ceil(share).cast("int").alias("_blocks"))


def join_all(rows: DataFrame, tables: Sequence[DataFrame], key: str, keys: DataFrame) -> DataFrame:
    """``rows`` left-joined on ``key`` with every one of ``tables``, repeated rows included.

    ``rows`` has one row per key and ``keys`` holds at least all of its keys.  A key without
    rows in a table gets NULLs for it.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [f"_b{i}" for i in range(len(tables))]
    packed = [_packed(t) for t in tables]
    found = [_hot_keys(t, p, key, parts, n) for t, p, n in zip(tables, packed, names)]
    hot = found[0]
    for more in found[1:]:
        hot = hot.unionByName(more)
    hot = hot.groupBy(key).agg(*[
        F.coalesce(F.max(F.when(F.col("_table") == n, F.col("_blocks"))), F.lit(1)).alias(f"{n}_of") for n in names])

    def in_cells(table: DataFrame, own: str | None) -> DataFrame:
        """A row goes to its own block, and to every block of the other tables."""
        # Fewer than ``parts`` keys per table, whatever the size of the data.
        out = table.join(F.broadcast(hot), key, "left")
        for n in names:
            of = F.coalesce(F.col(f"{n}_of"), F.lit(1))
            if n == own:
                block = F.pmod(F.xxhash64(*table.columns), of).cast("int")
            else:
                block = F.explode(F.sequence(F.lit(0), of - 1))
            out = out.withColumn(n, block)
        return out.drop(*[f"{n}_of" for n in names])

    # A fixed number of partitions, and joins that keep to them: adaptive execution would merge
    # partitions by the size of these few rows, not by what they grow to.
    joined = in_cells(rows, None).repartition(parts, key, *names)
    for table, bundles, n in zip(tables, packed, names):
        complete = with_missing_keys(bundles, keys, key)
        dealt = in_cells(complete, n).drop("_bundle").withColumnRenamed("_copies", f"{n}_n")
        joined = joined.join(dealt.hint("merge"), [key, *names])
    for n in names:
        copies = F.coalesce(F.col(f"{n}_n"), F.lit(1))
        joined = joined.withColumn(n, F.explode(F.array_repeat(F.lit(0), copies)))
    return joined.drop(*names, *[f"{n}_n" for n in names])
