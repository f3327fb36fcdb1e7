"""Ordering operators: best row per key, top-k, ranks within groups and global ranks.

A sort order is a list of ``(column, direction)`` pairs with direction
``"asc"`` or ``"desc"``; NULLs sort last in both directions unless a pair
adds a third element ``"nulls_first"``.

``first_per_key`` picks one row per key with a single ``min`` over a struct
of encoded sort keys.  Unlike a window over the key, ``min`` is a partial
aggregate: each map task keeps one row per key before the shuffle, so a key
holding a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from marquee.session import materialize

OrderSpec = Sequence[tuple]


def _parts(spec: tuple) -> tuple[str, str, bool]:
    name, direction = spec[0], spec[1]
    nulls_first = len(spec) > 2 and spec[2] == "nulls_first"
    if direction not in ("asc", "desc"):
        raise ValueError(f"direction must be asc or desc, got {direction!r}")
    return name, direction, nulls_first


def order_columns(order: OrderSpec) -> list[Column]:
    """Sort expressions for ``orderBy`` / windows with the NULL placement made explicit."""
    out = []
    for spec in order:
        name, direction, nulls_first = _parts(spec)
        c = F.col(name)
        if direction == "asc":
            out.append(c.asc_nulls_first() if nulls_first else c.asc_nulls_last())
        else:
            out.append(c.desc_nulls_first() if nulls_first else c.desc_nulls_last())
    return out


def _ascending_key(df: DataFrame, name: str, direction: str) -> Column:
    c = F.col(name)
    if direction == "asc":
        return c
    dtype = df.schema[name].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    if isinstance(dtype, NumericType):
        return -(c.cast("double") if dtype.typeName() in ("float", "double") else c.cast("decimal(20,0)"))
    raise TypeError(f"descending order on {dtype} is not supported in first_per_key")


def sort_key_struct(df: DataFrame, order: OrderSpec) -> Column:
    """A struct whose ascending order equals ``order`` (NULL placement included)."""
    fields = []
    for i, spec in enumerate(order):
        name, direction, nulls_first = _parts(spec)
        flag = F.col(name).isNotNull() if nulls_first else F.col(name).isNull()
        fields.append(flag.alias(f"_n{i}"))
        fields.append(_ascending_key(df, name, direction).alias(f"_v{i}"))
    return F.struct(*fields)


def first_per_key(df: DataFrame, keys: Sequence[str], order: OrderSpec) -> DataFrame:
    """One row per ``keys``: the first row under ``order``.

    Ties left by ``order`` are broken by the remaining columns ascending, so
    the choice is total and independent of partitioning.
    """
    keys = list(keys)
    named = {spec[0] for spec in order}
    rest = [(c, "asc") for c in df.columns if c not in named and c not in keys]
    payload = [c for c in df.columns if c not in keys]
    best = F.min(
        F.struct(sort_key_struct(df, list(order) + rest).alias("_key"), F.struct(*payload).alias("_row"))
    ).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best._row.*").select(*df.columns)


def top_k(df: DataFrame, order: OrderSpec, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task
    (TakeOrderedAndProject), so only k rows per partition move; the rank is
    then numbered over those k rows.
    """
    cols = order_columns(order)
    limited = df.orderBy(*cols).limit(k)
    ranked = limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)))
    return ranked.select(rank_col, *df.columns)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: OrderSpec, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows per group, ranked 1..k; planned with a partial per-group limit."""
    w = Window.partitionBy(*groups).orderBy(*order_columns(order))
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .filter(F.col(rank_col) <= k)
        .select(*groups, rank_col, *[c for c in df.columns if c not in groups])
    )


def rank_few(df: DataFrame, order: OrderSpec, rank_col: str = "rank") -> DataFrame:
    """Number rows 1..N in one task: for few rows, such as one per label of a lookup or per decade.

    ``global_rank`` numbers tables of any size.
    """
    w = Window.orderBy(*order_columns(order))
    return df.withColumn(rank_col, F.row_number().over(w)).select(rank_col, *df.columns)


def global_rank(df: DataFrame, order: OrderSpec, rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number every row 1..N under a total ``order``, without a single-task window.

    Rows are range-partitioned and sorted; each row's id encodes its partition
    and position.  The numbered rows are written once to the shared checkpoint
    folder so the counts and the numbering see the same rows, then each
    partition's offset (a table of at most ``partitions`` rows) is added.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = order_columns(order)
    numbered = materialize(
        df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).withColumn("_mid", F.monotonically_increasing_id()),
        "ranked",
    )
    pid = F.shiftright(F.col("_mid"), 33)
    with_pid = numbered.withColumn("_pid", pid).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    )
    counts = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(
            "_offset"
        ),
    )
    # offsets has one row per range partition, so broadcasting it is bounded by n.
    out = with_pid.join(F.broadcast(offsets), "_pid").withColumn(
        rank_col, (F.col("_offset") + F.col("_local") + 1).cast("int")
    )
    return out.select(rank_col, *df.columns)
