"""Profiling operators: NULL counts, numeric summaries and value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordering import global_rank, rank_few, top_k
from marquee.session import materialize


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: per column, the number of rows where it is NULL (NaN and '' are values)."""
    columns = list(columns or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])


def describe_numeric(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row per measure: count of non-NULL values, mean, sample stddev, min and max as doubles.

    One aggregate computes every statistic; ``inline`` then turns the single
    result row into one row per measure.
    """
    stats = []
    for m in measures:
        x = F.col(m).cast("double")
        stats += [
            F.count(x).alias(f"{m}__count"),
            F.avg(x).alias(f"{m}__mean"),
            F.stddev_samp(x).alias(f"{m}__stddev"),
            F.min(x).alias(f"{m}__min"),
            F.max(x).alias(f"{m}__max"),
        ]
    wide = df.agg(*stats)
    rows = F.array(*[
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"{m}__count").cast("bigint").alias("count"),
            F.col(f"{m}__mean").alias("mean"),
            F.when(F.col(f"{m}__count") >= 2, F.col(f"{m}__stddev")).alias("stddev"),
            F.col(f"{m}__min").alias("min"),
            F.col(f"{m}__max").alias("max"),
        )
        for m in measures
    ])
    return wide.select(F.inline(rows))


def ranked_counts(counts: DataFrame, value_col: str, order, few: bool = False) -> DataFrame:
    """Rank a (value, count) table by ``order``; the rank column comes first.

    With ``few`` groups, such as the labels of a lookup, one task numbers them.
    """
    ranked = rank_few(counts, order) if few else global_rank(counts, order)
    return ranked.select("rank", value_col, "count")


def value_counts(df: DataFrame, column: str, n: int | None = None) -> DataFrame:
    """Rows per value of ``column`` (NULL is a group), most frequent first, ties by value.

    With ``n`` only the n most frequent values are kept (a top-k, no global sort).
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    order = [("count", "desc"), (column, "asc", "nulls_first")]
    if n is not None:
        return top_k(counts, order, n).select("rank", column, "count")
    return global_rank(counts, order).select("rank", column, "count")


def preview(df: DataFrame, order, n: int = 10) -> DataFrame:
    """The first n rows under a total ``order`` (a stable sample to show users)."""
    return top_k(df, order, n)


def describe_weighted(df: DataFrame, measures: Sequence[str], weight: str = "w") -> DataFrame:
    """``describe_numeric`` over rows that each stand for ``weight`` identical rows.

    The rows are written once and read twice: for the means, then for the squared distances
    from them, which stay exact where values are large and close together.
    """
    df = materialize(df.select(F.col(weight).cast("double").alias("_w"),
                               *[F.col(m).cast("double").alias(m) for m in measures]), "weighted")
    w = F.col("_w")
    sums = df.agg(*[F.sum(F.when(F.col(m).isNotNull(), w)).alias(f"{m}__n") for m in measures],
                  *[F.sum(F.col(m) * w).alias(f"{m}__s") for m in measures]).first()
    size = {m: sums[f"{m}__n"] or 0.0 for m in measures}
    mean = {m: sums[f"{m}__s"] / size[m] if size[m] else None for m in measures}
    wide = df.agg(*[F.sum(w * (F.col(m) - F.lit(mean[m])) ** 2).alias(f"{m}__d") for m in measures],
                  *[F.min(m).alias(f"{m}__min") for m in measures], *[F.max(m).alias(f"{m}__max") for m in measures])

    def one(m: str):
        deviation = F.sqrt(F.col(f"{m}__d") / (size[m] - 1)) if size[m] >= 2 else F.lit(None).cast("double")
        return F.struct(
            F.lit(m).alias("measure"),
            F.lit(int(size[m])).cast("bigint").alias("count"),
            F.lit(mean[m]).cast("double").alias("mean"),
            deviation.alias("stddev"),
            F.col(f"{m}__min").alias("min"),
            F.col(f"{m}__max").alias("max"),
        )

    return wide.select(F.inline(F.array(*[one(m) for m in measures])))
