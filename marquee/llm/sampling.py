"""Bounded samples of tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drawn_rows(rows: DataFrame, most: int, id_col: str) -> DataFrame:
    """At most ``most`` rows, drawn by a hash of their id; the same ones however the rows are partitioned.

    Only a few more than that are sorted: the others are ruled out by their hash where they lie.
    """
    n, wanted = rows.count(), 1.5 * most + 100
    if n > wanted:
        rows = rows.where(F.xxhash64(id_col) < int(2 ** 64 * wanted / n) - 2 ** 63)
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(most)
