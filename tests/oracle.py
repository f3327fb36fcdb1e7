"""Comparing a Spark query with its reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from marquee.plans.reference_sql import reference_sql
from marquee.sources.schemas import CATALOG_SCHEMAS, INTERNATIONAL_SCHEMAS


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CATALOG_SCHEMAS | INTERNATIONAL_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # Twelve digits first: sums in another order must not round a tie at the ninth apart.
        return float(f"{float(f'{v:.12g}'):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare_with_reference(df, folder: str, sql_name: str) -> None:
    """Assert the Spark DataFrame holds exactly the reference rows (as a multiset, same columns)."""
    cols, expected = duckdb_rows(folder, reference_sql(sql_name))
    assert df.columns == cols, f"columns differ:\n spark {df.columns}\n sql   {cols}"
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"{sql_name}: {sum(got.values())} rows vs {sum(want.values())} expected\n"
            f" missing {missing}\n extra {extra}"
        )
