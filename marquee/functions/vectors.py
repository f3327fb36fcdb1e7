"""Vector arithmetic over plain numeric columns.

Vectors here are short and fixed (27 values), so dot products and norms are
unrolled into ordinary arithmetic that whole-stage codegen compiles; no array
higher-order functions or UDFs run per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sum(terms: Sequence[Column]) -> Column:
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def dot(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Left-to-right sum of a_i * b_i."""
    return _sum([x * y for x, y in zip(a, b, strict=True)])


def norm(a: Sequence[Column]) -> Column:
    return F.sqrt(_sum([x * x for x in a]))


def cosine_distance(a: Sequence[Column], b: Sequence[Column], norm_a: Column | None = None,
                    norm_b: Column | None = None) -> Column:
    """1 - a.b / (|a| |b|); 1.0 when either norm is 0."""
    na = norm(a) if norm_a is None else norm_a
    nb = norm(b) if norm_b is None else norm_b
    return F.when((na == 0) | (nb == 0), F.lit(1.0)).otherwise(F.lit(1.0) - dot(a, b) / (na * nb))


def squared_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Sum of (a_i - b_i)^2."""
    return _sum([(x - y) * (x - y) for x, y in zip(a, b, strict=True)])
