"""Derived catalog scores, all plain Column expressions (no UDFs)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def decade(date: Column | str) -> Column:
    """floor(year / 10) * 10 as an integer; NULL stays NULL."""
    return (F.floor(F.year(_c(date)) / 10) * 10).cast("int")


def in_decade_range(decade_col: Column | str, lo: int = 1900, hi: int = 2020) -> Column:
    """True for decades in [lo, hi] and for NULL (undated rows are kept)."""
    d = _c(decade_col)
    return d.isNull() | d.between(lo, hi)


def length_bucket(seasons: Column | str) -> Column:
    """serie_length: 1 season -> 1, up to 3 -> 2, up to 7 -> 3, else 4 (0 gives 2)."""
    s = _c(seasons)
    return (
        F.when(s == 1, 1).when(s <= 3, 2).when(s <= 7, 3).otherwise(4).cast("int")
    )


def vote_quality(average: Column | str, votes: Column | str, prior_votes: int = 100) -> Column:
    """average * (votes / (votes + prior_votes)), computed in double precision.

    A zero denominator (only possible for a negative vote count) gives NULL
    instead of failing the query.
    """
    v = _c(votes).cast("double")
    return _c(average) * F.try_divide(v, v + F.lit(float(prior_votes)))


def content_density(episodes: Column | str, seasons: Column | str) -> Column:
    """Episodes per season when seasons > 0, else 0.0."""
    s = _c(seasons)
    return F.when(s > 0, _c(episodes).cast("double") / s.cast("double")).otherwise(F.lit(0.0))


def popularity_bucket(popularity: Column | str) -> Column:
    """popularity_cat: >= 200 -> 3, >= 50 -> 2, else 1."""
    p = _c(popularity)
    return F.when(p >= 200, 3).when(p >= 50, 2).otherwise(1).cast("int")
