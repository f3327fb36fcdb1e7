"""Ranked catalog queries: best row per title, genre matching and filtered top lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordering import first_per_key, top_k, top_k_per_group

# Catalog ranking: highest vote_quality first (missing last), then lowest show_id.
QUALITY_ORDER = [("vote_quality", "desc"), ("show_id", "asc")]


def genre_match(genres: Column | str, genre: str | Column, exact: bool = False) -> Column:
    """Whether a joined genre label matches ``genre``.

    Substring mode is a case-sensitive search, so 'Music' also matches
    'Musical'; exact mode compares whole labels after splitting on ', '.
    A NULL label never matches.
    """
    g = F.col(genres) if isinstance(genres, str) else genres
    target = F.lit(genre) if isinstance(genre, str) else genre
    if exact:
        return F.coalesce(F.array_contains(F.split(g, ", "), target), F.lit(False))
    return F.coalesce(g.contains(target), F.lit(False))


def search_filter(
    df: DataFrame,
    genre: str | None = None,
    decade: int | None = None,
    min_rating: float | None = None,
    min_votes: int = 10,
    seasons: tuple[int, int] | None = None,
    exact_genre: bool = False,
) -> DataFrame:
    """AND of the vote minimum with each filter that is given.

    ``None`` disables a filter, and so does a minimum rating of 0 (which keeps
    rows without a rating).  A NULL value fails every present filter.
    """
    cond = F.col("vote_count") >= min_votes
    if genre is not None:
        cond = cond & genre_match("genres", genre, exact_genre)
    if decade is not None:
        cond = cond & (F.col("decade") == decade)
    if min_rating:
        cond = cond & (F.col("vote_average") >= min_rating)
    if seasons is not None:
        lo, hi = seasons
        cond = cond & F.col("number_of_seasons").between(lo, hi)
    return df.filter(F.coalesce(cond, F.lit(False)))


def best_per_name_top_k(df: DataFrame, n: int = 5, order=QUALITY_ORDER) -> DataFrame:
    """Keep each title's best row, then the ``n`` best titles with rank 1..n."""
    return top_k(first_per_key(df, ["name"], order), order, n)


def best_per_name_top_k_per_group(df: DataFrame, groups: Sequence[str], n: int = 5,
                                  order=QUALITY_ORDER) -> DataFrame:
    """``best_per_name_top_k`` within each group, for many groups in one job."""
    best = first_per_key(df, [*groups, "name"], order)
    return top_k_per_group(best, groups, order, n)


def explode_matching_labels(df: DataFrame, labels: Sequence[str], genres_col: str = "genres",
                            out_col: str = "genre", exact: bool = False) -> DataFrame:
    """One row per (row, label) for every vocabulary label the row's genres match.

    The vocabulary is a short literal array, so this is a projection plus an
    explode -- no join against the label table.
    """
    vocab = F.array(*[F.lit(label) for label in labels])
    if exact:
        matched = F.array_intersect(vocab, F.split(F.col(genres_col), ", "))
    else:
        matched = F.filter(vocab, lambda g: F.coalesce(F.col(genres_col).contains(g), F.lit(False)))
    return df.withColumn(out_col, F.explode(matched))
