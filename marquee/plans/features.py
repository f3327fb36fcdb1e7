"""The feature table: one row per show and distinct vote row, ready for clustering.

Feature groups are the distinct (show, vote row) pairs of the clean rows; the
genre flags are per show.  Both are computed from the factored clean catalog,
so the genre x network fan-out of ``shows_clean`` is never built.  Because a
feature row needs ``vote_count > 0`` after zero-filling, shows without a vote
row can never pass, which lets the join with votes be an inner join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.features import (
    DERIVED_COLUMNS,
    GROUP_COLUMNS,
    fill_zero,
    genre_columns,
    genre_flags,
    training_filter,
    with_derived_features,
)
from marquee.operators.ordering import global_rank
from marquee.plans.cleaning import CleanCatalog, load_clean_catalog

SHOW_ATTRIBUTES = ["show_id", "name", "popularity", "number_of_seasons", "number_of_episodes",
                   "episode_run_time", "decade", "adult"]


def feature_groups(catalog: CleanCatalog, voted_only: bool = False) -> DataFrame:
    """Distinct (show, vote row) groups of the clean rows, before any filter."""
    shows = catalog.shows.select(*SHOW_ATTRIBUTES)
    # Repeated vote rows collapse where they lie, before the join.
    votes = catalog.votes.filter(F.col("vote_count") > 0) if voted_only else catalog.votes
    joined = shows.join(votes.distinct(), "show_id", "inner" if voted_only else "left")
    return joined.select(*GROUP_COLUMNS)


def build_features(catalog: CleanCatalog, labels: list[str] | None = None, strict: bool = False) -> DataFrame:
    """One feature row per show and vote row that passes the training filter.

    Default: every NULL numeric becomes 0 before filtering, so an undated show
    trains with decade 0 and a missing adult flag counts as 0.  ``strict``
    fills only the genre flags first and drops groups with a NULL decade,
    run time, vote count or adult flag.
    """
    labels = labels if labels is not None else catalog.genre_labels()
    flag_cols = genre_columns(labels)
    flags = genre_flags(catalog.genre_links, labels)
    groups = feature_groups(catalog, voted_only=True)
    rows = fill_zero(groups.join(flags, "show_id", "left"), flag_cols)
    if strict:
        required = ["decade", "episode_run_time", "vote_count", "adult"]
        rows = training_filter(rows.dropna(subset=required))
        rows = fill_zero(rows, ["popularity", "vote_average", "number_of_seasons", "number_of_episodes"])
    else:
        rows = training_filter(fill_zero(rows, [c for c in GROUP_COLUMNS if c not in ("show_id", "name")]))
    return with_derived_features(rows).select(*GROUP_COLUMNS, *flag_cols, *DERIVED_COLUMNS)


def genre_multi_hot(catalog: CleanCatalog, labels: list[str] | None = None) -> DataFrame:
    """One row per cleaned show with its 0/1 genre flags."""
    labels = labels if labels is not None else catalog.genre_labels()
    flag_cols = genre_columns(labels)
    flags = genre_flags(catalog.genre_links, labels)
    return fill_zero(catalog.shows.select("show_id").join(flags, "show_id", "left"), flag_cols).select(
        "show_id", *flag_cols
    )


def name_facets(features: DataFrame) -> DataFrame:
    """Distinct non-NULL titles of feature rows, ranked in binary order."""
    names = features.select("name").filter(F.col("name").isNotNull()).distinct()
    return global_rank(names, [("name", "asc")])


# Queries over a catalog folder -------------------------------------------------


def build_feature_table_query(spark: SparkSession, path: str) -> DataFrame:
    return build_features(load_clean_catalog(spark, path))


def training_features_strict_query(spark: SparkSession, path: str) -> DataFrame:
    return build_features(load_clean_catalog(spark, path), strict=True)


def genre_multi_hot_query(spark: SparkSession, path: str) -> DataFrame:
    return genre_multi_hot(load_clean_catalog(spark, path))


def show_name_facets_query(spark: SparkSession, path: str) -> DataFrame:
    return name_facets(build_feature_table_query(spark, path))
