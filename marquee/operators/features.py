"""Feature building: genre flags, zero fills, training filters and derived scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.derived import content_density, length_bucket, popularity_bucket, vote_quality
from marquee.functions.names import genre_column

GROUP_COLUMNS = [
    "show_id",
    "name",
    "popularity",
    "vote_average",
    "vote_count",
    "number_of_seasons",
    "number_of_episodes",
    "episode_run_time",
    "decade",
    "adult",
]
DERIVED_COLUMNS = ["serie_length", "vote_quality", "content_density", "popularity_cat"]


def genre_columns(labels: Sequence[str]) -> list[str]:
    return [genre_column(label) for label in labels]


def genre_flags(links: DataFrame, labels: Sequence[str], key: str = "show_id",
                label_col: str = "genre_name") -> DataFrame:
    """One row per key with a 0/1 column per label: 1 when any link row has it.

    A fixed vocabulary replaces a pivot's value-discovery job, and no column is
    ever named after a NULL label.  ``max`` is aggregated partially, so a key
    with very many link rows is reduced map-side.
    """
    flags = [
        F.max(F.when(F.col(label_col) == label, 1).otherwise(0)).cast("int").alias(genre_column(label))
        for label in labels
    ]
    return links.groupBy(key).agg(*flags)


def with_derived_features(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        length_bucket("number_of_seasons").alias("serie_length"),
        vote_quality("vote_average", "vote_count").alias("vote_quality"),
        content_density("number_of_episodes", "number_of_seasons").alias("content_density"),
        popularity_bucket("popularity").alias("popularity_cat"),
    )


def training_filter(df: DataFrame) -> DataFrame:
    """0 <= episode_run_time < 180, vote_count > 0 and adult = 0."""
    rt = F.col("episode_run_time")
    return df.filter((rt >= 0) & (rt < 180) & (F.col("vote_count") > 0) & (F.col("adult") == 0))


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.na.fill(0, subset=list(columns))
