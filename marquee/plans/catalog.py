"""The serving catalog and the queries the application answers from it.

The catalog has one row per show and distinct vote row (adult = 0, at least
one vote) with the show's genres joined as text, one network and the
vote-weighted score ``vote_quality``.  It is rolled up from the factored clean
catalog: genres and networks are reduced to one value per show *before* the
join, so the genre x network product is never materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.derived import vote_quality
from marquee.functions.display import (
    NO_GENRE_LABEL,
    UNKNOWN_NETWORK_LABEL,
    decade_label,
    label_or_default,
    rating_band,
    rounded_rating,
    seasons_label,
)
from marquee.operators.ordering import rank_few
from marquee.operators.ranking import (
    best_per_name_top_k,
    best_per_name_top_k_per_group,
    explode_matching_labels,
    search_filter,
)
from marquee.plans.cleaning import CleanCatalog, load_clean_catalog

CATALOG_COLUMNS = [
    "show_id",
    "name",
    "popularity",
    "vote_average",
    "vote_count",
    "decade",
    "number_of_seasons",
    "number_of_episodes",
    "episode_run_time",
    "status_name",
    "genres",
    "network",
    "vote_quality",
]

# Season ranges the search offers, as (min_seasons, max_seasons).
SEASON_RANGES = [(1, 1), (2, 3), (4, 7), (8, 999)]


def genre_text_per_show(catalog: CleanCatalog) -> DataFrame:
    """show_id and its distinct genre labels, sorted in binary order and joined by ', '."""
    return catalog.genre_links.groupBy("show_id").agg(
        F.array_join(F.array_sort(F.collect_set("genre_name")), ", ").alias("genres")
    )


def network_per_show(catalog: CleanCatalog) -> DataFrame:
    """show_id and its smallest non-NULL network label."""
    return catalog.network_links.groupBy("show_id").agg(F.min("network_name").alias("network"))


def serving_catalog(catalog: CleanCatalog) -> DataFrame:
    shows = catalog.shows.filter(F.col("adult") == 0)
    # Repeated vote rows collapse where they lie, so a show with very many never meets the join with them.
    votes = catalog.votes.filter(F.col("vote_count") > 0).distinct()
    joined = (
        shows.join(votes, "show_id")
        .join(genre_text_per_show(catalog), "show_id", "left")
        .join(network_per_show(catalog), "show_id", "left")
    )
    return joined.select(
        "show_id",
        "name",
        "popularity",
        "vote_average",
        "vote_count",
        "decade",
        "number_of_seasons",
        "number_of_episodes",
        "episode_run_time",
        "status_name",
        label_or_default("genres", NO_GENRE_LABEL).alias("genres"),
        "network",
        vote_quality("vote_average", "vote_count").alias("vote_quality"),
    )


def top_by_genre(catalog_rows: DataFrame, genre: str, n: int = 5, exact: bool = False,
                 min_votes: int = 10) -> DataFrame:
    """The n best titles by vote_quality whose genres match ``genre``."""
    return best_per_name_top_k(search_filter(catalog_rows, genre=genre, min_votes=min_votes, exact_genre=exact), n)


def search(catalog_rows: DataFrame, genre: str | None = None, decade: int | None = None,
           min_rating: float | None = 0, min_votes: int = 10, seasons: tuple[int, int] | None = None,
           n: int = 5) -> DataFrame:
    """Multi-filter search ranked by vote_quality, one row per title."""
    filtered = search_filter(catalog_rows, genre, decade, min_rating, min_votes, seasons)
    return best_per_name_top_k(filtered, n)


def top_by_every_genre(catalog_rows: DataFrame, labels: list[str], n: int = 5) -> DataFrame:
    """``top_by_genre`` for every label at once: one job, grouped by label."""
    matched = explode_matching_labels(search_filter(catalog_rows, min_votes=10), labels)
    top = best_per_name_top_k_per_group(matched, ["genre"], n)
    return top.select("genre", "rank", "show_id", "name", "vote_count", "vote_quality")


def top_by_genre_and_decade(catalog_rows: DataFrame, labels: list[str], n: int = 5) -> DataFrame:
    """The search's top n for every (genre label, decade) pair, no rating filter."""
    rows = explode_matching_labels(search_filter(catalog_rows, min_votes=10), labels).filter(
        F.col("decade").isNotNull()
    )
    top = best_per_name_top_k_per_group(rows, ["genre", "decade"], n)
    return top.select("genre", "decade", "rank", "show_id", "name", "vote_average", "vote_quality")


def search_by_length_range(catalog_rows: DataFrame, ranges=SEASON_RANGES, min_rating: float = 6.0,
                           n: int = 5) -> DataFrame:
    """The search's top n for each season range, rating at least ``min_rating``."""
    filtered = search_filter(catalog_rows, min_rating=min_rating, min_votes=10)
    range_array = F.array(*[F.struct(F.lit(lo).alias("min_seasons"), F.lit(hi).alias("max_seasons"))
                            for lo, hi in ranges])
    seasons = F.col("number_of_seasons")
    matched = filtered.withColumn(
        "_range", F.explode(F.filter(range_array, lambda r: seasons.between(r["min_seasons"], r["max_seasons"])))
    ).select("*", "_range.min_seasons", "_range.max_seasons").drop("_range")
    top = best_per_name_top_k_per_group(matched, ["min_seasons", "max_seasons"], n)
    return top.select("min_seasons", "max_seasons", "rank", "show_id", "name", "number_of_seasons",
                      "vote_average", "vote_quality")


def genre_vocabulary(catalog_rows: DataFrame) -> DataFrame:
    """Distinct genre labels present in the catalog, ranked in binary order."""
    pieces = catalog_rows.select(F.explode(F.transform(F.split("genres", ", "), F.trim)).alias("genre"))
    labels = pieces.filter((F.col("genre") != "") & (F.col("genre") != NO_GENRE_LABEL)).distinct()
    return rank_few(labels, [("genre", "asc")])


def decade_facets(catalog_rows: DataFrame) -> DataFrame:
    decades = catalog_rows.select("decade").filter(F.col("decade").isNotNull()).distinct()
    return rank_few(decades, [("decade", "asc")])


def display_card_fields(catalog_rows: DataFrame) -> DataFrame:
    """Display values of every catalog row."""
    rating = rounded_rating("vote_average")
    return catalog_rows.select(
        "show_id",
        "name",
        rating.alias("rating"),
        F.col("vote_count").alias("votes"),
        decade_label("decade").alias("decade_label"),
        seasons_label("number_of_seasons").alias("seasons_label"),
        label_or_default("network", UNKNOWN_NETWORK_LABEL, ("", "nan")).alias("network_label"),
        "genres",
        rating_band(rating).alias("rating_band"),
    )


# Queries over a catalog folder -------------------------------------------------


def serving_catalog_query(spark: SparkSession, path: str) -> DataFrame:
    return serving_catalog(load_clean_catalog(spark, path))


def top_shows_by_genre_query(spark: SparkSession, path: str, genre: str = "Comedy") -> DataFrame:
    return top_by_genre(serving_catalog_query(spark, path), genre)


def top_shows_by_genre_exact_query(spark: SparkSession, path: str, genre: str = "Music") -> DataFrame:
    return top_by_genre(serving_catalog_query(spark, path), genre, exact=True)


def multi_filter_search_query(spark: SparkSession, path: str) -> DataFrame:
    return search(serving_catalog_query(spark, path), genre="Drama", decade=2010, min_rating=6.0,
                  min_votes=10, seasons=(2, 3), n=5)


def top_by_every_genre_query(spark: SparkSession, path: str) -> DataFrame:
    catalog = load_clean_catalog(spark, path)
    return top_by_every_genre(serving_catalog(catalog), catalog.genre_labels())


def top_by_genre_and_decade_query(spark: SparkSession, path: str) -> DataFrame:
    catalog = load_clean_catalog(spark, path)
    return top_by_genre_and_decade(serving_catalog(catalog), catalog.genre_labels())


def search_by_length_range_query(spark: SparkSession, path: str) -> DataFrame:
    return search_by_length_range(serving_catalog_query(spark, path))


def catalog_genre_vocabulary_query(spark: SparkSession, path: str) -> DataFrame:
    catalog = load_clean_catalog(spark, path)
    return genre_vocabulary(serving_catalog(catalog))


def decade_facets_query(spark: SparkSession, path: str) -> DataFrame:
    return decade_facets(serving_catalog_query(spark, path))


def display_card_fields_query(spark: SparkSession, path: str) -> DataFrame:
    return display_card_fields(serving_catalog_query(spark, path))
