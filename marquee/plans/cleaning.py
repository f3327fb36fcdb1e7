"""The cleaning job: raw catalog dump -> ``shows_clean``.

``shows_clean`` has one row per show x matching vote row x genre row x network
row (a side without a match counts once, as NULLs), labelled and dated.  The
model behind it, :class:`CleanCatalog`, keeps the four parts apart -- one row
per current show plus three satellite tables keyed by show -- so consumers
that only need per-show rollups (features, serving catalog, per-show counts)
aggregate each satellite first and never build the genre x network product.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.derived import decade, in_decade_range
from marquee.operators.fanout import join_all
from marquee.operators.lookups import first_air_dates, label_links, lookup_vocabulary
from marquee.operators.records import (
    bad_key_records,
    current_records,
    current_records_without,
    show_key_cast,
    with_valid_key,
)
from marquee.sources.sinks import parquet_overwrite
from marquee.sources.tables import CatalogTables, load_catalog

CLEAN_COLUMNS = [
    "show_id",
    "name",
    "popularity",
    "number_of_seasons",
    "number_of_episodes",
    "episode_run_time",
    "vote_average",
    "vote_count",
    "genre_name",
    "network_name",
    "status_name",
    "type_name",
    "first_air_date",
    "adult",
    "decade",
]


@dataclass(frozen=True)
class CleanCatalog:
    """The cleaned catalog, factored by show.

    shows: one row per current show inside the decade range, with status and
        type labels, first air date and decade.
    votes: vote rows (show_id, vote_average, vote_count), copies included.
    genre_links: (show_id, genre_name) per genre row, copies included.
    network_links: (show_id, network_name) per network row, copies included.
    keys: optional cheap superset of the keys in ``shows`` (used to pad the
        satellites for shows without rows; defaults to the keys of ``shows``).
    """

    shows: DataFrame
    votes: DataFrame
    genre_links: DataFrame
    network_links: DataFrame
    genre_types: DataFrame
    keys: DataFrame | None = None

    def genre_labels(self) -> list[str]:
        """The genre vocabulary in id order (a bounded lookup, size-checked)."""
        return lookup_vocabulary(self.genre_types, "genre_type_id", "genre_name")


def clean_shows(tables: CatalogTables) -> DataFrame:
    """Current show records, labelled, dated and restricted to decades 1900-2020 or none."""
    return label_current_shows(current_records_without(tables.shows, "overview"), tables)


def label_current_shows(current: DataFrame, tables: CatalogTables) -> DataFrame:
    """Label and date current records (show_id already a 64-bit key); apply the decade range."""
    labelled = label_links(label_links(current, tables.status_types, "status_id"), tables.show_types, "type_id")
    dated = labelled.join(first_air_dates(tables.air_dates), "show_id", "left")
    return (
        dated.select(
            "show_id",
            "name",
            "popularity",
            "number_of_seasons",
            "number_of_episodes",
            F.col("eposide_run_time").alias("episode_run_time"),
            "adult",
            "status_name",
            "type_name",
            "first_air_date",
            decade("first_air_date").alias("decade"),
        )
        .filter(in_decade_range("decade"))
    )


def build_clean_catalog(tables: CatalogTables, current: DataFrame | None = None) -> CleanCatalog:
    """Factor the clean catalog; ``current`` replaces the record choice over ``tables.shows``."""
    genre_links = label_links(tables.genres, tables.genre_types, "genre_type_id").select("show_id", "genre_name")
    network_links = label_links(tables.networks, tables.network_types, "network_type_id").select(
        "show_id", "network_name"
    )
    shows = clean_shows(tables) if current is None else label_current_shows(current, tables)
    # Any valid key is a superset of the current shows' keys and needs no record choice.
    keys = with_valid_key(tables.shows).select("show_id") if current is None else current.select("show_id")
    return CleanCatalog(
        shows=shows,
        keys=keys,
        votes=tables.show_votes.select("show_id", "vote_average", "vote_count"),
        genre_links=genre_links,
        network_links=network_links,
        genre_types=tables.genre_types,
    )


def clean_rows(catalog: CleanCatalog) -> DataFrame:
    """``shows_clean``: show x vote rows x genre rows x network rows, left-joined on show_id."""
    keys = catalog.keys if catalog.keys is not None else catalog.shows.select("show_id")
    satellites = [catalog.votes, catalog.genre_links, catalog.network_links]
    rows = join_all(catalog.shows, satellites, "show_id", keys)
    return rows.select(*CLEAN_COLUMNS)


def load_clean_catalog(spark: SparkSession, path: str) -> CleanCatalog:
    return build_clean_catalog(load_catalog(spark, path))


def write_parquet(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` as unpartitioned Parquet; an existing dataset is replaced only when asked."""
    parquet_overwrite(df, path, replace=replace)


def run_clean_catalog(spark: SparkSession, source: str, output: str, replace: bool = False) -> dict[str, str]:
    """Run the cleaning job: read the nine tables, set aside bad keys, write shows_clean.

    Returns the paths written: ``shows_clean`` and ``bad_keys`` under ``output``.
    With ``replace=True`` a previous run's outputs there are replaced.
    """
    tables = load_catalog(spark, source)
    out = output.rstrip("/")
    paths = {"bad_keys": f"{out}/bad_keys", "shows_clean": f"{out}/shows_clean"}
    write_parquet(bad_key_records(tables.shows), paths["bad_keys"], replace)
    write_parquet(clean_rows(build_clean_catalog(tables)), paths["shows_clean"], replace)
    return paths


# Queries over a catalog folder -------------------------------------------------


def show_key_cast_query(spark: SparkSession, path: str) -> DataFrame:
    """Every raw key with the 64-bit key it denotes."""
    return show_key_cast(load_catalog(spark, path).shows)


def bad_key_quarantine_query(spark: SparkSession, path: str) -> DataFrame:
    """Show records whose key is not a whole number, exactly as they arrived."""
    return bad_key_records(load_catalog(spark, path).shows)


def show_dedupe_query(spark: SparkSession, path: str) -> DataFrame:
    """The current complete record of every show."""
    return current_records(load_catalog(spark, path).shows)


def first_air_dates_query(spark: SparkSession, path: str) -> DataFrame:
    """Earliest flagged first air date per show, orphans included."""
    return first_air_dates(load_catalog(spark, path).air_dates)


def show_genre_labels_query(spark: SparkSession, path: str) -> DataFrame:
    """Every show-genre link with its genre name."""
    t = load_catalog(spark, path)
    return label_links(t.genres, t.genre_types, "genre_type_id")


def show_network_labels_query(spark: SparkSession, path: str) -> DataFrame:
    """Every show-network link with its network name as stored."""
    t = load_catalog(spark, path)
    return label_links(t.networks, t.network_types, "network_type_id")


def clean_rows_query(spark: SparkSession, path: str) -> DataFrame:
    """``shows_clean`` computed lazily, without writing it."""
    return clean_rows(load_clean_catalog(spark, path))


def clean_catalog_job_query(spark: SparkSession, path: str) -> DataFrame:
    """Run the cleaning job into a fresh folder under the shared checkpoint folder; read back shows_clean."""
    from marquee.session import work_dir

    paths = run_clean_catalog(spark, path, work_dir(spark, "clean_catalog"))
    return spark.read.parquet(paths["shows_clean"])
