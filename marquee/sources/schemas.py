"""Declared schemas of the nine raw catalog tables.

Reading with a declared schema skips inference (an extra pass over the data)
and pins the types every operator relies on.  Keys of the satellite tables are
64-bit; the show dump keeps its key as raw text because the dump holds badly
split records whose key is not a number.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOWS = _schema(
    ("show_id", StringType()),
    ("name", StringType()),
    ("overview", StringType()),
    ("popularity", DoubleType()),
    ("number_of_seasons", IntegerType()),
    ("number_of_episodes", IntegerType()),
    ("eposide_run_time", IntegerType()),
    ("adult", IntegerType()),
    ("status_id", IntegerType()),
    ("type_id", IntegerType()),
    ("updated_at", TimestampType()),
)

SHOW_VOTES = _schema(("show_id", LongType()), ("vote_average", DoubleType()), ("vote_count", IntegerType()))
GENRES = _schema(("show_id", LongType()), ("genre_type_id", IntegerType()))
NETWORKS = _schema(("show_id", LongType()), ("network_type_id", IntegerType()))
AIR_DATES = _schema(("show_id", LongType()), ("is_first", IntegerType()), ("date", DateType()))
NETWORK_TYPES = _schema(("network_type_id", IntegerType()), ("network_name", StringType()))
GENRE_TYPES = _schema(("genre_type_id", IntegerType()), ("genre_name", StringType()))
STATUS_TYPES = _schema(("status_id", IntegerType()), ("status_name", StringType()))
SHOW_TYPES = _schema(("type_id", IntegerType()), ("type_name", StringType()))

CATALOG_SCHEMAS: dict[str, StructType] = {
    "shows": SHOWS,
    "show_votes": SHOW_VOTES,
    "genres": GENRES,
    "networks": NETWORKS,
    "air_dates": AIR_DATES,
    "network_types": NETWORK_TYPES,
    "genre_types": GENRE_TYPES,
    "status_types": STATUS_TYPES,
    "show_types": SHOW_TYPES,
}

SHOW_COLUMNS = [f.name for f in SHOWS.fields]

# Links to countries and languages, read by the international catalog alone.
INTERNATIONAL_SCHEMAS: dict[str, StructType] = {
    "show_countries": _schema(("show_id", LongType()), ("country_type_id", LongType())),
    "show_languages": _schema(("show_id", LongType()), ("language_type_id", LongType())),
    "country_types": _schema(("country_type_id", LongType()), ("country_name", StringType())),
    "language_types": _schema(("language_type_id", LongType()), ("language_name", StringType())),
}
