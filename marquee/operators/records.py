"""Raw show records: key parsing, quarantine of bad keys, and the current record per show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.keys import parse_show_key
from marquee.operators.ordering import first_per_key, sort_key_struct

# Record choice among a show's records: newest export first, then the most
# popular, then the smallest name; remaining columns break any tie left.
CURRENT_RECORD_ORDER = [("updated_at", "desc"), ("popularity", "desc"), ("name", "asc")]


def show_key_cast(shows: DataFrame) -> DataFrame:
    """raw_key as stored and show_id, the 64-bit key it denotes (NULL when invalid)."""
    return shows.select(F.col("show_id").alias("raw_key"), parse_show_key("show_id").alias("show_id"))


def bad_key_records(shows: DataFrame) -> DataFrame:
    """Records whose key does not parse, every column exactly as stored."""
    return shows.filter(parse_show_key("show_id").isNull())


def with_valid_key(shows: DataFrame) -> DataFrame:
    """Records whose key parses, with show_id replaced by the 64-bit key."""
    return shows.withColumn("show_id", parse_show_key("show_id")).filter(F.col("show_id").isNotNull())


def complete_records(shows: DataFrame) -> DataFrame:
    """Valid-key records with a name and a popularity that is neither NULL nor NaN."""
    return with_valid_key(shows).filter(
        F.col("name").isNotNull() & F.col("popularity").isNotNull() & ~F.isnan("popularity")
    )


def current_records(shows: DataFrame) -> DataFrame:
    """One complete record per show key: the winner of the record choice."""
    return first_per_key(complete_records(shows), ["show_id"], CURRENT_RECORD_ORDER)


def current_records_without(shows: DataFrame, wide: str = "overview") -> DataFrame:
    """``current_records`` minus the ``wide`` column, without shuffling that column.

    The record choice looks at ``wide`` only after updated_at, popularity and
    name, so most keys are decided by narrow columns:

    1. records that agree on key, updated_at, popularity and name keep their least and
       greatest narrow row, and each key keeps its first such group -- two partial
       aggregates, so a key with very many records never lands whole in one task;
    2. when the two rows are equal, the output row is the same whichever record wins;
    3. only keys where they differ (a rare exact tie) are re-decided on full records,
       which a semi join with those few keys selects before anything wide is shuffled.

    The result equals ``current_records(shows).drop(wide)``.
    """
    complete = complete_records(shows)
    narrow = complete.drop(wide)
    row = F.struct(*[c for c in narrow.columns if c != "show_id"])
    alike = narrow.groupBy("show_id", *[c for c, _ in CURRENT_RECORD_ORDER]).agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    first = F.min(F.struct(sort_key_struct(alike, CURRENT_RECORD_ORDER).alias("_key"), "_lo", "_hi"))
    best = alike.groupBy("show_id").agg(first.alias("_best")).select("show_id", "_best._lo", "_best._hi")
    settled = best.filter(F.col("_lo") == F.col("_hi")).select("show_id", "_lo.*")
    tied = best.filter(F.col("_lo") != F.col("_hi")).select("show_id")
    resolved = first_per_key(complete.join(tied, "show_id", "left_semi"), ["show_id"], CURRENT_RECORD_ORDER)
    return settled.unionByName(resolved.drop(wide)).select(*narrow.columns)
