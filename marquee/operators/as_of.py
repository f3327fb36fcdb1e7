"""Joining each event with what was known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize


def as_of_join(events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str) -> DataFrame:
    """``events`` with the columns of the last state of their key at or before ``event_time``.

    Both tables are cut into ranges by key and time, so a key with very many rows spans several
    tasks.  A range learns the last state before it from one row per key and range.  Events before
    the first state, and rows without a key or time, are left out.  A key has one state per time.
    """
    taken = [c for c in states.columns if c not in (key, state_time)]
    state, event = F.struct(*taken), F.struct(*[c for c in events.columns if c != key])
    as_state = states.select(key, F.col(state_time).alias("_at"), F.lit(0).alias("_event"), state.alias("_state"))
    as_event = events.select(key, F.col(event_time).alias("_at"), F.lit(1).alias("_event"), event.alias("_row"))
    rows = as_state.unionByName(as_event, allowMissingColumns=True).filter(F.col(key).isNotNull() & F.col("_at").isNotNull())
    ranges = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(rows.repartitionByRange(ranges, key, "_at", "_event").withColumn("_range", F.spark_partition_id()),
                       "timeline")

    part = [key, "_range"]
    last = rows.groupBy(*part).agg(F.max_by("_state", F.when(F.col("_event") == 0, F.col("_at"))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = last.select(*part, F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    so_far = Window.partitionBy(*part).orderBy("_at", "_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = rows.withColumn("_known", F.last("_state", ignorenulls=True).over(so_far)).filter("_event = 1").join(before, part)
    known = known.withColumn("_known", F.coalesce("_known", "_before")).filter(F.col("_known").isNotNull())
    return known.select(key, "_row.*", "_known.*")
