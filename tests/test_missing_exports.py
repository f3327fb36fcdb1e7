import datetime as dt

from marquee.sources.schemas import SHOWS
from marquee.streaming.missing_exports import run_missing_exports_stream

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_missing_shows_follow_every_delivery(spark, scratch):
    # Invented exports: (key, days after the start), in two deliveries with a restart in between.
    def deliver(*rows):
        records = [(k, None, None, None, 1, 1, 1, 0, 1, 1, START + dt.timedelta(days=d)) for k, d in rows]
        spark.createDataFrame(records, SHOWS).repartition(3).write.mode("append").parquet(f"{scratch}/in")
        found = run_missing_exports_stream(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=1).collect()
        return {r.show_id: ((r.last_exported.astimezone(dt.timezone.utc) - START).days, r.days_missing) for r in found}

    assert deliver(("1", 0), (" 2", 5), ("3", 35), ("3", 35), ("x", 34), (None, 30)) == {1: (0, 35)}
    # The first returns, an older record of the third comes late, and a bad key moves the clock.
    assert deliver(("1", 40), ("3", 1), ("N/A", 70.5), ("2", 5)) == {1: (40, 30), 2: (5, 65), 3: (35, 35)}
    assert deliver(("2", 70)) == {1: (40, 30), 3: (35, 35)}
