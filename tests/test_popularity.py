import datetime as dt
import random

import pandas as pd
import pytest

from marquee.operators.as_of import as_of_join
from marquee.operators.records import complete_records
from marquee.plans.popularity import popularity_percentiles, update_daily_summaries
from marquee.sources.schemas import SHOWS
from marquee.sources.tables import read_table


def test_as_of_join_equals_plain_comparison(spark):
    rng = random.Random(5)
    keys = [1] * 40 + [2, 3, 4, None]  # one key holds most rows
    states = sorted({(rng.choice(keys), rng.randrange(500)) for _ in range(900)}, key=str) + [(2, None)]
    events = [(rng.choice([*keys, 9]), rng.choice([rng.randrange(520), None] + [rng.randrange(520)] * 9), i) for i in range(900)]
    joined = as_of_join(spark.createDataFrame(events, "k int, at int, event int"),
                        spark.createDataFrame([(k, t, f"{k}-{t}") for k, t in states], "k int, since int, state string"), "k", "at", "since")
    expected = set()
    for k, at, i in events:
        known = [t for key, t in states if key == k and k is not None and None not in (t, at) and t <= at]
        if known:
            expected.add((k, at, i, f"{k}-{max(known)}"))
    assert set(map(tuple, joined.collect())) == expected and joined.count() == len(expected)


def within_one_percent(values, answer, q):
    n = len(values)
    return answer in set(values) and (values < answer).sum() <= (q + 0.01) * n and (values <= answer).sum() >= (q - 0.01) * n


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_percentiles_are_close_in_rank(spark, data_root, scratch, folder):
    shows = read_table(spark, f"{data_root}/{folder}", "shows")
    update_daily_summaries(shows, f"{scratch}/days")
    got = popularity_percentiles(spark, f"{scratch}/days").toPandas()
    records = complete_records(shows.distinct()).select("popularity", "updated_at").toPandas()
    day = pd.to_datetime(records.updated_at).dt
    groups = {"day": day.date, "month": day.date.map(lambda d: d.replace(day=1)), "year": day.date.map(lambda d: d.replace(month=1, day=1))}
    expected = {(p, start): v.popularity for p, g in groups.items() for start, v in records.groupby(g)}
    assert {(r.period, r.start) for r in got.itertuples()} == set(expected)
    for r in got.itertuples():
        values = expected[r.period, r.start]
        assert r.records == len(values) and r.p50 <= r.p90 <= r.p99
        assert all(within_one_percent(values, a, q) for a, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)))


def test_new_records_replace_the_summaries_of_their_days(spark, scratch):
    def records(*rows):  # invented exports
        return spark.createDataFrame([(str(k), "A", None, float(p), 1, 1, 1, 0, 1, 1, dt.datetime(2025, m, d, tzinfo=dt.timezone.utc))
                                      for k, p, m, d in rows], SHOWS)

    first, late = records((1, 1, 1, 1), (2, 3, 1, 2), (3, 5, 2, 1)), records((4, 9, 1, 2), (4, 9, 1, 2))
    folder = f"{scratch}/days"
    update_daily_summaries(first, folder)
    update_daily_summaries(first.union(late), folder, arrived=late)
    assert spark.read.parquet(folder).groupBy("summary").count().orderBy("summary").toPandas()["count"].tolist() == [3, 1]
    got = {(r.period, str(r.start)): (r.records, r.p50, r.p99) for r in popularity_percentiles(spark, folder).collect()}
    assert got[("day", "2025-01-02")] == (2, 3.0, 9.0) and got[("month", "2025-02-01")] == (1, 5.0, 5.0)
    assert got[("month", "2025-01-01")][0] == 3 and got[("year", "2025-01-01")][0] == 4
