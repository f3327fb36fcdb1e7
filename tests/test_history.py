"""A show's versions are numbered and dated the same whichever task holds them."""

import datetime as dt

from marquee.plans.history import show_history
from marquee.sources.schemas import SHOWS


def test_versions_of_one_show_span_ranges(spark):
    # Made up for the test: one show with 400 exports, its popularity changing every fourth time.
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("7", "A", None, float(i // 4 + 1), 1, 1, 1, 0, 1, 1, start + dt.timedelta(days=i)) for i in range(400)]
    rows.append(("7", "Undated", None, 1.0, 1, 1, 1, 0, 1, 1, None))
    history = show_history(spark.createDataFrame(rows, SHOWS)).orderBy("version").collect()
    assert [r.version for r in history] == list(range(1, 102))
    assert history[0].name == "Undated" and history[0].valid_from is None
    assert [r.popularity for r in history[1:]] == [float(i) for i in range(1, 101)]
    assert all(a.valid_to == b.valid_from for a, b in zip(history, history[1:]))
    assert [r.is_current for r in history] == [False] * 100 + [True]
