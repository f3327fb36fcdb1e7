"""CSV dumps round-trip exactly, including quotes, commas, line breaks, blanks and NULLs."""

import datetime as dt

from marquee.sources.csv_dump import ingest_csv_dump, read_csv_dump, write_csv_dump
from marquee.sources.schemas import SHOWS
from marquee.sources.tables import read_table
from tests.oracle import normalized


def test_tricky_fields_round_trip(spark, scratch):
    ts = dt.datetime(2025, 1, 2, 3, 4, 5, 123456)
    # Made-up records for the test: quoting, separators, line breaks, blanks and NULLs.
    rows = [
        (" 12 ", 'He said ""hi"", then, left\nagain', "line1\r\nline2; \"x\"", 1.5, 1, 2, 3, 0, 1, 1, ts),
        ("", "", None, float("nan"), None, None, None, None, None, None, ts),
        ("N/A", None, "  padded  ", None, 0, 0, -5, 1, 7, 8, ts),
    ]
    df = spark.createDataFrame(rows, SHOWS)
    write_csv_dump(df, f"{scratch}/csv")
    back = read_csv_dump(spark, f"{scratch}/csv", SHOWS)
    assert back.count() == 3
    assert normalized(tuple(r) for r in back.collect()) == normalized(tuple(r) for r in df.collect())


def test_shows_table_round_trip(spark, data_root, scratch):
    shows = read_table(spark, f"{data_root}/odd", "shows")
    write_csv_dump(shows, f"{scratch}/csv")
    stored = ingest_csv_dump(spark, f"{scratch}/csv", SHOWS, f"{scratch}/parquet")
    assert normalized(tuple(r) for r in stored.collect()) == normalized(tuple(r) for r in shows.collect())
