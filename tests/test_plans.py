"""Physical plans keep the properties the jobs are designed around."""

import pytest

from marquee.plans import catalog, cleaning, features, profiling


def _plan(df) -> str:
    df.collect()  # the plan then shows what adaptive execution made of it
    return df._jdf.queryExecution().executedPlan().toString()


QUERY_PATHS = {
    "serving_catalog": catalog.serving_catalog_query,
    "top_shows_by_genre": catalog.top_shows_by_genre_query,
    "top_by_every_genre": catalog.top_by_every_genre_query,
    "search_by_length_range": catalog.search_by_length_range_query,
    "feature_table": features.build_feature_table_query,
    "clean_rows": cleaning.clean_rows_query,
    "genre_distribution": profiling.genre_distribution_query,
    "numeric_summary": profiling.numeric_summary_query,
}


@pytest.mark.parametrize("name", sorted(QUERY_PATHS))
def test_no_python_udf_or_pair_product(spark, data_root, name):
    plan = _plan(QUERY_PATHS[name](spark, f"{data_root}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_catalog_never_reads_overview_outside_tie_breaks(spark, data_root):
    plan = _plan(catalog.serving_catalog_query(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "shows.parquet" in line]
    wide = [s for s in scans if "overview" in s]
    # Only the scan that settles exact ties on (updated_at, popularity, name) reads the synopsis.
    assert len(wide) == 1 and len(scans) > 1


def test_flag_filter_reaches_the_scan(spark, data_root):
    plan = _plan(cleaning.first_air_dates_query(spark, f"{data_root}/sf0.001"))
    scan = next(line for line in plan.splitlines() if "air_dates.parquet" in line)
    assert "EqualTo(is_first,1)" in scan


def test_top_k_plans(spark, data_root):
    top = _plan(catalog.top_shows_by_genre_query(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in top
    grid = _plan(catalog.top_by_every_genre_query(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in grid and "Partial" in grid
