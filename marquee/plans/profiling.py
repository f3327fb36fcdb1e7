"""The cleaning job's profile, computed without materializing ``shows_clean``.

Every clean row is one (show, vote row, genre row, network row) combination,
so a show contributes ``v * g * n`` clean rows, where v, g and n are its vote,
genre and network row counts (each at least 1, since a missing side counts
once as NULLs).  Row-weighted counts -- distributions, stage counts -- are
sums of these multiplicities over per-show aggregates, which never builds the
product.  The numeric summary, whose statistics are defined over the rows
themselves, runs over the clean rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ordering import top_k
from marquee.operators.profile import describe_numeric, describe_weighted, null_profile, ranked_counts
from marquee.functions.keys import parse_show_key
from marquee.operators.records import complete_records
from marquee.plans.catalog import serving_catalog
from marquee.plans.cleaning import CLEAN_COLUMNS, CleanCatalog, clean_rows, load_clean_catalog
from marquee.plans.features import build_features, feature_groups
from marquee.session import materialize
from marquee.sources.tables import CatalogTables, load_catalog

MEASURES = ["popularity", "number_of_seasons", "number_of_episodes", "episode_run_time", "vote_average",
            "vote_count"]


def _count_per_show(df: DataFrame, alias: str) -> DataFrame:
    return df.groupBy("show_id").agg(F.count(F.lit(1)).alias(alias))


def _at_least_one(c: str) -> Column:
    return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1)).cast("bigint")


def show_multiplicity(catalog: CleanCatalog) -> DataFrame:
    """Per clean show: v, g, n (row counts of each side, at least 1) and rows = v * g * n."""
    v = _count_per_show(catalog.votes, "v")
    g = _count_per_show(catalog.genre_links, "g")
    n = _count_per_show(catalog.network_links, "n")
    joined = catalog.shows.select("show_id").join(v, "show_id", "left").join(g, "show_id", "left").join(
        n, "show_id", "left"
    )
    return joined.select(
        "show_id",
        _at_least_one("v").alias("v"),
        _at_least_one("g").alias("g"),
        _at_least_one("n").alias("n"),
    ).withColumn("rows", F.col("v") * F.col("g") * F.col("n"))


def genre_row_counts(catalog: CleanCatalog) -> DataFrame:
    """genre_name (NULL is a group) and the number of clean rows holding it."""
    mult = show_multiplicity(catalog)
    per_link = catalog.genre_links.groupBy("show_id", "genre_name").agg(F.count(F.lit(1)).alias("links"))
    linked = per_link.join(mult, "show_id").select(
        "genre_name", (F.col("links") * F.col("v") * F.col("n")).alias("w")
    )
    without = mult.join(per_link.select("show_id").distinct(), "show_id", "left_anti").select(
        F.lit(None).cast("string").alias("genre_name"), F.col("rows").alias("w")
    )
    return linked.unionByName(without).groupBy("genre_name").agg(F.sum("w").cast("bigint").alias("count"))


def attribute_row_counts(catalog: CleanCatalog, column: str) -> DataFrame:
    """A per-show attribute (status_name, decade, ...) and its number of clean rows."""
    mult = show_multiplicity(catalog)
    return (
        catalog.shows.select("show_id", column)
        .join(mult, "show_id")
        .groupBy(column)
        .agg(F.sum("rows").cast("bigint").alias("count"))
    )


def genre_distribution(catalog: CleanCatalog) -> DataFrame:
    return ranked_counts(genre_row_counts(catalog), "genre_name",
                         [("count", "desc"), ("genre_name", "asc", "nulls_first")], few=True)


def status_distribution(catalog: CleanCatalog) -> DataFrame:
    return ranked_counts(attribute_row_counts(catalog, "status_name"), "status_name",
                         [("count", "desc"), ("status_name", "asc", "nulls_first")], few=True)


def decade_distribution(catalog: CleanCatalog) -> DataFrame:
    return ranked_counts(attribute_row_counts(catalog, "decade"), "decade", [("decade", "asc", "nulls_first")],
                         few=True)


def network_row_counts(catalog: CleanCatalog) -> DataFrame:
    """network_name (NULL is a group) and the number of clean rows holding it."""
    mult = show_multiplicity(catalog)
    per_link = catalog.network_links.groupBy("show_id", "network_name").agg(F.count(F.lit(1)).alias("links"))
    linked = per_link.join(mult, "show_id").select(
        "network_name", (F.col("links") * F.col("v") * F.col("g")).alias("w")
    )
    without = mult.join(per_link.select("show_id").distinct(), "show_id", "left_anti").select(
        F.lit(None).cast("string").alias("network_name"), F.col("rows").alias("w")
    )
    return linked.unionByName(without).groupBy("network_name").agg(F.sum("w").cast("bigint").alias("count"))


def network_distribution(catalog: CleanCatalog) -> DataFrame:
    """Clean rows per network label, most frequent first; shows how far one network dominates."""
    return ranked_counts(network_row_counts(catalog), "network_name",
                         [("count", "desc"), ("network_name", "asc", "nulls_first")])


def genre_show_counts(catalog: CleanCatalog) -> DataFrame:
    """Distinct clean shows per non-NULL genre label."""
    links = catalog.genre_links.filter(F.col("genre_name").isNotNull()).join(
        catalog.shows.select("show_id"), "show_id", "left_semi"
    )
    return links.distinct().groupBy("genre_name").agg(F.count(F.lit(1)).cast("bigint").alias("shows"))


def _doubles(cols: list[str]) -> list[Column]:
    return [F.col(c).cast("double").alias(c) for c in cols]


def _null_doubles(cols: list[str]) -> list[Column]:
    return [F.lit(None).cast("double").alias(c) for c in cols]


SHOW_MEASURES = ["popularity", "number_of_seasons", "number_of_episodes", "episode_run_time"]
VOTE_MEASURES = ["vote_average", "vote_count"]


def numeric_summary(catalog: CleanCatalog) -> DataFrame:
    """Six measures over the clean rows, every copy counting.

    Without building the rows: a show's own measures appear in v * g * n
    clean rows and each of its vote rows in g * n, so the statistics are
    weighted sums over one row per show and one row per vote row.
    """
    mult = show_multiplicity(catalog)
    shows = catalog.shows.join(mult, "show_id").select(
        F.col("rows").alias("w"), *_doubles(SHOW_MEASURES), *_null_doubles(VOTE_MEASURES)
    )
    votes = catalog.votes.join(mult, "show_id").select(
        (F.col("g") * F.col("n")).alias("w"), *_null_doubles(SHOW_MEASURES), *_doubles(VOTE_MEASURES)
    )
    return describe_weighted(shows.unionByName(votes), MEASURES)


def numeric_summary_per_show(catalog: CleanCatalog) -> DataFrame:
    """Six measures over distinct (show, vote row) tuples, removing genre/network weighting."""
    tuples = catalog.shows.select(
        "show_id", "popularity", "number_of_seasons", "number_of_episodes", "episode_run_time"
    ).join(catalog.votes.distinct(), "show_id", "left")
    return describe_numeric(tuples, MEASURES)


def top_rows_by_popularity(catalog: CleanCatalog, n: int = 10) -> DataFrame:
    """The n most popular clean rows.

    Rows sort by popularity, then show_id, so the top n rows come from the top
    n shows; only their links (of at most n shows, hence broadcast) are read further.
    """
    order = [("popularity", "desc"), ("show_id", "asc"), ("genre_name", "asc", "nulls_first"),
             ("network_name", "asc", "nulls_first"), ("vote_count", "asc", "nulls_first"),
             ("vote_average", "asc", "nulls_first")]
    top_shows = materialize(
        catalog.shows.orderBy(F.col("popularity").desc_nulls_last(), F.col("show_id").asc()).limit(n), "top_shows")
    votes, genre_links, network_links = (
        links.join(F.broadcast(top_shows.select("show_id")), "show_id", "left_semi")
        for links in (catalog.votes, catalog.genre_links, catalog.network_links))
    narrowed = CleanCatalog(
        shows=top_shows,
        votes=votes,
        genre_links=genre_links,
        network_links=network_links,
        genre_types=catalog.genre_types,
        keys=top_shows.select("show_id"),
    )
    return top_k(clean_rows(narrowed), order, n)


def top_shows_by_popularity(catalog: CleanCatalog, n: int = 10) -> DataFrame:
    return top_k(catalog.shows.select("show_id", "name", "popularity"),
                 [("popularity", "desc"), ("show_id", "asc")], n)


def approx_distinct_profile(catalog: CleanCatalog, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of shows, titles, networks and genres in the clean rows.

    The four value streams are tagged and unioned, so one aggregate (partial
    sketches per task, merged after the shuffle) yields all four counts.
    """
    keys = catalog.shows.select("show_id")
    values = (
        catalog.shows.select(F.lit("shows").alias("tag"), F.col("show_id").cast("string").alias("v"))
        .unionByName(catalog.shows.select(F.lit("names").alias("tag"), F.col("name").alias("v")))
        .unionByName(catalog.network_links.join(keys, "show_id", "left_semi")
                     .select(F.lit("networks").alias("tag"), F.col("network_name").alias("v")))
        .unionByName(catalog.genre_links.join(keys, "show_id", "left_semi")
                     .select(F.lit("genres").alias("tag"), F.col("genre_name").alias("v")))
    )
    return values.agg(*[
        F.approx_count_distinct(F.when(F.col("tag") == t, F.col("v")), rsd).cast("bigint").alias(t)
        for t in ("shows", "names", "networks", "genres")
    ])


def _stage(name: str, df: DataFrame, count: Column | None = None) -> DataFrame:
    total = count if count is not None else F.count(F.lit(1))
    return df.agg(total.cast("bigint").alias("rows")).select(F.lit(name).alias("stage"), "rows")


def stage_row_counts(tables: CatalogTables, catalog: CleanCatalog) -> DataFrame:
    """Rows at each stage of cleaning, feature building and serving, as one lazy union."""
    key = parse_show_key("show_id")
    complete = key.isNotNull() & F.col("name").isNotNull() & F.col("popularity").isNotNull() & ~F.isnan("popularity")
    # The three record-level stages come from one scan of the show dump.
    raw = tables.shows.agg(
        F.count(F.lit(1)).alias("shows_raw"),
        F.count_if(key.isNotNull()).alias("valid_key"),
        F.count_if(complete).alias("complete"),
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("stage"), F.col(c).cast("bigint").alias("rows"))
                      for c in ("shows_raw", "valid_key", "complete")])
    stages = [
        raw.select(F.inline(pairs)),
        _stage("deduplicated", complete_records(tables.shows).select("show_id").distinct()),
        _stage("clean_rows", show_multiplicity(catalog), F.sum("rows")),
        _stage("feature_groups", feature_groups(catalog)),
        _stage("feature_rows", build_features(catalog)),
        _stage("catalog_rows", serving_catalog(catalog)),
    ]
    out = stages[0]
    for s in stages[1:]:
        out = out.unionByName(s)
    return out.select("stage", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def catalog_profile_report(tables: CatalogTables, catalog: CleanCatalog) -> DataFrame:
    """The cleaning job's printed profile as one long table.

    Columns: section, item, metric, value (text).  Sections: null_counts
    (raw shows), stage_counts, numeric_summary, top_rows (top ten by
    popularity), genre_distribution, status_distribution, decade_distribution.
    """
    def long(df: DataFrame, section: str, item: str, metrics: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                          for m in metrics])
        return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                         F.inline(pairs))

    nulls = null_profile(tables.shows).withColumn("item", F.lit("shows"))
    parts = [
        long(nulls, "null_counts", "item", tables.shows.columns),
        long(stage_row_counts(tables, catalog), "stage_counts", "stage", ["rows"]),
        long(numeric_summary(catalog), "numeric_summary", "measure", ["count", "mean", "stddev", "min", "max"]),
        long(top_rows_by_popularity(catalog), "top_rows", "rank", CLEAN_COLUMNS),
        long(genre_distribution(catalog), "genre_distribution", "rank", ["genre_name", "count"]),
        long(status_distribution(catalog), "status_distribution", "rank", ["status_name", "count"]),
        long(decade_distribution(catalog), "decade_distribution", "rank", ["decade", "count"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Queries over a catalog folder -------------------------------------------------


def null_count_profile_query(spark: SparkSession, path: str) -> DataFrame:
    return null_profile(load_catalog(spark, path).shows)


def numeric_summary_query(spark: SparkSession, path: str) -> DataFrame:
    return numeric_summary(load_clean_catalog(spark, path))


def numeric_summary_per_show_query(spark: SparkSession, path: str) -> DataFrame:
    return numeric_summary_per_show(load_clean_catalog(spark, path))


def top_rows_by_popularity_query(spark: SparkSession, path: str) -> DataFrame:
    return top_rows_by_popularity(load_clean_catalog(spark, path))


def top_shows_by_popularity_query(spark: SparkSession, path: str) -> DataFrame:
    return top_shows_by_popularity(load_clean_catalog(spark, path))


def genre_distribution_query(spark: SparkSession, path: str) -> DataFrame:
    return genre_distribution(load_clean_catalog(spark, path))


def network_distribution_query(spark: SparkSession, path: str) -> DataFrame:
    return network_distribution(load_clean_catalog(spark, path))


def genre_show_counts_query(spark: SparkSession, path: str) -> DataFrame:
    return genre_show_counts(load_clean_catalog(spark, path))


def status_distribution_query(spark: SparkSession, path: str) -> DataFrame:
    tables = load_catalog(spark, path)
    from marquee.plans.cleaning import build_clean_catalog

    return status_distribution(build_clean_catalog(tables))


def decade_distribution_query(spark: SparkSession, path: str) -> DataFrame:
    return decade_distribution(load_clean_catalog(spark, path))


def approx_distinct_profile_query(spark: SparkSession, path: str) -> DataFrame:
    return approx_distinct_profile(load_clean_catalog(spark, path))


def stage_row_counts_query(spark: SparkSession, path: str) -> DataFrame:
    from marquee.plans.cleaning import build_clean_catalog

    tables = load_catalog(spark, path)
    return stage_row_counts(tables, build_clean_catalog(tables))


def catalog_profile_report_query(spark: SparkSession, path: str) -> DataFrame:
    """The full profile; the current shows are written once and read by every section."""
    from dataclasses import replace

    from marquee.plans.cleaning import build_clean_catalog

    tables = load_catalog(spark, path)
    catalog = build_clean_catalog(tables)
    return catalog_profile_report(tables, replace(catalog, shows=materialize(catalog.shows, "current_shows")))
