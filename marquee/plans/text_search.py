"""Full-text search over titles and synopses, by a term index that is written once."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType

from marquee.operators.ordering import top_k
from marquee.operators.records import current_records
from marquee.plans.catalog import serving_catalog_query
from marquee.session import materialize, work_dir
from marquee.sources.sinks import parquet_overwrite
from marquee.sources.tables import read_table

# Usual BM25 settings: how soon repeats of a term stop to count, and the weight of text length.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


@F.pandas_udf(StringType())
def composed_lower(text: pd.Series) -> pd.Series:
    """Lower case in composed Unicode form, which Spark has no function for."""
    return text.str.lower().str.normalize("NFC")


def terms(text: Column) -> Column:
    """The runs of letters, marks and digits of a text, in order."""
    return F.regexp_extract_all(composed_lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


@F.pandas_udf(MapType(StringType(), LongType()))
def term_counts(found: pd.Series) -> pd.Series:
    """How often each term occurs in one text."""
    return found.map(lambda words: dict(Counter(words)), na_action="ignore")


def term_rows(cut: DataFrame) -> DataFrame:
    """How often each term occurs in each text (show_id, _t), ordered by term."""
    # Terms are counted inside each text, and the order by term serves the sums too: rows are shuffled once.
    counted = cut.select("show_id", F.size("_t").alias("length"), F.explode(term_counts("_t")).alias("term", "_n"))
    return counted.repartitionByRange("term", "show_id").groupBy("term", "show_id", "length").agg(
        F.sum("_n").alias("times")).sortWithinPartitions("term", "show_id")


def write_term_index(documents: DataFrame, output: str, replace: bool = False) -> None:
    """Index ``documents`` (show_id, name, text) under ``output``.

    ``documents`` there holds every text's length in terms; ``terms`` holds how often each
    term occurs in each text, ordered by term, so a search reads only its own terms' rows.
    """
    cut = documents.select("show_id", "name", terms(F.col("text")).alias("_t"))
    parquet_overwrite(cut.select("show_id", "name", F.size("_t").alias("length")), f"{output}/documents",
                      replace=replace)
    parquet_overwrite(term_rows(cut), f"{output}/terms", replace=replace)


def search_terms(spark: SparkSession, index: str, query: list[str], n: int = 20) -> DataFrame:
    """The n best documents for the distinct terms of ``query``, by BM25; ties go to the lower show_id."""
    documents = spark.read.parquet(f"{index}/documents")
    hits = spark.read.parquet(f"{index}/terms").filter(F.col("term").isin(sorted(set(query))))
    size = documents.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).first()
    # One row per term of the query.
    known = hits.groupBy("term").agg(F.count(F.lit(1)).alias("_d"))
    rarity = F.log(1 + (size["n"] - F.col("_d") + 0.5) / (F.col("_d") + 0.5))
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(size["mean"]))
    part = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + norm)
    scored = hits.join(known, "term").groupBy("show_id").agg(
        F.count(F.lit(1)).cast("int").alias("matched"), F.sum(part).alias("score"))
    best = top_k(scored.withColumn("_s", F.round("score", 9)), [("_s", "desc"), ("show_id", "asc")], n)
    # At most n rows.
    return documents.join(F.broadcast(best), "show_id").select("rank", "show_id", "name", "matched", "score").orderBy(
        "rank")


def catalog_documents(spark: SparkSession, path: str) -> DataFrame:
    """Title and synopsis of every show in the serving catalog."""
    served = serving_catalog_query(spark, path).select("show_id").distinct()
    records = current_records(read_table(spark, path, "shows")).join(served, "show_id", "left_semi")
    # Written once: the index reads the texts twice and the default query once more.
    records = materialize(records.select("show_id", "name", "overview", "popularity"), "documents")
    return records.withColumn("text", F.concat_ws(" ", "name", F.coalesce("overview", F.lit(""))))


def title_synopsis_search_query(spark: SparkSession, path: str, query: str | None = None) -> DataFrame:
    """Search for ``query``, or for the first five terms of the most popular show's synopsis."""
    documents = catalog_documents(spark, path)
    index = work_dir(spark, "term_index")
    write_term_index(documents, index)
    if query is None:
        chosen = documents.filter(F.col("overview").isNotNull()).orderBy(F.col("popularity").desc(), "show_id").limit(1)
        row = chosen.select(F.slice(terms(F.col("overview")), 1, 5).alias("t")).first()
    else:
        row = spark.createDataFrame([(query,)], "q string").select(terms(F.col("q")).alias("t")).first()
    return search_terms(spark, index, row["t"] if row else [])
