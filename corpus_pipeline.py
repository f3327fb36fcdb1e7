"""From raw documents to packed training windows, in five stages.

Each stage works on what the one before it kept.  ``run`` writes every stage's rows to the
shared folder and goes on from there, so a lost executor costs a stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.line_dedup import without_repeated_lines
from marquee.llm.mixing import mixture
from marquee.llm.ngram_join import similar_documents
from marquee.llm.packing import pack_mixture
from marquee.llm.tokens import vocabulary_path
from marquee.llm.toxicity import TOXIC, fit_toxicity, toxicity
from marquee.session import materialize
from marquee.sources.tables import parquet_scan, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that a model learned from the labelled ones calls toxic."""
    model = fit_toxicity(docs, parquet_scan(spark, table_path(folder, "labels")))
    return docs.where(toxicity(F.col("text"), model)["score"] < TOXIC)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has, and documents of which nothing is left."""
    left = without_repeated_lines(docs).where("removed_lines = 0 OR text RLIKE '\\\\S'")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and all documents without an id."""
    first = similar_documents(docs, n=5, percent=80).where("doc_id = component_id").select("doc_id")
    # These ids grow with the documents, so they are never broadcast.
    first = materialize(first, "first_documents").hint("merge")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target weights."""
    return mixture(docs, weights=(5, 2, 1))[1]


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into windows that hold all sources in proportion."""
    return pack_mixture(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packed pieces."""
    docs = parquet_scan(spark, table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
