"""Token counts by source, language and tokenizer, kept current by signed changes.

A batch of inserted, deleted or recounted documents is reduced to signed sums and appended
as one file, which appears whole or not at all.  Totals add up the batches, each counted
once however often it was sent, so a load that broke off can simply be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.mixing import word_count
from marquee.llm.tokens import TOKEN, read_vocabulary, slices, vocabulary_path, word_encoder
from marquee.session import materialize, work_dir
from marquee.sources.tables import parquet_scan, table_path
from marquee.streaming.changelog import path_exists

GROUP = ["source", "lang", "tokenizer"]
BATCHES = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"


def token_counts(docs: DataFrame, vocabulary_file: str, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, source, lang, tokenizer and tokens of every row.

    Null and empty texts have no tokens.  Rows that repeat an id, or have none, count each.
    """
    vocabulary = read_vocabulary(vocabulary_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            for rows in slices(batch):
                tokens = [len(ids) // TOKEN.itemsize for ids in encoder.encode_all(rows["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays([rows["id"], rows["source"], rows["lang"], pa.array(tokens, pa.int64())],
                                                 ["id", "source", "lang", "tokens"])

    docs = docs.select(F.col(id_col).alias("id"), F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    kind = docs.schema["id"].dataType.simpleString()
    counted = docs.mapInArrow(count, f"id {kind}, source string, lang string, tokens long")
    return counted.select(F.col("id").alias(id_col), "source", "lang", F.lit(tokenizer).alias("tokenizer"), "tokens")


def inserted(counts: DataFrame) -> DataFrame:
    """The change that adds these documents."""
    return counts.select(*GROUP, F.lit(1).cast("long").alias("documents"), F.coalesce("tokens", F.lit(0)).alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """The change that takes these documents away."""
    return inserted(counts).select(*GROUP, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """The change from old counts to new ones, for an edited text as for another tokenizer."""
    return deleted(before).unionByName(inserted(after))


def _batches(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(BATCHES).parquet(store) if path_exists(spark, store) else spark.createDataFrame([], BATCHES)


def commit_batch(store: str, batch: str, changes: DataFrame) -> bool:
    """Add signed ``changes`` to the totals in ``store``; False if the batch was there already.

    Null sources and languages are groups of their own.  A batch without changes is recorded
    too.  One writer at a time may append to a store.
    """
    spark = changes.sparkSession
    if not _batches(spark, store).where(F.col("batch") == batch).isEmpty():
        return False
    sums = changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    mark = spark.range(1).select(*[F.lit(None).cast("string").alias(c) for c in GROUP],
                                 F.lit(0).cast("long").alias("documents"), F.lit(0).cast("long").alias("tokens"))
    sums = sums.unionByName(mark).withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)})
    sums.coalesce(1).write.mode("append").parquet(store)  # one row per group, in one file
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, lang and tokenizer over all batches; groups without documents are left out."""
    batches = _batches(spark, store)
    once = batches.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    totals = batches.join(once, ["batch", "attempt"]).groupBy(*GROUP).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 OR tokens != 0")


def token_rollup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all documents: counted by words as they arrive, then revised to the tokenizer's counts."""
    docs = parquet_scan(spark, table_path(folder, "documents"))
    first = docs.select("source", "lang", F.lit("words").alias("tokenizer"), word_count(F.col("text")).alias("tokens"))
    counts = materialize(token_counts(docs, vocabulary_path("word_bpe_49k.json"), "word_bpe_49k"), "token_counts")
    store = work_dir(spark, "token_totals")
    commit_batch(store, "arrived", inserted(first))
    commit_batch(store, "tokenized", revised(first, counts))
    return token_totals(spark, store)
