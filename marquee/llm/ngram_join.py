"""Jaccard join of documents on word n-grams (shingles).

Two sets can only be similar if they share one of their few rarest shingles, their
prefix.  Documents are joined on prefix shingles alone.  Length and positional filters
apply inside that join, the suffix filter to each remaining pair once, and what is left is
verified on the whole sets.

Copies would make this quadratic, so documents with equal sets are joined as one, and
the documents sharing a prefix shingle are first held against one of them, the pivot.
Only pairs that this leaves in different components are then joined with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.session import materialize
from marquee.sources.tables import parquet_scan, table_path

SLOTS = 1 << 20  # counters that estimate how common a shingle is
BLOCK = 1 << 12  # counters that travel in one row
FAN_IN = 256  # tasks whose counters are added up at once
RANGES = 64  # parts of a set that the suffix filter compares


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-word shingles of a text; of all its words, if fewer."""
    words = (text or "").encode("utf-8").lower().split()  # on bytes: only A-Z and ASCII white space count
    h = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)
    if not len(h):
        return h
    n = min(n, len(h))
    out = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        out = (out ^ h[i:len(h) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    out.sort()
    return out[np.concatenate(([True], out[1:] != out[:-1]))]


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(SLOTS - 1)).astype(np.int64)


def shingle_counts(docs: DataFrame, n: int) -> np.ndarray:
    """How many documents hold the shingles of each slot, over all rows of ``docs`` (text).

    Each task counts into a table of fixed size; the tables are added up in two steps.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                sets = [shingle_set(text, n) for text in batch["text"].iloc[at:at + 1000]]
                total += np.bincount(_slot(np.concatenate(sets)), minlength=SLOTS)
        if total.any():
            yield pd.DataFrame({"task": TaskContext.get().partitionId() // FAN_IN, "block": range(SLOTS // BLOCK),
                                "counts": [x.tobytes() for x in total.reshape(-1, BLOCK)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in rows["counts"])
        return rows[:1].assign(counts=[total.tobytes()])

    schema = "task int, block int, counts binary"
    tables = docs.select("text").mapInPandas(count, schema)
    tables = tables.groupBy("block", "task").applyInPandas(add, schema).groupBy("block").applyInPandas(add, schema)
    total = np.zeros((SLOTS // BLOCK, BLOCK), np.int64)
    for row in tables.collect():
        total[row.block] = np.frombuffer(row.counts, np.int64)
    return total.ravel()


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per row: the set's size, a digest of it, its prefix, rarest shingle first, and its histogram."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, n))

    # On Arrow data: pandas would turn a column of ids into floats where one is null.
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows, out = batch.slice(at, 1000), []
                for text in rows["text"].to_pylist():
                    s = shingle_set(text, n)
                    if not len(s):
                        out.append((0, None, [], []))
                        continue
                    rare = s[np.argsort(counts.value[_slot(s)], kind="stable")]
                    keep = len(s) - -(-percent * len(s) // 100) + 1
                    histogram = np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=RANGES).astype(np.int32)
                    out.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), rare[:keep].view(np.int64), histogram))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays([*columns, rows["id"]], ["n", "node", "prefix", "histogram", "id"])

    kinds = pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())
    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"n long, node binary, prefix array<long>, histogram array<int>, id {id_type}")


def _may_reach(percent: int, common: Column, size_a: Column, size_b: Column) -> Column:
    """Whether two sets with at most ``common`` shared shingles can be similar enough."""
    return (100 + percent) * common >= percent * (size_a + size_b)


def _passes(percent: int, a: str, b: str) -> Column:
    """Length and positional filter for two postings of one shingle, taken as the first that they share."""
    n_a, n_b = F.col(f"{a}n"), F.col(f"{b}n")
    common = F.least(n_a - F.col(f"{a}pos"), n_b - F.col(f"{b}pos"))
    return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & _may_reach(percent, common, n_a, n_b)


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose whole sets are similar enough."""
    side = {s: nodes.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("histogram").alias(f"h_{s}"))
            for s in "ab"}
    apart = F.aggregate(F.zip_with("h_a", "h_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda x, y: x + y)
    common = (F.col("n_a") + F.col("n_b") - apart) / 2
    near = materialize(pairs.join(side["a"], "a").join(side["b"], "b")
                       .where(_may_reach(percent, common, F.col("n_a"), F.col("n_b"))).select("a", "b"), "near")
    ids = materialize(near.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near_ids")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at:at + 1000]
                yield pd.DataFrame({"id": rows["id"], "shingles": [shingle_set(t, n).tobytes() for t in rows["text"]]})

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    id_type = docs.schema["id"].dataType.simpleString()
    sets = materialize(docs.join(ids, "id").mapInPandas(read, f"id {id_type}, shingles binary"), "near_sets")
    whole = near.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    return materialize(whole.select("a", "b", "x", "y").mapInPandas(verify, f"a {id_type}, b {id_type}"), "links")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``n``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the smallest id that a row
    reaches over links, itself included.  The join is exact: no pair is lost to a cap or a
    sample.  Texts with fewer than ``n`` words count as one shingle; null, empty and blank
    texts have none and link with nothing.  Exact copies of a row change nothing; an id
    should have one text, as with several its groups are not joined.  Rows without an id have their number of shingles and a null
    component; they link with nothing.  No rows give no rows; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = materialize(_signatures(docs, n, percent), "signatures")
    nodes = materialize(rows.where("n > 0 AND id IS NOT NULL").groupBy("node").agg(F.min(F.struct("id", "n", "prefix", "histogram"))
                                                                 .alias("first")).select("node", "first.*"), "nodes")
    postings = nodes.select("id", "n", F.posexplode("prefix").alias("pos", "shingle"))
    # The pivot is the document in which the shingle comes first: it has the fewest rare ones of its own.
    order = F.col("pos").cast("long") * (1 << 32) + F.abs(F.hash("id"))
    pivots = postings.groupBy("shingle").agg(
        F.min_by("id", order).alias("pivot"), F.min_by("n", order).alias("pivot_n"),
        F.min_by("pos", order).alias("pivot_pos"), F.count("*").alias("documents")).where("documents > 1")
    shared = materialize(postings.join(materialize(pivots.drop("documents"), "pivots"), "shingle")
                         .where("id != pivot"), "postings")
    first = materialize(shared.where(_passes(percent, "", "pivot_"))
                        .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct(),
                        "pairs")
    links = _verified(first, nodes, docs, n, percent)
    groups = connected_components(links)

    apart = shared.join(groups, "id", "left").select(
        "shingle", "id", "n", "pos", F.coalesce("component_id", "id").alias("group"))
    mixed = apart.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    apart = materialize(apart.join(mixed.select("shingle"), "shingle"), "apart")
    a, b = (apart.select("shingle", *[F.col(c).alias(f"{s}_{c}") for c in ("id", "n", "pos", "group")]) for s in "ab")
    second = a.join(b, "shingle").where("a_id < b_id AND a_group != b_group").where(_passes(percent, "a_", "b_"))
    second = second.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct()
    second = materialize(second.join(first, ["a", "b"], "left_anti"), "pairs")
    more = _verified(second, nodes, docs, n, percent)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    named = nodes.select("node", F.col("id").alias("first")).join(
        groups.withColumnRenamed("id", "first"), "first", "left")
    named = named.select("node", F.coalesce("component_id", "first").alias("component_id"))
    return rows.select("id", "n", "node").join(named, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def similar_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 90 % or more of their 3-word shingles."""
    return similar_documents(parquet_scan(spark, table_path(folder, "documents")), n=3, percent=90)
