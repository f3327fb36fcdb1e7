"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a sample is cut into balanced parts that keep neighbours together, and
a small classifier learns which part a vector belongs to.  Every row is filed under its most
probable part; a query is compared with all rows of the parts most probable for it.  How many
parts that takes is measured on the sample, for the recall asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.sampling import drawn_rows
from marquee.session import materialize
from marquee.sources.tables import parquet_scan, table_path


def neighbour_graph(x: np.ndarray, n: int) -> np.ndarray:
    """For each row the ``n`` others with the largest inner product."""
    found = []
    for at in range(0, len(x), 500):
        near = x[at:at + 500] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argpartition(-near, n - 1, axis=1)[:, :n].copy())  # a view would keep all of it
    return np.concatenate(found)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15, slack: float = 1.1) -> np.ndarray:
    """Cut the graph into parts of nearly equal size with few neighbours apart.

    Starts from halves along main directions; then each row moves to the part that holds most
    of its neighbours, those that gain most first, as long as the part has room.
    """
    part = np.zeros(len(x), np.int64)
    pieces = [(np.arange(len(x)), 0, parts)]
    while pieces:
        rows, first, n = pieces.pop()
        part[rows] = first
        if n > 1 and len(rows) > 1:
            centred = x[rows] - x[rows].mean(axis=0)
            along = centred @ np.linalg.svd(centred.T @ centred)[0][:, 0]
            order, left = rows[np.argsort(along, kind="stable")], n // 2
            cut = len(rows) * left // n
            pieces += [(order[:cut], first, left), (order[cut:], first + left, n - left)]
    room = int(slack * len(x) / parts) + 1
    for _ in range(rounds):
        votes = np.zeros((len(x), parts))
        np.add.at(votes, (np.repeat(np.arange(len(x)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for row in np.argsort(-gain, kind="stable")[:(gain > 0).sum()]:
            if sizes[best[row]] < room:
                sizes[part[row]] -= 1
                sizes[best[row]] += 1
                part[row] = best[row]
                moved += 1
        if not moved:
            break
    return part


@dataclass(frozen=True)
class Router:
    """A softmax classifier over parts, and how many parts a query has to visit."""

    weights: np.ndarray
    visits: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        return np.column_stack([unit, np.ones(len(x))]) @ self.weights

    def parts(self, x: np.ndarray) -> np.ndarray:
        """All parts for each row, the most probable first."""
        return np.argsort(-self.scores(x), axis=1, kind="stable")


def fit_router(x: np.ndarray, parts: int, n: int, recall: float, steps: int = 200) -> Router:
    """Learn the parts of the sample ``x`` and the visits that find ``recall`` of its neighbours."""
    parts = max(1, min(parts, len(x) // 20))
    if parts == 1:
        return Router(np.zeros((x.shape[1] + 1, 1)), 1)
    graph = neighbour_graph(x.astype(np.float32), min(n, len(x) - 1))
    target = np.eye(parts)[balanced_parts(x, graph, parts)]
    inputs = np.column_stack([x / np.linalg.norm(x, axis=1, keepdims=True), np.ones(len(x))])
    weights, mean, square = (np.zeros((inputs.shape[1], parts)) for _ in range(3))
    for step in range(1, steps + 1):  # Adam on all rows
        p = inputs @ weights
        p = np.exp(p - p.max(axis=1, keepdims=True))
        slope = inputs.T @ (p / p.sum(axis=1, keepdims=True) - target) / len(x)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    ranked = Router(weights, 1).parts(x)
    place = np.argsort(ranked, axis=1)  # place[row, part]: when the row's query gets to that part
    visit = np.take_along_axis(place, ranked[:, 0][graph], axis=1)
    found = np.cumsum(np.bincount(visit.ravel(), minlength=parts)) / visit.size
    return Router(weights, int(np.argmax(found >= recall)) + 1)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) of the rows with an id whose vector is not null or zero and has finite components only."""
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.coalesce(finite, F.lit(False)) & F.exists("v", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, n: int = 20, recall: float = 0.97, parts: int = 16,
                       sample_rows: int = 10_000, block_rows: int = 20_000, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """For each row of ``queries`` the ``n`` rows of ``vectors`` with the largest inner product that it finds.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``, an inner product of the
    original vectors in double precision; ties go to the smaller id.  A row is no neighbour of a
    query with its id.  Vectors that are null or zero, hold null or non-finite components, or
    have another length than most take no part, nor do rows without an id.  Rows that repeat an id and vector count once.

    The router is fitted on at most ``sample_rows`` rows, drawn by a hash of their id; all rows are
    filed and searched.  Use more ``parts`` for larger tables.  Parts of any size are compared in
    blocks of about ``block_rows``, so no task holds more.
    """
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"query_id {kind}, `{id_col}` {kind}, score double"
    length = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return rows.sparkSession.createDataFrame([], f"query_id {kind}, rank int, `{id_col}` {kind}, score double")
    rows, asked = (df.where(F.size("v") == length.length).distinct() for df in (rows, asked))
    sample = np.array([r.v for r in drawn_rows(rows, sample_rows, "id").collect()])
    router = fit_router(sample, parts, n, recall)

    def routed(visits: int):
        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield batch.assign(parts=list(router.parts(np.stack(batch["v"]))[:, :visits]))
        return route

    def in_blocks(df: DataFrame, visits: int, name: str) -> tuple[DataFrame, DataFrame]:
        """The rows by part and block, and each part's number of blocks."""
        filed = df.mapInPandas(routed(visits), f"id {kind}, v array<double>, parts array<int>")
        filed = materialize(filed.select("id", "v", F.explode("parts").alias("part")), name)
        blocks = filed.groupBy("part").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))  # one row per part
        filed = filed.join(F.broadcast(blocks), "part").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        return filed.drop("blocks"), blocks

    def every(blocks: DataFrame, name: str) -> DataFrame:
        return F.broadcast(blocks.select("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(name)))

    filed, row_blocks = in_blocks(rows, 1, "vectors")
    asked, query_blocks = in_blocks(asked, router.visits, "vector_queries")
    filed = filed.join(every(query_blocks, "other"), "part").select("part", "block", "other", "id", "v")
    asked = asked.join(every(row_blocks, "other"), "part").select(
        "part", F.col("other").alias("block"), F.col("block").alias("other"), "id", "v")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": right["id"][:0], id_col: right["id"][:0], "score": np.zeros(0)})]
        if len(left) and len(right):
            q, c, ids = np.stack(left["v"]), np.stack(right["v"]), right["id"].to_numpy()
            for at in range(0, len(q), 200):
                near = q[at:at + 200] @ c.T
                near[left["id"].to_numpy()[at:at + 200, None] == ids] = -np.inf
                last = np.partition(near, max(len(c) - n, 0), axis=1)[:, max(len(c) - n, 0)]
                # The matrix product rounds by position: score all that may belong anew, each alike.
                row, col = np.nonzero((near >= last[:, None] - 1e-9 * (1 + np.abs(last[:, None]))) & (near > -np.inf))
                score = (q[at + row] * c[col]).sum(axis=1)
                order = np.lexsort((ids[col], -score, row))
                row, col, score = row[order], col[order], score[order]
                begin = np.searchsorted(row, row)
                keep = np.arange(len(row)) - begin < n
                out.append(pd.DataFrame({"query_id": left["id"].to_numpy()[at + row[keep]], id_col: ids[col[keep]],
                                         "score": score[keep]}))
        return pd.concat(out)

    key = ["part", "block", "other"]
    found = asked.groupBy(*key).cogroup(filed.groupBy(*key)).applyInPandas(compare, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return found.withColumn("rank", rank).where(F.col("rank") <= n).select("query_id", "rank", id_col, "score")


def neighbours_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = parquet_scan(spark, table_path(folder, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
