"""Packing documents of many sources into fixed training windows.

Each source is a queue of tokens, served in quanta by deficit round-robin: a
source earns credit in proportion to its weight, and its next quantum is due once
the credit covers it.  Every window therefore holds the sources in their target
proportions to within a quantum, and what a source lacks in one window is carried
to the next.  The schedule has a closed form, so a task finds the place of any
token from the queue lengths alone; nothing is packed in sequence and the deficit
carries across partitions as it does across windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tokens import TOKEN, read_vocabulary, slices, vocabulary_path, word_encoder
from marquee.session import materialize
from marquee.sources.tables import parquet_scan, table_path

PIECES = ("start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


class Schedule:
    """Where each token of each queue goes, for given queue lengths and weights."""

    def __init__(self, tokens: np.ndarray, weights: np.ndarray, window: int, quantum: int):
        if window % quantum:
            raise ValueError("the window must be a multiple of the quantum")
        if not (weights > 0).all():
            raise ValueError("weights must be positive")
        self.window, self.quantum = window, quantum
        self.weights = weights
        self.whole = tokens // quantum
        # What is left of a queue after its whole quanta follows behind all quanta.
        rest = tokens - self.whole * quantum
        self.rest_at = self.whole.sum() * quantum + np.cumsum(rest) - rest

    def _rank(self, queue: np.ndarray, quantum: np.ndarray) -> np.ndarray:
        """How many quanta are served before this one; ties go round by queue."""
        due = (quantum + 0.5) / self.weights[queue]
        rank = np.zeros(len(due), np.int64)
        for other, (whole, weight) in enumerate(zip(self.whole, self.weights)):
            def earlier(i):
                theirs = (i + 0.5) / weight
                return (theirs < due) | ((theirs == due) & (other < queue))

            count = np.clip(np.floor(due * weight + 0.5), 0, whole).astype(np.int64)
            count -= (count > 0) & ~earlier(count - 1)  # the product may round either way
            count += (count < whole) & earlier(count)
            rank += count
        return rank

    def pieces(self, queue: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut token ranges of queues: (range, start in it, length, sequence, offset) per piece."""
        q = self.quantum
        first, last = start // q, (start + length - 1) // q
        n = last - first + 1
        row = np.repeat(np.arange(len(queue)), n)
        chunk = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[row]
        begin = np.maximum(chunk * q, start[row])
        size = np.minimum((chunk + 1) * q, (start + length)[row]) - begin
        served = chunk < self.whole[queue[row]]
        place = np.empty(len(row), np.int64)
        place[served] = self._rank(queue[row[served]], chunk[served]) * q + begin[served] % q
        place[~served] = self.rest_at[queue[row[~served]]] + begin[~served] % q
        # A remainder may lie across the end of a window: cut it there.
        room = self.window - place % self.window
        cut = np.flatnonzero(size > room)
        row, begin, place = (np.concatenate([a, b]) for a, b in (
            (row, row[cut]), (begin, begin[cut] + room[cut]), (place, place[cut] + room[cut])))
        size = np.concatenate([np.minimum(size, room), (size - room)[cut]])
        order = np.lexsort((begin, row))
        row, begin, place, size = row[order], begin[order], place[order], size[order]
        # Join neighbours that follow each other in one window.
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + size[:-1]) | (place[1:] % self.window == 0)
        at = np.flatnonzero(new)
        size = np.add.reduceat(size, at) if len(at) else size
        return row[at], begin[at] - start[row[at]], size, place[at] // self.window, place[at] % self.window


def _tokenized(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Each row's ids and its place among the rows of its source in the same task."""
    end = np.array([end_id], TOKEN).tobytes()

    # On Arrow data: pandas would turn a column of ids into floats where one is null.
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, used = word_encoder(vocabulary), TaskContext.get().partitionId(), {}
        for batch in batches:
            for rows in slices(batch):
                sources = rows["source"].to_pylist()
                ids = [data + end for data in encoder.encode_all(rows["text"].to_pylist())]
                begins = []
                for source, data in zip(sources, ids):
                    begins.append(used.get(source, 0))
                    used[source] = begins[-1] + len(data) // TOKEN.itemsize
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], rows["source"], pa.array([task] * len(ids), pa.int32()), pa.array(begins, pa.int64()),
                     pa.array(ids, pa.binary())], ["id", "source", "task", "begin", "ids"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"id {id_type}, source string, task int, begin long, ids binary")


def pack_mixture(docs: DataFrame, vocabulary_file: str, window: int = 2048, quantum: int = 128,
                 weights: Mapping[str | None, float] | None = None, end_id: int = 1,
                 id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Pack every row's tokens, each closed by ``end_id``, into sequences of ``window`` tokens.

    ``weights`` are target proportions by source; without them sources are mixed as
    they are in the data, and a source that they leave out weighs 1.  A source that runs
    dry leaves its share to the others.  Returns the pieces: ``id_col``, ``start`` and
    ``length`` in the document, its ``doc_tokens``, ``sequence_id``, ``offset`` there and
    the piece's ``ids`` (little-endian unsigned 32-bit).  Only the last sequence can be
    short.  Null and empty texts hold the end id alone; a null source is a source of its
    own; repeated rows are packed as often as they occur, rows without an id too; no rows give
    no pieces.  Other
    columns are ignored.  The queue lengths, one row per source, pass through the driver.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                         F.col(text_col).alias("text"))
    tokens = materialize(_tokenized(narrow, read_vocabulary(vocabulary_file), end_id), "tokens")
    per_task = tokens.groupBy("source", "task").agg(F.sum(F.length("ids") / TOKEN.itemsize).cast("long").alias("n"))
    before = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that its size is known when the join below is planned.
    queues = materialize(per_task.select("source", "task", "n", F.coalesce(F.sum("n").over(before), F.lit(0))
                                         .alias("base")), "queues")
    totals = {r.source: r.n for r in queues.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    lengths = np.array([totals[s] for s in names], np.int64)
    share = lengths.astype(float) if weights is None else np.array([float(weights.get(s, 1)) for s in names])
    schedule = Schedule(lengths, share, window, quantum)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = TOKEN.itemsize
        for batch in batches:
            for rows in slices(batch, 500):
                ids = rows["ids"].to_pylist()
                n = np.array([len(x) // w for x in ids], np.int64)
                queue = np.array([number[s] for s in rows["source"].to_pylist()])
                row, start, size, sequence, offset = schedule.pieces(queue, rows["begin"].to_numpy(), n)
                pieces = [ids[r][a * w:(a + b) * w] for r, a, b in zip(row, start.tolist(), size.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [rows["id"].take(pa.array(row)), *map(pa.array, (start, size, n[row], sequence, offset)),
                     pa.array(pieces, pa.binary())],
                    [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    placed = tokens.alias("t").join(queues.alias("q"), F.col("t.source").eqNullSafe(F.col("q.source"))
                                    & (F.col("t.task") == F.col("q.task")))
    placed = placed.select("t.id", "t.source", (F.col("t.begin") + F.col("q.base")).alias("begin"), "t.ids")
    id_type = tokens.schema["id"].dataType.simpleString()
    return placed.mapInArrow(cut, f"`{id_col}` {id_type}, {PIECES}")


def packed_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    docs = parquet_scan(spark, table_path(folder, "documents"))
    pieces = pack_mixture(docs, vocabulary_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
