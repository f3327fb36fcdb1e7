"""Token ids as Arrow files of equal-length sequences, for training jobs that read them in place.

Every file is in Arrow's random-access format, uncompressed.  A row is one sequence: its ids and
its mask are lists of fixed size, so a memory-mapped file gives any sequence as an array without
copying or decoding.  Ids take two bytes where the vocabulary allows it.  Documents follow each
other without gaps, in the order of their ids.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tokens import TOKEN, read_vocabulary, slices, vocabulary_path, word_encoder
from marquee.session import materialize, work_dir
from marquee.sources.tables import parquet_scan, table_path

PADDING, INSIDE, END = 0, 1, 2  # mask values: none, a token, the last token of a document
BATCH = 256  # sequences in one batch of a file


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


class SequenceWriter:
    """Writes documents one after the other into a file of sequences."""

    def __init__(self, path: str, length: int, id_type: pa.DataType, most_ids: int = 1 << 32):
        files, name = _open(path)
        files.create_dir(posixpath.dirname(name), recursive=True)
        token = pa.uint16() if most_ids <= 1 << 16 else pa.uint32()
        self._schema = pa.schema([("ids", pa.list_(token, length)), ("mask", pa.list_(pa.uint8(), length)),
                                  ("documents", pa.list_(id_type))])
        self._length, self._sink = length, files.open_output_stream(name)
        self._writer = pa.ipc.new_file(self._sink, self._schema)
        self._room = BATCH * length
        self._ids, self._mask = np.zeros(self._room, token.to_pandas_dtype()), np.zeros(self._room, np.uint8)
        self._used, self._ended, self._places = 0, [], []
        self.tokens = self.documents = 0

    def add(self, document, ids: bytes) -> None:
        """Append a document's ids, of which there is at least one."""
        ids, at = np.frombuffer(ids, TOKEN), 0
        while at < len(ids):
            n = min(len(ids) - at, self._room - self._used)
            self._ids[self._used:self._used + n] = ids[at:at + n]
            self._mask[self._used:self._used + n] = INSIDE
            self._used, at = self._used + n, at + n
            if at == len(ids):
                self._mask[self._used - 1] = END
                self._ended.append(document)
                self._places.append((self._used - 1) // self._length)
            if self._used == self._room:
                self._flush()
        self.tokens += len(ids)
        self.documents += 1

    def _flush(self) -> None:
        rows = -(-self._used // self._length)
        size = rows * self._length
        self._mask[self._used:size] = PADDING
        self._ids[self._used:size] = 0
        starts = np.searchsorted(self._places, np.arange(rows + 1)).astype(np.int32)
        self._writer.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(self._ids[:size]), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(self._mask[:size]), self._length),
            pa.ListArray.from_arrays(pa.array(starts), pa.array(self._ended, self._schema.field("documents").type.value_type)),
        ], schema=self._schema))
        self._used, self._ended, self._places = 0, [], []

    def close(self) -> None:
        if self._used:
            self._flush()
        self._writer.close()
        self._sink.close()


class SequenceFile:
    """Random access to the sequences of a file; on a local disk they are views of the mapped file."""

    def __init__(self, path: str):
        files, name = _open(path)
        source = pa.memory_map(name) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(name)
        self._reader = pa.ipc.open_file(source)
        self.length = self._reader.schema.field("ids").type.list_size
        batches = self._reader.num_record_batches
        self._last = self._reader.get_batch(batches - 1).num_rows if batches else 0

    def __len__(self) -> int:
        return max(self._reader.num_record_batches - 1, 0) * BATCH + self._last

    def __getitem__(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of one sequence."""
        if not 0 <= at < len(self):
            raise IndexError(at)
        batch, begin = self._reader.get_batch(at // BATCH), at % BATCH * self.length
        return tuple(batch[c].values[begin:begin + self.length].to_numpy() for c in ("ids", "mask"))

    def parts(self) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """Ids, mask and ended documents of all sequences, some at a time."""
        for k in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(k)
            yield batch["ids"].values.to_numpy(), batch["mask"].values.to_numpy(), batch["documents"].values


def write_token_files(docs: DataFrame, vocabulary_file: str, folder: str, length: int = 2048, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all rows, each closed by ``end_id``, and write them to ``folder`` in ascending order of ``id_col``.

    Returns one row per file: its ``part`` in that order, ``path``, ``documents``, ``tokens``, and
    ``start``, the tokens in all files before it.  Only files listed there belong to the output; a
    task that was lost may have left others.  The folder must be one that all executors reach.

    Null and empty texts hold the end id alone.  Rows without an id come first; rows that repeat
    an id are documents of their own.  Only a file's last sequence is padded.  No rows give no
    files.  Other columns are ignored.
    """
    vocabulary, end = read_vocabulary(vocabulary_file), np.array([end_id], TOKEN).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, part = word_encoder(vocabulary), None, TaskContext.get().partitionId()
        path = f"{folder.rstrip('/')}/part-{part:05d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for rows in slices(batch):
                writer = writer or SequenceWriter(path, length, rows["id"].type, max(encoder.size, end_id + 1))
                for document, ids in zip(rows["id"].to_pylist(), encoder.encode_all(rows["text"].to_pylist())):
                    writer.add(document, ids + end)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "documents": writer.documents,
                                               "tokens": writer.tokens}], schema)

    schema = pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The second key spreads rows that share an id over several files.
    rows = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    files = materialize(rows.mapInArrow(write, "part int, path string, documents long, tokens long"), "token_files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, id_type: str = "long", id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``start`` (tokens of all documents before it) and ``ids`` of every document in the files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rest = b""
                for ids, mask, documents in SequenceFile(path).parts():
                    used = int(np.count_nonzero(mask))  # padding stands at the end only
                    data, ends = ids[:used].astype(TOKEN).tobytes(), (np.flatnonzero(mask == END) + 1) * TOKEN.itemsize
                    cuts = [0, *ends.tolist()]
                    found = [data[a:b] for a, b in zip(cuts, cuts[1:])]
                    if found:
                        found[0] = rest + found[0]
                        sizes = np.array([len(x) // TOKEN.itemsize for x in found], np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [documents, pa.array(start + np.cumsum(sizes) - sizes), pa.array(found, pa.binary())],
                            [id_col, "start", "ids"])
                        start, rest = start + int(sizes.sum()), b""
                    rest += data[cuts[-1]:]

    each = files.repartitionByRange(max(files.count(), 1), "part").select("path", "start")
    return each.mapInArrow(read, f"`{id_col}` {id_type}, start long, ids binary")


def token_files_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read each back: its place, length and checksum."""
    docs = parquet_scan(spark, table_path(folder, "documents"))
    files = write_token_files(docs, vocabulary_path("word_bpe_49k.json"), work_dir(spark, "token_sequences"))
    return read_token_files(files).select("doc_id", "start", (F.length("ids") / TOKEN.itemsize).cast("long").alias("n_tokens"),
                                          F.crc32("ids").alias("ids_crc32"))
