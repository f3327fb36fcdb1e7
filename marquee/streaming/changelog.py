"""Keyed catalog tables kept current from a stream of show records.

Each micro-batch (``foreachBatch``) writes into new folders named after its
batch id and a fresh attempt id, then records a commit marker.  Readers use
committed attempts only, and a replayed batch that already committed is
skipped, so a restart from the streaming checkpoint neither loses nor
duplicates anything -- and nothing written earlier is ever removed:

* ``quarantine/batch_id=N``: records of batch N whose key is not an integer;
* ``records/batch_id=N``: for every key whose current record changed in
  batch N, the new current record (a record that loses the record choice --
  late or repeated -- changes nothing and is not written);
* ``rows/batch_id=N`` (optional): rows derived from those changed records,
  e.g. their ``shows_clean`` or serving-catalog rows.

Readers merge on read: the current record of a key is the best record in
``records``, and a key's derived rows are those of the latest batch that
changed it.  Only keys touched by a batch are recomputed.

Every ``snapshot_every`` batches the writer also stores a snapshot
(``snapshots/upto=N``: each key's latest record and derived rows, with their
batch ids), so readers and later batches read the latest snapshot plus the
batches after it instead of the whole history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ordering import first_per_key
from marquee.operators.records import CURRENT_RECORD_ORDER, bad_key_records, current_records
from marquee.sources.schemas import SHOWS

Derive = Callable[[DataFrame], DataFrame]


def read_show_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Show records as a stream with the declared schema.

    ``source`` is a folder of Parquet files, where new files are new records, or a single
    file, which is streamed from the folder that holds it.
    """
    reader = spark.readStream.schema(SHOWS)
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        reader = reader.option("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


@dataclass(frozen=True)
class ChangeLog:
    root: str

    @property
    def records(self) -> str:
        return f"{self.root.rstrip('/')}/records"

    @property
    def rows(self) -> str:
        return f"{self.root.rstrip('/')}/rows"

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoint"

    @property
    def snapshots(self) -> str:
        return f"{self.root.rstrip('/')}/snapshots"

    @property
    def commits(self) -> str:
        return f"{self.root.rstrip('/')}/commits"


def _attempt() -> str:
    return "run" + uuid.uuid4().hex


def _committed(spark: SparkSession, log: ChangeLog) -> DataFrame | None:
    """(batch_id, attempt) of every committed batch attempt."""
    marks = _read_partitions(spark, log.commits)
    return None if marks is None else marks.select("batch_id", "attempt").distinct()


def _is_committed(spark: SparkSession, log: ChangeLog, batch_id: int) -> bool:
    """Looks at the batch's own marker alone; one whose writing broke off has no ``_SUCCESS``."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{log.commits}/batch_id={batch_id}/attempt=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return found is not None and len(found) > 0


def _commit(spark: SparkSession, log: ChangeLog, batch_id: int, attempt: str) -> None:
    marker = spark.createDataFrame([(batch_id,)], "committed_batch long")
    folder = f"{log.commits}/batch_id={batch_id}/attempt={attempt}"
    marker.coalesce(1).write.mode("errorifexists").parquet(folder)


def _read_partitions(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _snapshot_ids(spark: SparkSession, log: ChangeLog) -> list[tuple[int, str]]:
    """(batch id, folder) of every complete snapshot, oldest first (small folder listings)."""
    if not path_exists(spark, log.snapshots):
        return []
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(log.snapshots)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("upto="):
            continue
        for attempt in fs.listStatus(status.getPath()):
            folder = f"{log.snapshots}/{name}/{attempt.getPath().getName()}"
            if path_exists(spark, f"{folder}/_COMPLETE"):
                found.append((int(name.split("=", 1)[1]), folder))
                break
    return sorted(found)


def _view(spark: SparkSession, log: ChangeLog, part: str, before: int | None = None) -> DataFrame | None:
    """``records`` or ``rows`` as of batches < ``before``: latest usable snapshot plus later batches."""
    log_path = {"records": log.records, "rows": log.rows, "quarantine": log.quarantine}[part]
    written = _read_partitions(spark, log_path)
    committed = _committed(spark, log)
    if written is None or committed is None:
        return None
    batches = written.join(committed, ["batch_id", "attempt"], "left_semi").drop("attempt")
    if before is not None:
        batches = batches.filter(F.col("batch_id") < before)
    usable = [(i, folder) for i, folder in _snapshot_ids(spark, log) if before is None or i < before]
    if not usable or part == "quarantine":
        return batches
    upto, folder = usable[-1]
    snap = spark.read.parquet(f"{folder}/{part}")
    return batches.filter(F.col("batch_id") > upto).unionByName(snap.select(*batches.columns))


def snapshot(spark: SparkSession, log: ChangeLog, upto: int) -> None:
    """Store each key's latest record (and derived rows) as of batch ``upto``, with batch ids."""
    records = _view(spark, log, "records", before=upto + 1)
    if records is None:
        return
    latest = first_per_key(records, ["show_id"], [("batch_id", "desc")])
    target = f"{log.snapshots}/upto={upto}/attempt={_attempt()}"
    latest.write.mode("errorifexists").parquet(f"{target}/records")
    rows = _view(spark, log, "rows", before=upto + 1)
    if rows is not None:
        keys = latest.select("show_id", "batch_id")
        rows.join(keys, ["show_id", "batch_id"]).write.mode("errorifexists").parquet(f"{target}/rows")
    spark.createDataFrame([(upto,)], "upto long").coalesce(1).write.mode("errorifexists").parquet(
        f"{target}/_COMPLETE")


def _changed_records(batch: DataFrame, log: ChangeLog, batch_id: int) -> DataFrame:
    """Keys of this batch whose best record beats the record current before the batch."""
    spark = batch.sparkSession
    winners = current_records(batch)
    previous = _view(spark, log, "records", before=batch_id)
    if previous is None:
        return winners
    before = previous.drop("batch_id").join(winners.select("show_id"), "show_id", "left_semi")
    tagged = winners.withColumn("_new", F.lit(1)).unionByName(before.withColumn("_new", F.lit(0)))
    # Ties (the same record again) go to the existing record: "_new" sorts last among the columns.
    best = first_per_key(tagged, ["show_id"], CURRENT_RECORD_ORDER)
    return best.filter(F.col("_new") == 1).drop("_new")


def batch_writer(log: ChangeLog, derive: Derive | None = None, snapshot_every: int | None = 50):
    """The ``foreachBatch`` function: quarantine, changed records and derived rows of one batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _is_committed(spark, log, batch_id):
            return  # a replay of a batch that already committed
        attempt = _attempt()
        folder = f"batch_id={batch_id}/attempt={attempt}"
        batch = batch.persist()
        try:
            bad_key_records(batch).write.mode("errorifexists").parquet(f"{log.quarantine}/{folder}")
            changed = _changed_records(batch, log, batch_id).persist()
            try:
                if derive is not None:
                    derive(changed).write.mode("errorifexists").parquet(f"{log.rows}/{folder}")
                changed.write.mode("errorifexists").parquet(f"{log.records}/{folder}")
            finally:
                changed.unpersist()
            _commit(spark, log, batch_id, attempt)
            if snapshot_every and (batch_id + 1) % snapshot_every == 0:
                snapshot(spark, log, batch_id)
        finally:
            batch.unpersist()

    return write


def run_until_caught_up(spark: SparkSession, source: str, log: ChangeLog, derive: Derive | None = None,
                        max_files_per_trigger: int | None = None, snapshot_every: int | None = 50) -> None:
    """Process every record available under ``source`` and stop (restartable at any point)."""
    query = (
        read_show_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(batch_writer(log, derive, snapshot_every))
        .option("checkpointLocation", log.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_table(spark: SparkSession, log: ChangeLog) -> DataFrame:
    """The current record of every key seen so far."""
    records = _view(spark, log, "records")
    if records is None:
        return spark.createDataFrame([], current_records(spark.createDataFrame([], SHOWS)).schema)
    return first_per_key(records.drop("batch_id"), ["show_id"], CURRENT_RECORD_ORDER)


def changed_keys(spark: SparkSession, log: ChangeLog, batch: int) -> DataFrame:
    """Keys whose current record differs from the one after ``batch``, or that had none then.

    Only a record that beats the current one is ever written, so any later write is a change.
    """
    records = _view(spark, log, "records")
    if records is None:
        raise ValueError("no batch has been processed yet")
    return records.filter(F.col("batch_id") > batch).select("show_id").distinct()


def derived_table(spark: SparkSession, log: ChangeLog, columns: list[str], before: int | None = None) -> DataFrame:
    """Derived rows of every key, taken from the latest batch (below ``before``) that changed the key."""
    records = _view(spark, log, "records", before)
    rows = _view(spark, log, "rows", before)
    if records is None or rows is None:
        raise ValueError("no batch has been processed yet")
    latest = records.groupBy("show_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["show_id", "batch_id"]).select(*columns)


def quarantine_table(spark: SparkSession, log: ChangeLog) -> DataFrame | None:
    q = _view(spark, log, "quarantine")
    return None if q is None else q.drop("batch_id")
