"""Session helpers: a local session for tests and scripts, and the shared folder.

Library code never invents a machine-local scratch folder on a cluster.  Jobs
that must write (outputs, streaming progress, lineage cuts) resolve their
folder from ``spark.checkpoint.dir``, which a cluster points at shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "marquee") -> SparkSession:
    """A local session configured the way the tests and benchmarks expect."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in LOCAL_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("MARQUEE_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in local mode.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a local
    session without one gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="marquee-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's outputs."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "marquee", *parts, uuid.uuid4().hex])


def materialize(df, name: str = "table"):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the input only
    once (``checkpoint()`` runs its input again to write it unless it is
    cached), and the result survives the loss of any executor.
    """
    spark = df.sparkSession
    path = work_dir(spark, "materialized", name)
    df.write.parquet(path)
    return spark.read.parquet(path)
