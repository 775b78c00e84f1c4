"""Spark session and shared working folders.

Jobs that write tables, checkpoints or models need a folder every executor
can reach.  They take it from the session's checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage.  Only
a local session that has none gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC session time, adaptive execution with
# skew-join splitting, and Arrow for the few pandas hand-offs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (open energy minutes of every plug) lives in RocksDB
    # off the JVM heap, so a large fleet does not grow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "plugwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one is given a new folder under the system
    temporary directory; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "checkpoints and job tables survive the loss of an executor")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plugwatch-"))
    return sc.getCheckpointDir().rstrip("/")


def reliable_checkpoint(rows):
    """Checkpoint ``rows`` into the session's checkpoint folder and cut their lineage.

    Writing a checkpoint runs the plan a second time after the job that
    materialises it; persisting first lets that write read the cached rows
    instead of recomputing them.
    """
    checkpoint_root(rows.sparkSession)
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return rows.checkpoint(eager=True)
    finally:
        rows.unpersist()


def written_once(rows, purpose: str):
    """``rows`` as a Parquet table in a new work folder, for jobs that read them several times."""
    folder = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
