"""Spark session settings and the shared work folder.

Jobs need a folder every executor can reach for checkpoints, streaming
state and intermediate tables. That folder is the session's checkpoint
directory (``spark.checkpoint.dir``); this module only reads it, and
callers that run outside a cluster (tests, local runs) set it first.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on. Adaptive execution re-plans joins and
# shuffle sizes from runtime statistics, splits skewed partitions and turns
# joins with a measured-small side into broadcast joins. The static
# broadcast threshold bounds what the planner broadcasts from file
# statistics alone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (seen post ids, running word counts) grows with the
    # data; RocksDB keeps it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Iterative jobs checkpoint every round; files of rounds no longer
    # referenced are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "quillstat", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the job defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When none is configured and Spark runs in local mode (one machine, so
    a local folder is shared by every task), a fresh folder is created and
    set as the session's checkpoint directory. On a cluster a missing
    setting raises ``RuntimeError``: a job that silently fell back to a
    machine-local folder would lose its state with the executor that
    wrote it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quillstat-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir to a path "
            "every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def numbered_rows(docs: DataFrame, column: str = "_number") -> DataFrame:
    """``docs`` with a number of its own for every row in ``column``.

    The rows are written down with their numbers, so every later read sees
    the same ones, also where the rows' own ids are null or shared.
    """
    path = new_work_dir(docs.sparkSession, "numbered-rows")
    docs.withColumn(column, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it ends.

    For jobs of many steps that each end in a checkpoint: the files of a
    finished step are never read again, yet stay until the session collects
    garbage. Don't run one DataFrame twice within it.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
