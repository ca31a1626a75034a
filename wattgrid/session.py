"""Spark session settings and the shared working folder.

All calendar logic is defined on the UTC clock, so the session time zone is
pinned to UTC. Jobs that persist tables (feature tables, model tables, stream
state) write below the folder named by ``spark.checkpoint.dir``, which on a
cluster must be shared storage. Only a local session without that setting
gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Model fitting runs numpy inside Spark tasks; one BLAS thread per task keeps
# tasks from oversubscribing the executor's cores.
for _var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
    os.environ.setdefault(_var, "1")


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "wattgrid") -> SparkSession:
    """A local session configured like the cluster jobs expect (tests, demos)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    configure(spark)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Adaptive execution joins small parts of a shuffle but does not split large ones, and
# readings take many times their compressed size in memory. With many parts at first,
# joined up to a modest size, the memory of a task does not grow with the input.
SHUFFLE_SIZES = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "600",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for name, value in SHUFFLE_SIZES.items():
        if spark.conf.get(name, None) is None:  # a session's own choice stays
            spark.conf.set(name, value)
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Series jobs hash their large grids by series key once; joins on
    # (series, instant) may then reuse that partitioning instead of reshuffling.
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    # Streams keep a state per key for good; on disk it does not fill the executors' memory.
    # A stream that was started with another store keeps that one.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for persisted tables and stream state.

    Read from ``spark.checkpoint.dir``. When it is unset and the session is
    local, a new temporary folder is created and registered; a cluster
    session without the setting is an error, because machine-local folders
    are not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="wattgrid-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
