"""Spark session set-up and shared working folders.

Jobs that cut lineage or stage output write below the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a private folder of its own; a cluster session must be given one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (de-duplication keys, running aggregates) kept in
    # RocksDB on local disk with checkpointed changelogs, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for a large cluster, to merge into ``conf``: many initial shuffle
# partitions that adaptive execution coalesces to ~256 MB, and 256 MB input
# splits.  Skewed joins and rebalanced writes are split at the same size.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
}


def build_session(app_name: str = "flightlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Where a local session without ``spark.checkpoint.dir`` keeps its private
# folder (core settings cannot be changed once the session runs).
LOCAL_ROOT_KEY = "spark.flightlake.localCheckpointRoot"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context).  When neither is set and the session runs in local mode, a
    private folder is created once per session; on a cluster an unset value
    is an error, as a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir() or spark.conf.get(
        LOCAL_ROOT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="flightlake-")
        spark.conf.set(LOCAL_ROOT_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
