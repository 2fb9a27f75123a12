"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings this library is tuned for. Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join partitions.
# Batch shuffles are coalesced to about the advisory size at run time; set
# ``spark.sql.shuffle.partitions`` per deployment to roughly the largest
# shuffle's bytes / 256 MB. Streaming jobs fix their state partitions to that
# number at their first start, so size it before starting them. Streaming
# state (rider-days, windows) lives in RocksDB, on local disk, not the heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def create_session(app_name: str = "velostat", master: str | None = None,
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so that spark-submit decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write staged tables and reports below it so that a lost executor
    never loses work that later stages depend on. The folder must be on
    shared storage; it is an error to run without it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its local disk is the shared storage.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="velostat-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for ``name`` under the shared folder.

    With ``fresh`` the folder gets a unique suffix, so concurrent or repeated
    runs never read each other's files.
    """
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return os.path.join(shared_dir(spark), "velostat", leaf)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``checkpoint()`` at the shared folder if nothing else has."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame
    reading it back: later uses start from the written rows (computed once,
    lineage cut), and a lost executor does not recompute the upstream plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
