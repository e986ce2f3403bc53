"""Session settings and the shared work folder.

Jobs that persist state (history tables, landed tables, published marts, stream
checkpoints) write below one shared folder. On a cluster that is the folder named
by ``spark.checkpoint.dir``; it must be reachable from every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock, adaptive execution for
# runtime re-planning (coalescing small shuffles, splitting skewed join partitions).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


# Additional settings for a large cluster: many shuffle partitions that adaptive
# execution coalesces to ~256 MB each, larger scan splits, skew splitting from
# 5x the median partition, fair sharing between the concurrent jobs of the
# nightly refresh, and RocksDB for streaming state that outgrows the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "shoplake", master: str | None = None, cluster: bool = False,
                  **extra: str) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect (``cluster`` adds ``CLUSTER_SETTINGS``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**SESSION_SETTINGS, **(CLUSTER_SETTINGS if cluster else {})}
    for key, value in {**base, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the SparkContext.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh folder of its own, since there the local
    disk is shared by every task; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="shoplake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables that jobs write when the caller names no target."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/shoplake"


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder name below the shared work root for one run of a job.

    Nothing is created here: Spark's writers create the folders they write.
    """
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"
