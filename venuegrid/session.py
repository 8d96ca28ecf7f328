"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "venuegrid") -> SparkSession:
    """A session with the settings the directory jobs expect.

    AQE re-plans joins and coalesces small shuffles at run time; skew-join
    splitting handles the hot keys of chain venues. Streaming state lies in
    RocksDB, so it may outgrow the executors' memory.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the context.

    Raises ValueError when the session has none: intermediate data must lie
    where every executor can read it.
    """
    d = checkpoint_dir(spark)
    if not d:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run."""
    base = require_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex}"
