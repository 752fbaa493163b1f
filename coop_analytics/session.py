"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are built for: ANSI arithmetic so that a decimal overflow
# fails the job instead of yielding NULL, and adaptive execution so that join
# strategies, skewed partitions and shuffle partition counts follow runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming deduplication keeps one entry per key seen; RocksDB keeps that
    # state off the JVM heap and on local disk, with checkpoints in shared storage.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Sizing for large clusters: start shuffles wide and let adaptive execution
# coalesce them to about the advisory size, split Parquet scans into 256 MiB
# tasks, and treat a partition five times the median (and over 256 MiB) as
# skewed. Broadcasts chosen at runtime stay below 64 MiB per side.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str | None = None, app_name: str = "coop-analytics",
                  extra: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """A session with the settings the jobs expect; ``cluster`` adds the large-cluster sizing."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {}), **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Reads ``spark.checkpoint.dir`` (or the directory set on the SparkContext).
    Only a local session without either gets a fresh local folder; on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        conf = tempfile.mkdtemp(prefix="coop-checkpoint-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``coop.output.dir`` if set, else the shared folder."""
    configured = spark.conf.get("coop.output.dir", None)
    if configured:
        return configured
    return os.path.join(shared_dir(spark), "coop-output")


def new_output_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder for one run's table, so that no run overwrites another's input."""
    base = root or output_root(spark)
    return os.path.join(base, name, f"run-{uuid.uuid4().hex[:12]}")
