"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC clock, adaptive execution with skew handling.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# For streams whose dedup or window state outgrows executor memory: state in
# RocksDB off the JVM heap, committed as changelogs.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "tidemark", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the job settings; ``conf`` adds to or overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sized_conf(input_bytes: int, cores: int, target_partition_bytes: int = 128 * 1024 * 1024) -> dict:
    """Settings sized for an input of ``input_bytes`` on ``cores`` task slots.

    Shuffle partitions start at the input size over the target partition size
    (at least twice the cores), so each reduce task holds about
    ``target_partition_bytes`` before adaptive execution merges small ones;
    scan splits use the same target.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
    }


def use_utc(spark: SparkSession) -> None:
    """Dates and clock arithmetic in the jobs are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Streams, checkpoints and lineage-cutting writes go below it; a folder on
    one machine's local disk would not survive the loss of that machine. When
    the session names no such folder, the table warehouse (shared by
    definition) holds them instead.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if not warehouse:
        raise RuntimeError("neither spark.checkpoint.dir nor spark.sql.warehouse.dir names a shared folder")
    return os.path.join(warehouse, "_tidemark_work")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one run of a job."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
