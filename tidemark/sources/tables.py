"""Batch and streaming scans of the lake's inputs and layers.

The message log is read with the Kafka column layout (key, value, topic,
partition, offset, timestamp). Offline it is a Parquet drop of the same log;
with a Kafka connector on the classpath the same functions take
``fmt="kafka"`` and the connector's options.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import MESSAGE_SCHEMA

FEED_TABLE = "feed_messages"
# Intake cap per trigger for a Kafka source: bounds a micro-batch after a
# backlog builds up.
MAX_OFFSETS_PER_TRIGGER = 200_000
INSTRUMENT_TABLE = "instruments"
VENDOR_BAR_TABLE = "vendor_bars"


def table_path(source_dir: str, name: str) -> str:
    """Location of input table ``name`` in a folder of Parquet tables."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path_or_name: str, fmt: str = "parquet") -> DataFrame:
    """Batch scan of a stored table by location, or by catalog name when the
    argument holds no path separator."""
    if "/" not in path_or_name and ":" not in path_or_name:
        return spark.table(path_or_name)
    return spark.read.format(fmt).load(path_or_name)


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Batch scan of the message log."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return reader.load()
    return reader.schema(MESSAGE_SCHEMA).load(path)


def stream_messages(
    spark: SparkSession,
    path: str | None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Streaming read of the message log.

    For Kafka pass ``fmt="kafka"`` with ``kafka.bootstrap.servers``,
    ``subscribe`` and ``maxOffsetsPerTrigger`` (200000 caps a trigger at that
    many offsets). For a file drop the schema is fixed, so no inference runs,
    and ``maxFilesPerTrigger`` bounds a trigger instead.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("maxOffsetsPerTrigger", str(MAX_OFFSETS_PER_TRIGGER))
        # A topic usually has fewer partitions than the cluster has cores:
        # split offset ranges so the JSON parse uses every core.
        opts.setdefault("minPartitions", str(spark.sparkContext.defaultParallelism))
        return spark.readStream.format(fmt).options(**opts).load()
    reader = spark.readStream.format(fmt).options(**opts)
    return reader.schema(MESSAGE_SCHEMA).load(path)


def feed_source(spark: SparkSession, source_dir: str) -> tuple[str, dict]:
    """Folder and reader options by which a file stream reads the message log.

    A file stream watches a folder. A log stored as a folder of files is watched
    itself; one stored as a single file is picked out of ``source_dir`` by name.
    """
    path = table_path(source_dir, FEED_TABLE)
    if is_folder(spark, path):
        return path, {}
    return source_dir, {"pathGlobFilter": os.path.basename(path)}


def stream_feed(spark: SparkSession, source_dir: str, options: dict | None = None) -> DataFrame:
    """The message-log table of a folder of input tables, read as a stream."""
    source, opts = feed_source(spark, source_dir)
    return stream_messages(spark, source, "parquet", {**opts, **(options or {})})


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The message log of a folder of input tables."""
    return read_messages(spark, table_path(source_dir, FEED_TABLE))


def read_instruments(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, INSTRUMENT_TABLE))


def read_vendor_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, VENDOR_BAR_TABLE))


def _place(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whichever store holds ``path``."""
    files, place = _place(spark, path)
    return files.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there and is a folder."""
    files, place = _place(spark, path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()
