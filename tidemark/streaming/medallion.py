"""The three streaming layers: bronze (raw), silver (clean ticks) and gold
(one-minute candles), each its own query with its own checkpoint.

Silver parses, validates and derives, then drops repeated ticks under a
30-second event-time watermark. Gold does not repeat that work: it streams
from the silver table with its own 1-minute watermark, so the two layers
cannot disagree and each keeps a single watermark.
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.candles import stream_candles
from tidemark.operators.ticks import to_bronze
from tidemark.schemas import SILVER_SCHEMA
from tidemark.sources.sinks import append_stream
from tidemark.sources.tables import path_exists, stream_messages
from tidemark.streaming.silver_writer import start_silver_query

BRONZE_TRIGGER = {"processingTime": "5 seconds"}
SILVER_TRIGGER = {"processingTime": "5 seconds"}
GOLD_TRIGGER = {"processingTime": "10 seconds"}
DEDUP_DELAY = "30 seconds"
CANDLE_DELAY = "1 minute"


@dataclass(frozen=True)
class LakePaths:
    """Table and checkpoint locations under one root."""

    root: str

    def table(self, layer: str) -> str:
        return os.path.join(self.root, layer)

    def checkpoint(self, layer: str) -> str:
        return os.path.join(self.root, "_checkpoints", layer)

    @property
    def bronze(self) -> str:
        return self.table("bronze")

    @property
    def silver(self) -> str:
        return self.table("silver")

    @property
    def gold(self) -> str:
        return self.table("gold")

    @property
    def late(self) -> str:
        return self.table("late")


def bronze_stream(messages: DataFrame) -> DataFrame:
    return to_bronze(messages)


def read_silver_stream(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """The silver table as a stream of newly committed files."""
    return spark.readStream.schema(SILVER_SCHEMA).options(**(options or {})).parquet(path)


def gold_stream(silver: DataFrame, width: str = "1 minute", delay: str = CANDLE_DELAY) -> DataFrame:
    return stream_candles(silver, width, delay)


def start_bronze(spark, source, paths: LakePaths, fmt="parquet", options=None, trigger=None) -> StreamingQuery:
    messages = stream_messages(spark, source, fmt, options)
    return append_stream(bronze_stream(messages), paths.bronze, paths.checkpoint("bronze"),
                         ["ingest_date"], trigger or BRONZE_TRIGGER)


def start_silver(spark, source, paths: LakePaths, fmt="parquet", options=None, trigger=None) -> StreamingQuery:
    """The clean-tick stream: each micro-batch deduplicated deterministically
    (earliest arrival kept) and checked against the stored ticks before it is
    appended; see ``tidemark.streaming.silver_writer``."""
    messages = stream_messages(spark, source, fmt, options)
    return start_silver_query(messages, paths.silver, paths.checkpoint("silver"), trigger or SILVER_TRIGGER,
                              DEDUP_DELAY, paths.late)


def start_gold(spark, paths: LakePaths, trigger=None, silver_options=None) -> StreamingQuery:
    """Gold reads silver's committed files. During a backfill leave
    ``maxFilesPerTrigger`` unset: silver files are not in event-time order,
    and a cap would make older ticks arrive after the watermark passed them."""
    ticks = read_silver_stream(spark, paths.silver, silver_options)
    return append_stream(gold_stream(ticks), paths.gold, paths.checkpoint("gold"),
                         ["event_date"], trigger or GOLD_TRIGGER)


def await_first_commit(spark: SparkSession, queries: list[StreamingQuery], path: str) -> None:
    """Blocks until the last of ``queries`` has completed a micro-batch that left
    its table at ``path`` or has stopped, however long the topic stays idle.
    Raises the error of any query that fails meanwhile."""
    query = queries[-1]
    while True:
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
        if not query.isActive or (query.lastProgress is not None and path_exists(spark, path)):
            return
        time.sleep(0.2)


def stop_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


def start_medallion(spark, source, root: str, fmt="parquet", options=None, triggers: dict | None = None) -> list:
    """Starts bronze, silver and gold under ``root``; returns the three queries.

    Gold streams from the silver table, so it starts once silver has committed
    its first micro-batch and the table exists. If a layer fails to start, those
    already running are stopped.
    """
    paths = LakePaths(root)
    triggers = triggers or {}
    queries = []
    try:
        queries.append(start_bronze(spark, source, paths, fmt, options, triggers.get("bronze")))
        queries.append(start_silver(spark, source, paths, fmt, options, triggers.get("silver")))
        await_first_commit(spark, queries, paths.silver)
        queries.append(start_gold(spark, paths, triggers.get("gold")))
    except BaseException:
        stop_all(queries)
        raise
    return queries


def run_medallion(spark, source, root: str, fmt="parquet", options=None) -> None:
    """Runs the three layers until any one of them stops, then stops the rest
    and re-raises that query's error, if any."""
    queries = start_medallion(spark, source, root, fmt, options)
    try:
        spark.streams.awaitAnyTermination()
    finally:
        stop_all(queries)
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
