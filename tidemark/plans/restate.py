"""Corrects published candles once late ticks have arrived.

The clean-tick stream keeps its late ticks in a table of their own. This job adds
them to the stored ticks, works the candles they belong to out again and puts those
in the place of the published ones. Only dates with late ticks are read or written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.candles import candles
from tidemark.operators.restate import corrections, new_late_ticks, null_safe, split_late, touched_windows
from tidemark.operators.ticks import arriving_ticks
from tidemark.plans import layers
from tidemark.schemas import CANDLE_COLUMNS, CANDLE_KEY, CANDLE_SCHEMA, LATE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from tidemark.session import fresh_dir
from tidemark.sources.sinks import replace_partitions
from tidemark.sources.tables import path_exists
from tidemark.streaming.medallion import LakePaths


def read_late(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """The table of late ticks, which a stream writes once it has some."""
    if not path_exists(spark, paths.late):
        return spark.createDataFrame([], LATE_SCHEMA)
    return spark.read.schema(LATE_SCHEMA).parquet(paths.late)


def restate_candles(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Replace the candles in ``paths.gold`` that the ticks in ``paths.late`` belong to,
    and return each with its old and new figures. A second run changes nothing.

    Late ticks stay where they are: the stored ticks and they together are all ticks.
    """
    late = read_late(spark, paths)
    days = [r[0] for r in late.select("event_date").distinct().collect()]  # calendar days
    in_time = spark.read.schema(SILVER_SCHEMA).parquet(paths.silver).filter(F.col("event_date").isin(days))
    late = new_late_ticks(in_time, late)
    windows = touched_windows(late)
    ticks = in_time.select(*SILVER_COLUMNS).unionByName(late.select(*SILVER_COLUMNS))
    restated = candles(ticks)
    restated = restated.join(windows, null_safe(restated, windows, CANDLE_KEY), "left_semi")
    published = spark.read.schema(CANDLE_SCHEMA).parquet(paths.gold).select(*CANDLE_COLUMNS).filter(F.col("event_date").isin(days))
    kept = published.join(windows, null_safe(published, windows, CANDLE_KEY), "left_anti")
    # The new partitions are complete before they take the place of those they read.
    staged = fresh_dir(spark, "restated")
    kept.unionByName(restated).write.partitionBy("event_date").parquet(staged)
    replace_partitions(spark.read.schema(CANDLE_SCHEMA).parquet(staged), paths.gold, ["event_date"])
    return corrections(in_time, late)


def restate_late_candles(spark: SparkSession, source_dir: str, delay: str = "1 minute") -> DataFrame:
    """Stores the log as a lake whose candles were published ``delay`` after their
    minute, from the ticks that had arrived, and corrects them by the later ones."""
    paths = LakePaths(fresh_dir(spark, "restate"))
    ticks_path = os.path.join(paths.root, "arrivals")
    arriving_ticks(layers.feed(spark, source_dir)).withColumnRenamed("timestamp", "arrived").write.parquet(ticks_path)
    in_time, late = split_late(spark.read.parquet(ticks_path), delay=delay)
    in_time.select(*SILVER_COLUMNS).write.partitionBy("event_date").parquet(paths.silver)
    late.select(*SILVER_COLUMNS, "arrived", F.lit(None).cast("timestamp").alias("watermark"),
                F.lit(0).cast("long").alias("batch")).write.partitionBy("batch").parquet(paths.late)
    candles(spark.read.schema(SILVER_SCHEMA).parquet(paths.silver)).write.partitionBy("event_date").parquet(paths.gold)
    return restate_candles(spark, paths)
