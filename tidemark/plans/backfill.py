"""Batch jobs that (re)build stored layers: bronze from the log, silver
replayed from bronze, gold backfilled from silver, and the daily mart kept
current by date-level upserts.

Bronze only grows; the other writes replace the date partitions they cover. A
rerun over the same input changes nothing, and other dates are left alone.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tidemark.operators.candles import candles, stage_candles
from tidemark.operators.marts import symbol_daily
from tidemark.operators.ticks import bronze_as_messages, clean_ticks, to_bronze
from tidemark.schemas import BRONZE_SCHEMA, CANDLE_COLUMNS, CANDLE_KEY, SILVER_COLUMNS, SYMBOL_DAILY_COLUMNS
from tidemark.session import use_utc
from tidemark.operators.lineage import rejected_messages
from tidemark.sources.sinks import replace_partitions, write_quarantine
from tidemark.sources.tables import read_feed
from tidemark.streaming.medallion import LakePaths


def write_bronze(messages: DataFrame, path: str) -> None:
    """Appends a batch of messages to the raw layer. Messages that it already
    holds, by topic, partition and offset, are not added again."""
    batch, place = to_bronze(messages), ["topic", "partition", "offset"]
    stored = _read_if_exists(messages.sparkSession, path)
    if stored is not None:
        low, high = batch.agg(F.min("offset"), F.max("offset")).first()
        seen = stored.filter(F.col("offset").between(low, high)).select(*place)
        batch = batch.join(seen, place, "left_anti").select(*batch.columns)
    batch.write.mode("append").partitionBy("ingest_date").parquet(path)


def replay_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> DataFrame:
    """Rebuilds clean ticks from stored bronze payloads and replaces the silver
    partitions of the dates they fall on. No watermark applies, so no tick is
    lost as late. Returns the stored silver table."""
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)
    replace_partitions(clean_ticks(bronze_as_messages(bronze)), silver_path, ["event_date"])
    return spark.read.parquet(silver_path).select(*SILVER_COLUMNS)


def quarantine_rejects(spark: SparkSession, bronze_path: str, quarantine_path: str) -> DataFrame:
    """Writes the messages of stored bronze that never become clean ticks,
    with the first rule each breaks, as a quarantine table beside bronze.
    Returns the stored quarantine rows."""
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)
    write_quarantine(rejected_messages(bronze_as_messages(bronze)), quarantine_path, "kafka_ingest_time")
    return spark.read.parquet(quarantine_path).drop("quarantine_date")


def backfill_gold(spark: SparkSession, silver_path: str, gold_path: str, width: str = "1 minute") -> DataFrame:
    """Candles for every window of the stored clean ticks, newest included,
    replacing the candle partitions of those dates. Returns the stored table."""
    ticks = spark.read.parquet(silver_path)
    replace_partitions(candles(ticks, width), gold_path, ["event_date"])
    return stage_candles(spark.read.parquet(gold_path))


def build_lake(spark: SparkSession, source_dir: str, root: str) -> LakePaths:
    """Bronze, silver and gold written in batch under ``root`` from the log."""
    return store_layers(spark, read_feed(spark, source_dir), root)


def store_layers(spark: SparkSession, messages: DataFrame, root: str) -> LakePaths:
    """Bronze, silver and gold over ``messages``, written under ``root``."""
    use_utc(spark)
    paths = LakePaths(root)
    write_bronze(messages, paths.bronze)
    replay_silver(spark, paths.bronze, paths.silver)
    backfill_gold(spark, paths.silver, paths.gold)
    return paths


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _null_safe_key(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def upsert_daily(spark: SparkSession, new_candles: DataFrame, gold_path: str, daily_path: str) -> None:
    """Adds a batch of newly arrived candles to the candle store and recomputes
    the daily rows of exactly the dates the batch touches.

    Candles already in the store are not added again, so rerunning a batch
    changes nothing. The touched dates are a handful of calendar days: they are
    collected and used as a partition filter, and the daily mart's partitions
    of those dates are replaced; every other date is left as it is.
    """
    use_utc(spark)
    arrived = new_candles.select(*CANDLE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)  # its dates and rows are read
    try:
        dates = sorted(r[0] for r in arrived.select("event_date").distinct().collect())
        if not dates:
            return
        batch, stored = arrived, _read_if_exists(spark, gold_path)
        if stored is not None:
            seen = stored.filter(F.col("event_date").isin(dates)).select(*CANDLE_KEY)
            batch = batch.join(seen, _null_safe_key(batch, seen, CANDLE_KEY), "left_anti")
        batch.write.mode("append").partitionBy("event_date").parquet(gold_path)
    finally:
        arrived.unpersist()
    touched = spark.read.parquet(gold_path).filter(F.col("event_date").isin(dates))
    replace_partitions(symbol_daily(stage_candles(touched)), daily_path, ["event_date"])


def read_daily(spark: SparkSession, daily_path: str) -> DataFrame:
    return spark.read.parquet(daily_path).select(*SYMBOL_DAILY_COLUMNS)
