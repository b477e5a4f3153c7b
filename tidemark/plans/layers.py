"""Batch builds of the lake's layers from the message log.

``source_dir`` is a folder holding the input tables as Parquet
(``feed_messages``, ``instruments``, ``vendor_bars``), or the root of a lake, with
the lists beside its layers. Of a lake, ``silver`` and ``gold`` are the stored tables,
so reports judge what is stored and a look-back reads recent dates only. Each function
returns a lazy DataFrame; nothing runs until a report or a write asks for rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.candles import candles, stage_candles
from tidemark.operators.marts import sector_performance, symbol_daily, symbol_volatility
from tidemark.operators.ticks import clean_ticks, to_bronze
from tidemark.schemas import CANDLE_SCHEMA, SILVER_SCHEMA
from tidemark.session import use_utc
from tidemark.sources.tables import path_exists, read_feed


def feed(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_feed(spark, source_dir)


def bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw layer over the whole log, stamped with today's processing date."""
    return to_bronze(feed(spark, source_dir))


def _stored(spark: SparkSession, source_dir: str, layer: str, schema: StructType) -> DataFrame | None:
    path = os.path.join(source_dir, layer)
    return spark.read.schema(schema).parquet(path).select(*schema.names) if path_exists(spark, path) else None


def silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored clean ticks of a lake, or those of the whole log, the earliest copy
    of each kept."""
    use_utc(spark)
    stored = _stored(spark, source_dir, "silver", SILVER_SCHEMA)
    if stored is not None:
        return stored
    return clean_ticks(feed(spark, source_dir))


def gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored candles of a lake, or those for every window of the clean ticks."""
    stored = _stored(spark, source_dir, "gold", CANDLE_SCHEMA)
    if stored is not None:
        use_utc(spark)
        return stored
    return candles(silver(spark, source_dir))


def gold_per_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-minute candles per symbol and exchange, whatever sector a tick names;
    ``sector`` is null."""
    return candles(silver(spark, source_dir).withColumn("sector", F.lit(None).cast("string")))


def staged_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_candles(gold(spark, source_dir))


def daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return symbol_daily(staged_gold(spark, source_dir))


def volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return symbol_volatility(staged_gold(spark, source_dir))


def sectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return sector_performance(daily(spark, source_dir))
