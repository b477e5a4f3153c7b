"""Makes the clean ticks pass the lake's own rules and rebuilds the daily mart."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import certify, marts, quality
from tidemark.operators.candles import candles
from tidemark.operators.ticks import arriving_ticks
from tidemark.plans import layers
from tidemark.schemas import SILVER_SCHEMA, SYMBOL_DAILY_COLUMNS
from tidemark.session import fresh_dir
from tidemark.sources.sinks import replace_partitions
from tidemark.sources.tables import read_instruments

JUDGED = "judged"


def certify_ticks(spark: SparkSession, ticks: DataFrame, instruments: DataFrame, root: str) -> DataFrame:
    """Writes below ``root`` the tables ``certified`` (ticks that keep all rules, under
    their listed symbol), ``quarantine`` (the others as received, with the rules they
    break) and ``mart_symbol_daily``, and returns the mart.

    ``ticks`` are clean ticks with the timestamp, partition and offset of their message.
    Raises ``GateFailed`` before the mart is written if a certified tick breaks one of
    the gate's rules.
    """
    place = {name: os.path.join(root, name) for name in (JUDGED, "certified", "quarantine", "mart_symbol_daily")}
    certify.judge(ticks, instruments).write.mode("overwrite").parquet(place[JUDGED])
    judged = spark.read.parquet(place[JUDGED])
    replace_partitions(certify.certified(judged), place["certified"], ["event_date"])
    certify.quarantined(judged).write.mode("overwrite").parquet(place["quarantine"])
    passed = spark.read.schema(SILVER_SCHEMA).parquet(place["certified"])
    quality.enforce(quality.tick_gate(passed).filter(F.col("rule") != "rows_present"))
    marts.symbol_daily(candles(passed)).write.mode("overwrite").parquet(place["mart_symbol_daily"])
    return spark.read.parquet(place["mart_symbol_daily"]).select(*SYMBOL_DAILY_COLUMNS)


def certify_market_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily mart over the certified ticks of the log."""
    ticks = arriving_ticks(layers.feed(spark, source_dir))
    return certify_ticks(spark, ticks, read_instruments(spark, source_dir), fresh_dir(spark, "certified"))
