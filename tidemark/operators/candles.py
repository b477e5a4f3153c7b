"""OHLCV candles over event-time windows.

One row per window and (symbol, exchange, sector) that holds ticks, null being
a group value. Open and close are the ltp of the earliest and latest tick by
event time; equal times are broken by the lowest price for the open and the
highest for the close, so the result never depends on row order. High and low
follow Spark's ordering, in which NaN is larger than every number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import exact_mean, exact_sum, utc_date
from tidemark.schemas import CANDLE_COLUMNS

GROUP_COLUMNS = ["symbol", "exchange", "sector"]


def candle_aggregates() -> list[Column]:
    """The candle measures as aggregate expressions over clean ticks."""
    when_price = F.struct(F.col("event_time"), F.col("ltp"))
    return [
        F.min_by("ltp", when_price).alias("open"),
        F.max("ltp").alias("high"),
        F.min("ltp").alias("low"),
        F.max_by("ltp", when_price).alias("close"),
        F.sum("volume").alias("volume"),
        exact_sum(F.col("trade_value"), 2).alias("turnover"),
        F.count(F.lit(1)).alias("tick_count"),
        exact_mean(F.col("spread"), 4).alias("avg_spread"),
    ]


def _flatten(windowed: DataFrame) -> DataFrame:
    return windowed.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *GROUP_COLUMNS,
        "open", "high", "low", "close", "volume", "turnover", "tick_count", "avg_spread",
        utc_date(F.col("w.start")).alias("event_date"),
    )


def candles(ticks: DataFrame, width: str = "1 minute") -> DataFrame:
    """Batch candles for every window holding a tick with a non-null event time.

    Windows are ``[start, start + width)`` aligned to the Unix epoch. The
    aggregation is partial before the shuffle, so a busy symbol is reduced to
    one row per window in each task before any data moves.
    """
    timed = ticks.filter(F.col("event_time").isNotNull())
    windowed = timed.groupBy(F.window("event_time", width).alias("w"), *GROUP_COLUMNS).agg(*candle_aggregates())
    return _flatten(windowed).select(*CANDLE_COLUMNS)


def stream_candles(ticks: DataFrame, width: str = "1 minute", delay: str = "1 minute") -> DataFrame:
    """Streaming candles in append mode: a window is written once, when the
    watermark (latest event time minus ``delay``) reaches its end, and never
    changes afterwards. Ticks older than the watermark are dropped as late."""
    timed = ticks.filter(F.col("event_time").isNotNull()).withWatermark("event_time", delay)
    windowed = timed.groupBy(F.window("event_time", width).alias("w"), *GROUP_COLUMNS).agg(*candle_aggregates())
    return _flatten(windowed).select(*CANDLE_COLUMNS)


def closed_windows(candle_df: DataFrame, ticks: DataFrame, delay: str = "1 minute") -> DataFrame:
    """The candles a watermark of ``delay`` releases over ``ticks``: those whose
    window ends at or before the latest event time minus ``delay``.

    The latest event time is a scalar subquery, evaluated once; no join.
    """
    latest = ticks.select(F.max("event_time")).scalar()
    return candle_df.filter(F.col("window_end") <= latest - F.expr(f"INTERVAL {delay}"))


def stage_candles(candle_df: DataFrame) -> DataFrame:
    """Typed view over the candle table: fixed column types and order, no filter."""
    return candle_df.select(
        "window_start", "window_end", "symbol", "exchange", "sector",
        F.col("open").cast("double").alias("open"),
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
        F.col("close").cast("double").alias("close"),
        F.col("volume").cast("bigint").alias("volume"),
        F.col("turnover").cast("double").alias("turnover"),
        F.col("tick_count").cast("bigint").alias("tick_count"),
        F.col("avg_spread").cast("double").alias("avg_spread"),
        "event_date",
    )
