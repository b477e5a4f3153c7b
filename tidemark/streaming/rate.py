"""Streaming count of arriving messages per interval of broker time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import interval_seconds


def stream_ingest_rate(messages: DataFrame, width: str = "5 seconds", delay: str = "10 seconds") -> DataFrame:
    """Messages and messages per second per epoch-aligned interval of broker
    time; in append mode each interval is written once the watermark (latest
    broker time minus ``delay``) reaches its end."""
    counted = (
        messages.withWatermark("timestamp", delay)
        .groupBy(F.window("timestamp", width).alias("w"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return counted.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "messages",
        (F.col("messages") / F.lit(interval_seconds(width))).alias("rate"),
    )
