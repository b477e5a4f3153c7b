"""Figures on the late ticks that the silver stream recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def late_ticks_by_day(late: DataFrame) -> DataFrame:
    """Per event date: late ticks, their volume, and how far the last of them was
    behind the watermark that it missed."""
    behind = F.unix_micros("watermark") - F.unix_micros("event_time")
    return late.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("ticks"), F.sum("volume").alias("volume"), (F.max(behind) / 1e6).alias("max_behind_s"),
    )
