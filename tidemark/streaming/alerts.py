"""Streaming alerts on price moves.

Each symbol's day is one piece of state: the price that moves are measured from, and the
ticks that the watermark has not passed yet, as earlier ones may still arrive. A tick is
judged once, after the watermark has passed it, so an alert never changes.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions import utc_date
from tidemark.sources.sinks import append_stream
from tidemark.streaming.medallion import GOLD_TRIGGER, LakePaths, read_silver_stream

ALERT_SCHEMA = "symbol string, event_time timestamp, price double, reference_price double, change_pct double"
ALERT_DELAY = "30 seconds"
DAY_MS = 86_400_000


def _judge(threshold: float):
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        symbol, day = key
        reference, times, prices = state.get if state.exists else (None, [], [])
        waiting = list(zip(times, prices))
        if not state.hasTimedOut:
            for frame in frames:
                waiting += zip(frame["micros"].tolist(), frame["ltp"].tolist())
        waiting.sort()
        watermark = state.getCurrentWatermarkMs()
        passed = bisect_right(waiting, (watermark * 1000, float("inf")))
        alerts = []
        for micros, price in waiting[:passed]:
            change = None if reference is None else (price - reference) / reference * 100
            if change is None:
                reference = price
            elif abs(change) >= threshold - 1e-9:
                alerts.append((symbol, micros, price, reference, change))
                reference = price
        waiting = waiting[passed:]
        end = (int(day) + 1) * DAY_MS
        if not waiting and watermark >= end:
            state.remove()
        else:
            state.update((reference, [t for t, _ in waiting], [p for _, p in waiting]))
            state.setTimeoutTimestamp(max(watermark + 1, waiting[0][0] // 1000 - 1 if waiting else end))
        if alerts:
            yield pd.DataFrame(alerts, columns=["symbol", "micros", "price", "reference_price", "change_pct"])

    return run


def price_alerts(ticks: DataFrame, threshold: float = 1.0, delay: str = ALERT_DELAY) -> DataFrame:
    """One row per tick that lies ``threshold`` percent or more from the symbol's last
    alert of the day or, before any, from the day's first price.

    Ticks count in order of event time, equal times by price. Those without a time or a
    finite price are left out.
    """
    timed = ticks.filter(F.col("event_time").isNotNull() & (F.abs("ltp") < float("inf"))).withWatermark("event_time", delay)
    day = F.unix_date(utc_date(F.col("event_time"))).alias("day")
    found = timed.select("symbol", day, "event_time", F.unix_micros("event_time").alias("micros"), "ltp").groupBy(
        "symbol", "day").applyInPandasWithState(
        _judge(threshold), "symbol string, micros long, price double, reference_price double, change_pct double",
        "reference double, times array<long>, prices array<double>", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("symbol", F.timestamp_micros("micros").alias("event_time"), "price", "reference_price", "change_pct")


def start_alerts(spark: SparkSession, paths: LakePaths, threshold: float = 1.0, trigger: dict | None = None,
                 silver_options: dict | None = None) -> StreamingQuery:
    """Follows the stored clean ticks and appends alerts to the lake's ``alerts`` table."""
    alerts = price_alerts(read_silver_stream(spark, paths.silver, silver_options), threshold)
    return append_stream(alerts, paths.table("alerts"), paths.checkpoint("alerts"), None, trigger or GOLD_TRIGGER)
