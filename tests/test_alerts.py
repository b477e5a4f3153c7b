"""Price alerts of a stream that is stopped in the middle of a day and started again."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.plans import layers
from tidemark.streaming.alerts import start_alerts
from tidemark.streaming.medallion import LakePaths


def test_alerts_across_a_restart(spark, odd_dir, scratch):
    paths = LakePaths(scratch)
    layers.silver(spark, odd_dir).write.parquet(f"{scratch}/all")
    ticks = spark.read.parquet(f"{scratch}/all")
    middle = F.lit("2025-03-06 06:30:00").cast("timestamp")
    for part in (F.col("event_time") <= middle, F.coalesce(F.col("event_time") > middle, F.lit(True))):
        ticks.filter(part).write.mode("append").partitionBy("event_date").parquet(paths.silver)
        query = start_alerts(spark, paths, trigger={"availableNow": True})
        query.awaitTermination()
    rows = ticks.filter("event_time is not null and abs(ltp) < double('inf')").select(
        "symbol", F.unix_micros("event_time").alias("t"), "ltp").collect()
    last = max(r["t"] for r in rows) - 30_000_000
    days = defaultdict(list)
    for r in rows:
        if r["t"] <= last:
            days[r["symbol"], r["t"] // 86_400_000_000].append((r["t"], r["ltp"]))
    expected = []
    for (symbol, _), prices in days.items():
        reference = min(prices)[1]
        for t, price in sorted(prices):
            change = (price - reference) / reference * 100
            if abs(change) >= 1 - 1e-9:
                expected.append((symbol, t, price, reference, pytest.approx(change)))
                reference = price
    got = spark.read.parquet(paths.table("alerts")).withColumn("event_time", F.unix_micros("event_time")).collect()
    key = lambda r: r[:3]
    assert expected and sorted((tuple(r) for r in got), key=key) == sorted(expected, key=key)
