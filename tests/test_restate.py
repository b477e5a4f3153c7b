"""Candles corrected by late ticks, against a full build over all ticks."""

import os

from pyspark.sql import functions as F

from helpers import tick, ticks
from tidemark.operators.candles import candles
from tidemark.plans import layers
from tidemark.plans.restate import restate_candles, restate_late_candles
from tidemark.streaming.medallion import LakePaths


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def _lake(spark, root, in_time, late):
    paths = LakePaths(root)
    ticks(spark, in_time).write.partitionBy("event_date").parquet(paths.silver)
    ticks(spark, late).select("*", F.lit("2025-03-05 01:00:00").cast("timestamp").alias("arrived"),
                              F.lit(None).cast("timestamp").alias("watermark"), F.lit(3).alias("batch")) \
        .write.partitionBy("batch").parquet(paths.late)
    candles(ticks(spark, in_time)).write.partitionBy("event_date").parquet(paths.gold)
    return paths


def test_restated_table_equals_a_full_build(spark, scratch):
    in_time = [tick(t="2025-03-03 03:45:10", ltp=5.0), tick(t="2025-03-03 03:46:10", ltp=6.0),
               tick(t="2025-03-04 03:45:00", ltp=9.0), tick(symbol="BBB", sector=None, t="2025-03-03 03:45:10", ltp=2.0)]
    late = [tick(t="2025-03-03 03:45:20", ltp=7.0), tick(t="2025-03-03 03:45:20", ltp=7.0), tick(t="2025-03-03 05:00:00", ltp=1.0),
            tick(symbol="BBB", sector=None, t="2025-03-03 03:45:01", ltp=4.0), in_time[1]]
    paths = _lake(spark, scratch, in_time, late)
    untouched = os.listdir(os.path.join(paths.gold, "event_date=2025-03-04"))
    rows = {(r["symbol"], r["window_start"].minute, r["window_start"].hour): r for r in restate_candles(spark, paths).collect()}
    assert len(rows) == 3
    first = next(r for r in rows.values() if r["symbol"] == "AAA" and r["published_close"])
    assert (first["late_ticks"], first["published_close"], first["close"], first["volume"]) == (1, 5.0, 7.0, 20)
    whole = candles(ticks(spark, in_time + [late[0], late[2], late[3]]))
    gold = lambda: spark.read.parquet(paths.gold).select(*whole.columns)
    assert _same(gold(), whole)
    assert os.listdir(os.path.join(paths.gold, "event_date=2025-03-04")) == untouched
    again = restate_candles(spark, paths)
    assert _same(gold(), whole) and again.count() == 3


def test_lake_without_late_ticks_stays_as_it_is(spark, scratch):
    paths = LakePaths(scratch)
    ticks(spark, [tick()]).write.partitionBy("event_date").parquet(paths.silver)
    candles(ticks(spark, [tick()])).write.partitionBy("event_date").parquet(paths.gold)
    assert restate_candles(spark, paths).count() == 0
    assert spark.read.parquet(paths.gold).count() == 1


def test_new_figures_equal_the_backfill(spark, odd_dir):
    found = restate_late_candles(spark, odd_dir)
    columns = ["window_start", "symbol", "exchange", "sector", "high", "low", "close", "volume"]
    whole = layers.gold(spark, odd_dir).select(*columns)
    assert found.count() > 0
    assert found.select(*columns).exceptAll(whole).count() == 0
