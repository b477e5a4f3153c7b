"""The refresh on a lake whose silver passes the gate: every step runs."""

import os

from pyspark.sql import functions as F

from helpers import tick, ticks
from tidemark.operators.candles import candles
from tidemark.operators.rules import fresh, has_column, holds, in_range, in_set, not_null, report, unique
from tidemark.plans import refresh
from tidemark.streaming.medallion import LakePaths


def test_refresh_runs_every_step_on_clean_layers(spark, scratch):
    paths = LakePaths(scratch)
    rows = [tick(symbol=s, t=f"2025-03-{d:02d} 09:{m:02d}:00", ltp=100.0 + m)
            for s in ("AAA", "BBB") for d in (13, 14) for m in range(0, 50, 7)]
    silver = ticks(spark, rows)
    silver.write.partitionBy("event_date").parquet(paths.silver)
    candles(silver).write.partitionBy("event_date").parquet(paths.gold)
    spark.createDataFrame([], "kafka_key string, payload string, topic string, partition int, offset bigint, "
                              "kafka_ingest_time timestamp, ingest_date string").write.partitionBy("ingest_date") \
        .parquet(paths.bronze)
    steps = refresh.refresh(spark, paths, schema="market_ok", as_of="2025-03-14T10:00:00+00:00")
    assert [(s[0], s[1]) for s in steps] == [("register", "ok"), ("gate", "ok"), ("marts", "ok"),
                                             ("tests", "ok"), ("compact", "ok")], steps
    daily = spark.table("market_ok.mart_symbol_daily")
    assert daily.count() == 4
    assert spark.table("market_ok.mart_sector_performance").select(F.max("event_date")).collect()[0][0].day == 14
    assert os.path.isdir(os.path.join(scratch, "compacted", "silver"))


def test_rule_constructors(spark):
    df = ticks(spark, [tick(), tick(symbol=None, volume=0), tick(side="HOLD", ltp=float("nan"))])
    got = {r["rule"]: (r["observed"], r["passed"]) for r in report(df, [
        not_null("symbol"), in_range("volume", 1), in_range("ltp", 0, strict=True), in_set("side", ["BUY", "SELL"]),
        holds("ask_ge_bid", F.col("ask") >= F.col("bid")), has_column(df, "spread"), has_column(df, "nope"),
        fresh("event_time", F.lit("2025-03-03 00:00:00").cast("timestamp")),
    ]).collect()}
    assert got == {"symbol_not_null": (1, False), "volume_in_range": (1, False), "ltp_in_range": (0, True),
                   "side_known": (1, False), "ask_ge_bid": (0, True), "has_spread": (0, True),
                   "has_nope": (1, False), "rows_present": (3, True)}
    assert unique(df, ["event_date", "exchange"]).collect()[0]["observed"] == 1


def test_second_refresh_is_refused_while_one_runs(spark, scratch):
    import pytest

    from tidemark.sources.locks import AlreadyRunning, run_lock

    lock = os.path.join(scratch, "_refresh.lock")
    with run_lock(spark, lock):
        with pytest.raises(AlreadyRunning):
            with run_lock(spark, lock):
                pass
    with run_lock(spark, lock):
        pass
