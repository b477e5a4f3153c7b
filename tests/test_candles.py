import math

from helpers import tick, ticks
from tidemark.operators.candles import candles, closed_windows
from tidemark.operators.marts import symbol_daily, symbol_volatility
from tidemark.plans import layers


def _by_start(df):
    return {r["window_start"].strftime("%H:%M"): r for r in df.collect()}


def test_open_close_follow_event_time_with_price_tiebreak(spark):
    df = ticks(spark, [
        tick(t="2025-03-03 03:45:30", ltp=102.0),
        tick(t="2025-03-03 03:45:10", ltp=101.0),   # earliest time, two prices
        tick(t="2025-03-03 03:45:10", ltp=99.0, volume=11),
        tick(t="2025-03-03 03:45:50", ltp=103.0),   # latest time, two prices
        tick(t="2025-03-03 03:45:50", ltp=104.0, volume=12),
    ])
    c = _by_start(candles(df))["03:45"]
    assert (c["open"], c["close"], c["high"], c["low"]) == (99.0, 104.0, 104.0, 99.0)
    assert c["tick_count"] == 5 and c["volume"] == 53


def test_window_bounds_are_half_open(spark):
    df = ticks(spark, [tick(t="2025-03-03 03:45:59.999999"), tick(t="2025-03-03 03:46:00", ltp=101.0)])
    got = _by_start(candles(df))
    assert set(got) == {"03:45", "03:46"}
    assert got["03:45"]["window_end"].strftime("%H:%M") == "03:46"


def test_null_time_joins_no_window_and_nan_is_highest(spark):
    df = ticks(spark, [tick(t=None), tick(ltp=float("nan"), t="2025-03-03 03:45:01"), tick(t="2025-03-03 03:45:02")])
    rows = candles(df).collect()
    assert len(rows) == 1
    assert rows[0]["tick_count"] == 2 and math.isnan(rows[0]["high"]) and rows[0]["low"] == 100.0


def test_null_volume_sums(spark):
    df = ticks(spark, [tick(volume=None), tick(t="2025-03-03 03:45:01", volume=None, ltp=100.5)])
    row = candles(df).collect()[0]
    assert row["volume"] is None and row["turnover"] is None and row["tick_count"] == 2


def test_turnover_is_exact(spark):
    df = ticks(spark, [tick(t=f"2025-03-03 03:45:{i:02d}", ltp=0.1, volume=1) for i in range(30)])
    assert candles(df).collect()[0]["turnover"] == 3.0


def test_daily_and_volatility_rules(spark):
    df = ticks(spark, [
        tick(t="2025-03-03 03:45:00", ltp=100.0),
        tick(t="2025-03-03 03:47:00", ltp=110.0),
        tick(t="2025-03-03 03:47:30", ltp=90.0),
        tick(symbol="BBB", t="2025-03-03 04:00:00", ltp=50.0),
        tick(symbol="BBB", t="2025-03-03 04:00:00", ltp=50.0, exchange="BSE", volume=3),
    ])
    c = candles(df)
    daily = {(r["symbol"], r["exchange"]): r for r in symbol_daily(c).collect()}
    a = daily[("AAA", "NSE")]
    assert (a["day_open"], a["day_close"], a["day_high"], a["day_low"]) == (100.0, 90.0, 110.0, 90.0)
    assert a["day_ticks"] == 3
    assert ("BBB", "BSE") in daily and ("BBB", "NSE") in daily
    vol = {r["symbol"]: r for r in symbol_volatility(c).collect()}
    assert vol["BBB"]["minutes_traded"] == 2 and vol["BBB"]["return_volatility_pct"] == 0.0
    assert vol["AAA"]["minutes_traded"] == 2
    expected = abs((90.0 - 110.0) / 110.0 * 100) / 2
    assert math.isclose(vol["AAA"]["return_volatility_pct"], expected)


def test_zero_open_gives_null_ratio(spark):
    from tidemark.schemas import CANDLE_SCHEMA
    from datetime import date, datetime, timezone

    t0 = datetime(2025, 3, 3, 3, 45, tzinfo=timezone.utc)
    t1 = datetime(2025, 3, 3, 3, 46, tzinfo=timezone.utc)
    rows = [(t0, t1, "Z", "NSE", "S", 0.0, 1.0, 0.0, 1.0, 1, 1.0, 1, 0.1, date(2025, 3, 3))]
    vol = symbol_volatility(spark.createDataFrame(rows, CANDLE_SCHEMA)).collect()[0]
    assert vol["minutes_traded"] == 1
    assert vol["avg_minute_range_pct"] is None and vol["return_volatility_pct"] is None


def test_candle_laws_on_feed(spark, small_dir):
    silver = layers.silver(spark, small_dir)
    c = candles(silver)
    timed = silver.filter("event_time is not null")
    got = c.selectExpr("sum(tick_count) n", "sum(volume) v").collect()[0]
    exp = timed.selectExpr("count(*) n", "sum(volume) v").collect()[0]
    assert (got["n"], got["v"]) == (exp["n"], exp["v"])
    bad = c.filter("not isnan(open) and not isnan(close) and not isnan(high) and "
                   "(low > open or low > close or high < open or high < close)")
    assert bad.count() == 0
    assert c.groupBy("window_start", "symbol", "exchange", "sector").count().filter("count > 1").count() == 0
    closed = closed_windows(c, silver)
    assert closed.count() <= c.count()


def test_results_survive_repartitioning(spark, small_dir):
    silver = layers.silver(spark, small_dir)
    one = symbol_daily(candles(silver))
    many = symbol_daily(candles(silver.repartition(17)))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_large_sums_do_not_depend_on_order(spark):
    from pyspark.sql import functions as F

    from tidemark.functions import exact_sum

    rows = [(v,) for v in (9e14 + 0.25, 0.01, -9e14, 123456789012345.75, 0.02, 3e15)]
    sums = {spark.createDataFrame(r, "v double").repartition(1).agg(exact_sum(F.col("v"), 2)).first()[0] for r in (rows, rows[::-1], sorted(rows))}
    assert sums == {3e15 + 123456789012346.03}


def test_nan_prices_are_written_bare(spark):
    import json

    from tidemark.operators.encode import encode_messages

    row = [("A", "NSE", 'x"ltp":"NaN"', float("nan"), 1.5, 1.6, 3, "BUY", None)]
    ticks = spark.createDataFrame(row, "symbol string, exchange string, sector string, ltp double, bid double, ask double, volume long, side string, event_time timestamp")
    text = bytes(encode_messages(ticks).first()["value"]).decode()
    got = json.loads(text)
    assert '"ltp":NaN' in text and got["ltp"] != got["ltp"] and got["sector"] == 'x"ltp":"NaN"'
