from datetime import date

from helpers import tick, ticks
from tidemark.operators import marts, serving
from tidemark.operators.candles import candles


def _daily(spark, rows):
    return marts.symbol_daily(candles(ticks(spark, rows)))


def test_sector_performance_latest_day_only(spark):
    daily = _daily(spark, [
        tick(symbol="A", sector="S1", t="2025-03-03 03:45:00", ltp=100.0),
        tick(symbol="A", sector="S1", t="2025-03-03 03:50:00", ltp=110.0),
        tick(symbol="B", sector="S2", t="2025-03-03 03:45:00", ltp=10.0),
        tick(symbol="A", sector="S1", t="2025-03-04 03:45:00", ltp=100.0),
        tick(symbol="A", sector="S1", t="2025-03-04 03:50:00", ltp=105.0),
        tick(symbol="C", sector=None, t="2025-03-04 03:45:00", ltp=20.0),
    ])
    perf = {r["sector"]: r for r in marts.sector_performance(daily).collect()}
    assert set(perf) == {"S1", None}
    assert perf["S1"]["event_date"] == date(2025, 3, 4)
    assert abs(perf["S1"]["avg_pct_change"] - 5.0) < 1e-9
    assert perf["S1"]["num_symbols"] == 1
    history = marts.sector_performance_history(daily)
    assert history.count() == 4
    latest = history.filter("event_date = date'2025-03-04'")
    assert latest.exceptAll(marts.sector_performance(daily)).count() == 0


def test_vwap_and_top_movers(spark):
    daily = _daily(spark, [
        tick(symbol="A", t="2025-03-04 03:45:00", ltp=100.0, volume=1),
        tick(symbol="A", t="2025-03-04 03:50:00", ltp=110.0, volume=3),
        tick(symbol="B", t="2025-03-04 03:45:00", ltp=10.0),
        tick(symbol="B", t="2025-03-04 03:46:00", ltp=9.0),
        tick(symbol="C", t="2025-03-04 03:45:00", ltp=10.0),
    ])
    vwap = {r["symbol"]: r["vwap"] for r in marts.daily_vwap(daily).collect()}
    assert vwap["A"] == 107.5
    movers = marts.top_movers(daily, 2).collect()
    assert [(r["rank"], r["symbol"]) for r in movers] == [(1, "A"), (2, "C")]


def test_lookback_is_strict_without_upper_bound(spark):
    df = ticks(spark, [
        tick(symbol="A", t="2025-03-14 09:55:00"),      # exactly at the cutoff: out
        tick(symbol="B", t="2025-03-14 09:55:00.000001"),
        tick(symbol="B", t="2025-03-14 11:00:00"),       # after the clock: in
        tick(symbol="C", t=None),
    ])
    as_of = "2025-03-14T10:00:00+00:00"
    assert serving.recent_tick_count(df, as_of).collect()[0]["ticks"] == 2
    assert serving.active_symbols(df, as_of).collect()[0]["symbols"] == 1
    assert serving.active_symbols_approx(df, as_of).collect()[0]["symbols"] == 1.0


def test_latest_candles_order_and_ranking(spark):
    c = candles(ticks(spark, [
        tick(symbol="B", t="2025-03-14 09:59:00"),
        tick(symbol="A", t="2025-03-14 09:59:30"),
        tick(symbol="A", t="2025-03-14 09:58:00"),
    ]))
    rows = serving.latest_candles(c, 2).collect()
    assert [(r["symbol"], r["window_start"].minute) for r in rows] == [("A", 59), ("B", 59)]
    sectors = spark.createDataFrame(
        [(date(2025, 3, 4), "X", 1, 5.0, 1, 0.0, 0.0), (date(2025, 3, 4), None, 1, 5.0, 1, 0.0, 0.0),
         (date(2025, 3, 4), "A", 1, 5.0, 1, 0.0, 0.0), (date(2025, 3, 4), "Q", 1, None, 1, 0.0, 0.0),
         (date(2025, 3, 4), "Z", 1, 9.0, 1, 0.0, 0.0)],
        "event_date date, sector string, num_symbols bigint, sector_turnover double, sector_volume bigint, "
        "avg_pct_change double, avg_spread double")
    ranked = [(r["position"], r["sector"]) for r in serving.sector_ranking(sectors).collect()]
    assert ranked == [(1, "Z"), (2, "A"), (3, "X"), (4, None), (5, "Q")]


def test_last_price_prefers_latest_then_largest(spark):
    df = ticks(spark, [
        tick(symbol="A", t="2025-03-14 09:00:00", ltp=10.0),
        tick(symbol="A", t="2025-03-14 09:00:00", ltp=11.0, volume=1),
        tick(symbol="A", t="2025-03-14 09:00:00", ltp=11.0, volume=5, exchange="BSE"),
        tick(symbol="A", t=None, ltp=99.0),
    ])
    row = serving.last_price_per_symbol(df).collect()[0]
    assert (row["ltp"], row["exchange"]) == (11.0, "BSE")


def test_sector_turnover_and_close_series(spark):
    c = candles(ticks(spark, [
        tick(symbol="MKTIDX50", sector="Index", t="2025-03-14 09:58:30"),
        tick(symbol="X", sector="Index", t="2025-03-14 09:59:00", ltp=10.0),
        tick(symbol="Y", sector="Energy", t="2025-03-14 09:57:00", ltp=10.0),
    ]))
    turnover = serving.sector_turnover_recent(c, "2025-03-14T10:00:00+00:00").collect()
    assert [(r["sector"], r["turnover"]) for r in turnover] == [("Index", 100.0)]  # the 09:58 candle starts exactly at the cutoff
    series = serving.close_series(c, ["MKTIDX50", "Y"], "2025-03-14T10:00:00+00:00").collect()
    assert [(r["metric"], r["value"]) for r in series] == [("Y", 10.0), ("MKTIDX50", 100.0)]


def test_intraday_vwap_adds_up_sectors(spark):
    """One series per symbol and exchange, though one tick names another sector."""
    rows = [("09:00", "IT", 10, 100.0), ("09:01", "IT", 10, 200.0), ("09:01", "it ", 20, 500.0), ("09:02", "IT", 0, 0.0)]
    candles = spark.createDataFrame(
        [("2025-03-14", "A", "NSE", s, f"2025-03-14 {t}", v, x) for t, s, v, x in rows],
        "event_date string, symbol string, exchange string, sector string, window_start string, volume long, turnover double",
    )
    series = marts.intraday_vwap(candles).orderBy("minute").select("cum_volume", "cum_turnover", "vwap").collect()
    assert [tuple(r) for r in series] == [(10, 100.0, 10.0), (40, 800.0, 20.0), (40, 800.0, 20.0)]
