"""Indicators, strategy trades and volume forecasts against plain restatements."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from helpers import tick, ticks
from tidemark.operators.candles import candles
from tidemark.operators.forecast import forecast_volume
from tidemark.plans import reports

FIGURES = ["open", "high", "low", "close", "avg_spread"]


@pytest.fixture(scope="module")
def histories(spark, odd_dir):
    """Candles per symbol in order."""
    found = defaultdict(list)
    for c in candles(reports.tag_instruments(spark, odd_dir)).orderBy("window_start").collect():
        found[c["symbol"]].append(c)
    return found


def finite(candle, names):
    return all(candle[n] is not None and math.isfinite(candle[n]) for n in names)


def wilder(values):
    if len(values) < 14:
        return None
    mean = sum(values[:14]) / 14
    for v in values[14:]:
        mean += (v - mean) / 14
    return mean


def test_indicators(spark, odd_dir, histories):
    got = {(r[0], r[1]): tuple(r)[2:] for r in reports.technical_indicators(spark, odd_dir).collect()}
    rows = 0
    for symbol, found in histories.items():
        found = [c for c in found if finite(c, ["high", "low", "close"])]
        rows += len(found)
        for end in {1, 2, 14, 15, 16, len(found)} & set(range(1, len(found) + 1)):
            part = found[:end]
            means = []
            for n in (12, 26):
                mean = part[0]["close"]
                for c in part[1:]:
                    mean += 2 / (n + 1) * (c["close"] - mean)
                means.append(mean)
            pairs = list(zip(part, part[1:]))
            gain = wilder([max(b["close"] - a["close"], 0) for a, b in pairs])
            loss = wilder([max(a["close"] - b["close"], 0) for a, b in pairs])
            spread = wilder([max(b["high"], a["close"]) - min(b["low"], a["close"]) for a, b in pairs])
            strength = 100 * gain / (gain + loss) if gain is not None and gain + loss else None
            near = [v if v is None else pytest.approx(v, rel=1e-9) for v in (part[-1]["close"], *means, strength, spread)]
            assert list(got[symbol, part[-1]["window_start"]]) == near
    assert len(got) == rows


@pytest.mark.parametrize("entry, exit", [(20, 10), (3, 2)])
def test_breakout_trades(spark, odd_dir, histories, entry, exit):
    expected = []
    for symbol, found in histories.items():
        found = [c for c in found if finite(c, FIGURES)]
        bought = None
        for i, c in enumerate(found[:-1]):
            following = found[i + 1]
            if bought is None and i >= entry and c["close"] > max(p["high"] for p in found[i - entry : i]):
                bought = following
            elif bought is not None and c["close"] < min(p["low"] for p in found[i - exit : i]):
                price = bought["open"]
                cost = (bought["avg_spread"] + following["avg_spread"]) / 2 / price * 100
                expected.append((symbol, bought["window_start"], price, following["window_start"], following["open"],
                                 pytest.approx((following["open"] - price) / price * 100), pytest.approx(cost)))
                bought = None
        if bought is not None:
            expected.append((symbol, bought["window_start"], bought["open"], None, None, None, None))
    got = sorted((tuple(r) for r in reports.backtest_breakout(spark, odd_dir, entry, exit).collect()), key=lambda r: r[:2])
    assert expected and got == sorted(expected, key=lambda r: r[:2])


def test_forecast_beats_repeating_the_last_day(spark, data_root):
    source = f"{data_root}/sf0.01"
    rows = reports.forecast_volume(spark, source).collect()
    feed = reports.tag_instruments(spark, source).filter("event_time is not null and volume is not null")
    start = F.window("event_time", "30 minutes").start.alias("start")
    volume = {(r["symbol"], r["start"]): r["v"] for r in feed.groupBy("symbol", start).agg(F.sum("volume").alias("v")).collect()}
    days = sorted({start.date() for _, start in volume})
    back = timedelta(days=(days[-1] - days[-2]).days)
    ours = sum((r["forecast"] - r["actual"]) ** 2 for r in rows)
    last = sum((volume.get((r["symbol"], r["interval_start"] - back), 0) - r["actual"]) ** 2 for r in rows)
    assert ours <= 0.75 * last
    assert all(r["actual"] == volume.get((r["symbol"], r["interval_start"]), 0) and r["forecast"] >= 0 for r in rows)
    symbols = {s for s, start in volume if start.date() < days[-1]}
    slots = {start.time() for _, start in volume if start.date() < days[-1]}
    assert len(rows) == len({r[:2] for r in rows}) == len(symbols) * len(slots)


def test_forecast_learns_from_earlier_days_alone(spark):
    past = [tick("A", "2025-03-03 04:00:00"), tick("A", "2025-03-04 04:10:00", volume=30), tick("B", "2025-03-04 05:00:00")]
    today = [tick("A", "2025-03-05 04:29:00", volume=7), tick("C", "2025-03-05 09:00:00"), tick("A", None)]
    run = lambda rows: {(r["symbol"], r["interval_start"]): r["forecast"] for r in forecast_volume(ticks(spark, rows)).collect()}
    assert run(past + today) == run(past + today[1:] + [tick("B", "2025-03-05 04:00:00", volume=10_000)])
    assert {key[0] for key in run(past + today)} == {"A", "B"} and len(run(past + today)) == 4
    assert run(today) == {} and run([]) == {}
