"""Senselessly large values, made up for the tests, stop no job."""

import pytest
from pyspark.sql import functions as F

from helpers import messages, tick, tick_json, ticks
from tidemark.operators import marts
from tidemark.operators.candles import candles
from tidemark.operators.ticks import clean_ticks

PRICES = [1e20, 1e40, 1e300, 1.5, 3e39]


@pytest.mark.parametrize("order", [1, -1])
def test_large_prices_give_the_same_marts_in_any_order(spark, order):
    rows = [tick(ltp=p, bid=1.0, ask=p, volume=1, trade_value=p, spread=p, t=f"2025-03-03 03:45:{i:02d}")
            for i, p in list(enumerate(PRICES))[::order]]
    gold = candles(ticks(spark, rows).repartition(3))
    c = gold.collect()[0]
    assert (c["open"], c["high"], c["turnover"], c["tick_count"]) == (1e20, 1e300, 1e300, 5)
    day = marts.symbol_daily(gold).collect()[0]
    assert (day["day_turnover"], day["avg_spread"]) == (1e300, 2e299)
    assert marts.sector_performance(marts.symbol_daily(gold)).collect()[0]["sector_turnover"] == 1e300
    assert marts.intraday_vwap(gold).collect()[0]["vwap"] == 2e299


def test_ordinary_values_beside_a_large_one_count(spark):
    rows = [tick(ltp=p, volume=1, trade_value=p) for p in (4e29, 3e29)]
    assert candles(ticks(spark, rows)).collect()[0]["turnover"] == 7e29


@pytest.mark.parametrize("behind", ["", " ", "\n"])
def test_whole_object_is_read(spark, behind):
    assert clean_ticks(messages(spark, [tick_json() + behind])).count() == 1


@pytest.mark.parametrize("behind", [",{}]", ",{}] and more", "{}", "]", ",", " x}", "}", "\x00"])
def test_text_behind_the_object_rejects_it(spark, behind):
    assert clean_ticks(messages(spark, [tick_json() + behind])).count() == 0


def test_broken_object_gives_no_tick(spark):
    assert clean_ticks(messages(spark, [tick_json()[:-1] + ', broken}', tick_json()[:-1] + ',}'])).count() == 0


def test_braces_within_the_object(spark):
    payloads = [tick_json(note="}"), tick_json(note={"a": {}}, ltp=2.0), tick_json(note="{", ltp=3.0)]
    assert clean_ticks(messages(spark, payloads)).agg(F.count("*")).first()[0] == 3
