"""Gap filling and correlations against plain restatements."""

import math
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import ts
from tidemark.operators.candles import candles
from tidemark.operators.ticks import tag_instruments
from tidemark.plans import layers, reports
from tidemark.sources.tables import read_instruments, read_vendor_bars


def test_filled_history(spark, odd_dir):
    listed = read_instruments(spark, odd_dir)
    own = candles(tag_instruments(layers.silver(spark, odd_dir), listed))
    rows = reports.fill_candle_gaps(spark, odd_dir).collect()
    columns = ["symbol", "window_start", "exchange", "sector", "open", "high", "low", "close", "volume"]
    expected = {(r["symbol"], r["window_start"]): (*map(str, r), "feed") for r in own.select(*columns).collect()}
    order = lambda v: (0, 0) if v is None else (2, 0) if v != v else (1, v)
    best, instruments = {}, defaultdict(list)
    for i in listed.collect():
        instruments[i["feed_symbol"]].append(i)
    for b in read_vendor_bars(spark, odd_dir).collect():
        if b["close"] is None or not b["close"] > 0:
            continue
        rank = [order(b["close"]), b["bar_time"], *[order(b[c]) for c in ("open", "high", "low", "volume")]]
        key = (b["feed_symbol"], b["bar_time"].replace(second=0, microsecond=0))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, b)
    for (code, minute), (_, b) in best.items():
        for i in instruments.get(code, []):
            prices = [None if b[c] is None or math.isnan(b[c]) else b[c] for c in ("open", "high", "low", "close")]
            row = (i["symbol"], minute, i["exchange"], i["sector"], *prices, b["volume"])
            expected.setdefault((i["symbol"], minute), (*map(str, row), "vendor"))
    assert len(rows) == len(expected) and {r["source"] for r in rows} == {"feed", "vendor"}
    assert {(r["symbol"], r["window_start"]): (*[str(r[c]) for c in columns], r["source"]) for r in rows} == expected


def test_correlations_equal_brute_force(spark, odd_dir):
    listed = {r["symbol"] for r in read_instruments(spark, odd_dir).collect()}
    last, slots = {}, defaultdict(set)
    epoch = ts("1970-01-01 00:00:00")
    ticks = layers.silver(spark, odd_dir).filter("event_time is not null").select(
        "symbol", "ltp", "event_date", F.unix_micros("event_time").alias("us")).collect()
    for t in ticks:
        if t["symbol"] in listed and math.isfinite(t["ltp"]):
            key = (t["event_date"], t["symbol"], t["us"] // 300_000_000)
            last[key] = max(last.get(key, (0, 0)), (t["us"], t["ltp"]))
            slots[t["event_date"]].add(key[2])
    assert epoch.timestamp() == 0
    returns = defaultdict(dict)
    for day, seen in slots.items():
        for symbol in listed:
            price = None
            for slot in range(min(seen), max(seen) + 1):
                now = last.get((day, symbol, slot), (0, price))[1]
                if price is not None:
                    returns[symbol][day, slot] = (now - price) / price
                price = now
    got = {(r["symbol_a"], r["symbol_b"]): (r["intervals"], r["correlation"]) for r in reports.return_correlations(spark, odd_dir).collect()}
    pairs = 0
    for a, b in combinations(sorted(returns), 2):
        both = returns[a].keys() & returns[b].keys()
        pairs += bool(both)
        if both and (len(got) < 500 or zlib.crc32((a + b).encode()) % 40 == 0):
            x, y = (np.array([returns[s][k] for k in both]) for s in (a, b))
            expected = None if np.ptp(x) == 0 or np.ptp(y) == 0 else np.corrcoef(x, y)[0, 1]
            assert got[a, b] == (len(both), expected if expected is None else pytest.approx(expected, abs=1e-9))
    assert len(got) == pairs
