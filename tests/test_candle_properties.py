"""Candles and daily rows against a plain-Python computation on random ticks
with ties, NaN prices, null volumes and null event times."""

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import tick, ticks
from tidemark.operators.candles import candles
from tidemark.operators.marts import symbol_daily

BASE = datetime(2025, 3, 3, 3, 45, tzinfo=timezone.utc)

tick_rows = st.lists(
    st.tuples(
        st.sampled_from(["AAA", "BBB"]),
        st.sampled_from(["NSE", "BSE"]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=600)),     # seconds after the base, or null
        st.one_of(st.just(float("nan")), st.integers(min_value=1, max_value=50).map(lambda c: c / 4)),
        st.one_of(st.none(), st.integers(min_value=0, max_value=500)),
    ),
    min_size=1, max_size=40,
)


def _key(x):
    return (1, 0.0) if math.isnan(x) else (0, x)


def _brute(rows):
    groups = defaultdict(list)
    for sym, exch, sec, ltp, vol in rows:
        if sec is None:
            continue
        when = BASE + timedelta(seconds=sec)
        start = when.replace(second=0)
        groups[(start, sym, exch)].append((when, ltp, vol))
    out = {}
    for (start, sym, exch), items in groups.items():
        first = min(items, key=lambda t: (t[0], _key(t[1])))
        last = max(items, key=lambda t: (t[0], _key(t[1])))
        vols = [v for _, _, v in items if v is not None]
        prices = [p for _, p, _ in items]
        tvs = [round(p * v, 2) for _, p, v in items if v is not None]
        turnover = None
        if tvs:
            turnover = float("nan") if any(math.isnan(x) for x in tvs) else float(sum(Decimal(repr(x)) for x in tvs))
        out[(start, sym, exch)] = dict(
            open=first[1], close=last[1],
            high=max(prices, key=_key), low=min(prices, key=_key),
            volume=sum(vols) if vols else None, turnover=turnover, tick_count=len(items),
        )
    return out


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-12))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tick_rows)
def test_candles_match_python(spark, rows):
    df = ticks(spark, [
        tick(symbol=s, exchange=e, t=None if sec is None else (BASE + timedelta(seconds=sec)).strftime("%Y-%m-%d %H:%M:%S"),
             ltp=p, volume=v, bid=1.0, ask=1.0)
        for s, e, sec, p, v in rows
    ])
    got = {(r["window_start"].replace(tzinfo=timezone.utc), r["symbol"], r["exchange"]): r
           for r in candles(df).collect()}
    expected = _brute(rows)
    assert set(got) == set(expected)
    for k, exp in expected.items():
        for field, value in exp.items():
            assert _same(got[k][field], value), (k, field, got[k][field], value)
    daily = {(r["symbol"], r["exchange"]): r for r in symbol_daily(candles(df)).collect()}
    for (sym, exch), row in daily.items():
        mine = sorted((k[0], v) for k, v in expected.items() if k[1] == sym and k[2] == exch)
        assert _same(row["day_open"], mine[0][1]["open"]) and _same(row["day_close"], mine[-1][1]["close"])
        assert row["day_ticks"] == sum(v["tick_count"] for _, v in mine)
