"""Builders of small message and tick tables for the tests.

Every symbol, price and payload here is made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from tidemark.schemas import MESSAGE_SCHEMA, SILVER_SCHEMA

UTC = timezone.utc


def ts(text: str) -> datetime:
    """'2025-03-03 03:45:00.5' as an aware UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def tick_json(**fields) -> str:
    base = {
        "symbol": "AAA", "exchange": "NSE", "sector": "Energy", "ltp": 100.0, "bid": 99.98, "ask": 100.02,
        "volume": 10, "side": "BUY", "event_time": "2025-03-03T03:45:00.000000+00:00",
    }
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def messages(spark, payloads, start="2025-03-03 03:45:01", partition=0, topic="t"):
    """A message table: one row per payload text (None for a null value),
    arriving one second apart at rising offsets."""
    t0 = ts(start)
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else p.encode("utf-8")
        rows.append((b"AAA", value, topic, partition, i, t0.replace(second=(t0.second + i) % 60)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def ticks(spark, rows):
    """Clean-tick rows from dicts; missing fields are null."""
    cols = [f.name for f in SILVER_SCHEMA.fields]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, SILVER_SCHEMA)


def tick(symbol="AAA", t="2025-03-03 03:45:00", ltp=100.0, volume=10, **kw):
    """One clean-tick dict with derived fields filled in."""
    from datetime import date

    bid = kw.pop("bid", round(ltp - 0.02, 2) if ltp is not None else 1.0)
    ask = kw.pop("ask", round(ltp + 0.02, 2) if ltp is not None else 1.04)
    when = ts(t) if t is not None else None
    row = {
        "symbol": symbol, "exchange": "NSE", "sector": "Energy", "ltp": ltp, "bid": bid, "ask": ask,
        "volume": volume, "side": "BUY", "event_time": when,
        "spread": round(ask - bid, 4) if ask is not None and bid is not None else None,
        "trade_value": round(ltp * volume, 2) if volume is not None and ltp is not None else None,
        "event_date": when.date() if when else None,
    }
    row.update(kw)
    if isinstance(row["event_date"], str):
        row["event_date"] = date.fromisoformat(row["event_date"])
    return row
