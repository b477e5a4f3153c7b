"""Plain-Python restatement of the ingest rules, used to check the Spark jobs
on small inputs row by row. Deliberately simple and slow."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")
WIRE = ["symbol", "exchange", "sector", "ltp", "bid", "ask", "volume", "side", "event_time"]


def parse_time(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    body, zone = text, "+00:00"
    m = re.search(r"(Z|[+-]\d{2}:\d{2})$", text)
    if m:
        body, zone = text[: m.start()], m.group(1)
    if zone == "Z":
        zone = "+00:00"
    frac = ""
    if "." in body:
        body, frac = body.split(".")
    micros = int((frac + "000000")[:6]) if frac else 0
    base = datetime.strptime(body, "%Y-%m-%dT%H:%M:%S").replace(microsecond=micros)
    sign = 1 if zone[0] == "+" else -1
    offset = timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6])) * sign
    return (base - offset).replace(tzinfo=timezone.utc)


def _double(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return None


def _long(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def parse(payload):
    """(is_object, fields) for one payload text."""
    if payload is None:
        return False, dict.fromkeys(WIRE)
    try:
        obj = json.loads(payload)
    except ValueError:
        return False, dict.fromkeys(WIRE)
    if not isinstance(obj, dict):
        return False, dict.fromkeys(WIRE)
    f = {
        "symbol": _text(obj.get("symbol")),
        "exchange": _text(obj.get("exchange")),
        "sector": _text(obj.get("sector")),
        "ltp": _double(obj.get("ltp")),
        "bid": _double(obj.get("bid")),
        "ask": _double(obj.get("ask")),
        "volume": _long(obj.get("volume")),
        "side": _text(obj.get("side")),
        "event_time": parse_time(obj.get("event_time")),
    }
    return True, f


def _gt(a, b):
    """Spark's ordering for doubles: NaN above every number."""
    if a is None or b is None:
        return None
    if math.isnan(a):
        return not math.isnan(b)
    if math.isnan(b):
        return False
    return a > b


def _ge(a, b):
    if a is None or b is None:
        return None
    if math.isnan(a) and math.isnan(b):
        return True
    return _gt(a, b) or a == b


def reason(is_object, f):
    if not is_object:
        return "not_json"
    if f["symbol"] is None:
        return "no_symbol"
    if not _gt(f["ltp"], 0.0):
        return "bad_ltp"
    if not _gt(f["bid"], 0.0):
        return "bad_bid"
    if not _ge(f["ask"], f["bid"]):
        return "crossed_quote"
    return None


def round_half_up(x, places):
    from decimal import ROUND_HALF_UP, Decimal

    if x is None or math.isnan(x) or math.isinf(x):
        return x
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _nan_key(x):
    if isinstance(x, float) and math.isnan(x):
        return "NaN"
    return x


def silver(messages):
    """messages: iterable of dicts with value (bytes or None), timestamp, partition, offset."""
    best = {}
    for m in messages:
        payload = m["value"].decode("utf-8") if m["value"] is not None else None
        ok, f = parse(payload)
        if reason(ok, f) is not None:
            continue
        key = (f["symbol"], f["event_time"], _nan_key(f["ltp"]), f["volume"])
        order = (m["timestamp"], m["partition"], m["offset"])
        if key not in best or order < best[key][0]:
            best[key] = (order, f)
    rows = []
    for _, f in best.values():
        r = dict(f)
        r["spread"] = round_half_up(f["ask"] - f["bid"], 4)
        r["trade_value"] = None if f["volume"] is None else round_half_up(f["ltp"] * f["volume"], 2)
        r["event_date"] = None if f["event_time"] is None else f["event_time"].date()
        rows.append(r)
    return rows
