"""The Spark ingest against a plain-Python restatement, row by row, on the
table of odd rows (nulls, repeats, repeated keys)."""

import collections
import math
import os
from datetime import timezone

import pyarrow.parquet as pq

import brute
from tidemark.operators.lineage import ingest_funnel, rejected_messages
from tidemark.plans import layers


def _messages(path):
    table = pq.read_table(path, columns=["value", "timestamp", "partition", "offset"]).to_pylist()
    for m in table:
        m["timestamp"] = m["timestamp"].replace(tzinfo=timezone.utc) if m["timestamp"].tzinfo is None \
            else m["timestamp"].astimezone(timezone.utc)
    return table


def _norm(r):
    out = []
    for k in ["symbol", "exchange", "sector", "ltp", "bid", "ask", "volume", "side", "event_time", "spread",
              "trade_value", "event_date"]:
        v = r[k]
        if isinstance(v, float) and math.isnan(v):
            v = "NaN"
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        out.append(v)
    return tuple(out)


def test_silver_matches_brute_force(spark, odd_dir):
    msgs = _messages(os.path.join(odd_dir, "feed_messages.parquet"))
    expected = collections.Counter(_norm(r) for r in brute.silver(msgs))
    got = collections.Counter(_norm(r.asDict()) for r in layers.silver(spark, odd_dir).collect())
    assert got == expected


def test_reasons_and_funnel_match_brute_force(spark, odd_dir):
    msgs = _messages(os.path.join(odd_dir, "feed_messages.parquet"))
    reasons = collections.Counter()
    for m in msgs:
        text = m["value"].decode("utf-8") if m["value"] is not None else None
        ok, fields = brute.parse(text)
        reasons[brute.reason(ok, fields)] += 1
    feed = layers.feed(spark, odd_dir)
    got = collections.Counter({r["reason"]: r["count"] for r in rejected_messages(feed).groupBy("reason").count().collect()})
    assert got == collections.Counter({k: v for k, v in reasons.items() if k is not None})
    funnel = ingest_funnel(feed).collect()[0]
    ticks = len(brute.silver(msgs))
    assert funnel["messages"] == len(msgs)
    assert funnel["not_json"] == reasons["not_json"]
    assert funnel["valid"] == reasons[None]
    assert funnel["ticks"] == ticks
    assert funnel["messages"] == funnel["not_json"] + funnel["invalid"] + funnel["valid"]
    assert funnel["valid"] == funnel["duplicates"] + funnel["ticks"]
