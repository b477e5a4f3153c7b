import collections
import json
import os

import pyarrow.parquet as pq

from helpers import tick, ticks
from tidemark.operators import consistency, lineage
from tidemark.operators.reference import reference_prices
from tidemark.plans import layers, reports
from tidemark.streaming.offsets import kafka_starting_offsets


def test_offset_gaps_against_python(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "feed_messages.parquet"), columns=["topic", "partition", "offset"]).to_pylist()
    by = collections.defaultdict(list)
    for r in rows:
        by[(r["topic"], r["partition"])].append(r["offset"])
    got = {(r["topic"], r["partition"]): r for r in lineage.offset_gaps(layers.feed(spark, odd_dir)).collect()}
    assert set(got) == set(by)
    for k, offs in by.items():
        g = got[k]
        assert (g["first_offset"], g["last_offset"], g["messages"]) == (min(offs), max(offs), len(offs))
        assert g["missing"] == max(offs) - min(offs) + 1 - len(set(offs))
        assert g["repeated"] == len(offs) - len(set(offs))


def test_ingest_rate_running_total(spark, small_dir):
    rate = lineage.ingest_rate(layers.feed(spark, small_dir)).orderBy("window_start").collect()
    total = layers.feed(spark, small_dir).count()
    assert rate[-1]["running_total"] == total
    running = 0
    for r in rate:
        running += r["messages"]
        assert r["running_total"] == running
        assert r["rate"] == r["messages"] / 5.0


def test_payload_census_against_python(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "feed_messages.parquet"), columns=["value"]).to_pylist()
    expected = collections.Counter()
    for r in rows:
        if r["value"] is None:
            continue
        try:
            obj = json.loads(r["value"].decode("utf-8"))
        except ValueError:
            continue
        if isinstance(obj, dict):
            expected.update(set(obj))
    got = {r["field"]: r["messages"] for r in lineage.payload_field_census(layers.feed(spark, odd_dir)).collect()}
    assert got == dict(expected)


def test_duplicates_add_up_to_funnel(spark, odd_dir):
    removed = reports.duplicate_ticks(spark, odd_dir).agg({"removed": "sum"}).collect()[0][0]
    funnel = reports.ingest_funnel(spark, odd_dir).collect()[0]
    assert removed == funnel["duplicates"]


def test_reconcile_layers_all_match(spark, small_dir):
    rec = reports.reconcile_layers(spark, small_dir)
    assert rec.filter("not matched").count() == 0
    silver = layers.silver(spark, small_dir).filter("event_time is not null").count()
    assert rec.agg({"silver_ticks": "sum"}).collect()[0][0] == silver


def test_unknown_symbols_and_mismatches(spark):
    inst = spark.createDataFrame([("ABC", None, "NSE", "Energy", 1.0), ("DEF", None, "BSE", None, 1.0)],
                                 "symbol string, feed_symbol string, exchange string, sector string, fallback_price double")
    df = ticks(spark, [tick(symbol=" ABC "), tick(symbol="abc"), tick(symbol="ABC"),
                       tick(symbol="ABC", sector="energy"), tick(symbol="DEF", exchange="BSE", sector=None),
                       tick(symbol="DEF", exchange="NSE", sector=None)])
    unknown = {r["symbol"]: r["ticks"] for r in consistency.unknown_symbol_ticks(df, inst).collect()}
    assert unknown == {" ABC ": 1, "abc": 1}
    mism = {(r["symbol"], r["exchange"], r["sector"]): r["ticks"] for r in
            consistency.instrument_mismatches(df, inst).collect()}
    assert mism == {("ABC", "NSE", "energy"): 1, ("DEF", "NSE", None): 1}


def test_reference_prices(spark):
    from datetime import datetime, timezone

    def t(m):
        return datetime(2025, 3, 14, 9, m, tzinfo=timezone.utc)

    inst = spark.createDataFrame(
        [("A", "A.N", "NSE", "S", 5.0), ("B", "B.N", "NSE", "S", 6.0), ("C", None, "NSE", "S", None),
         ("D", "D.N", "NSE", "S", None)],
        "symbol string, feed_symbol string, exchange string, sector string, fallback_price double")
    bars = spark.createDataFrame(
        [("A.N", t(1), 1.0, 1.0, 1.0, 10.0, 1), ("A.N", t(2), 1.0, 1.0, 1.0, float("nan"), 1),
         ("A.N", t(1), 1.0, 1.0, 1.0, 11.0, 1), ("B.N", t(3), 1.0, 1.0, 1.0, 0.0, 1),
         ("X.N", t(3), 1.0, 1.0, 1.0, 7.0, 1)],
        "feed_symbol string, bar_time timestamp, open double, high double, low double, close double, volume bigint")
    got = {r["symbol"]: (r["price"], r["source"]) for r in reference_prices(inst, bars).collect()}
    assert got == {"A": (11.0, "vendor"), "B": (6.0, "fallback"), "C": (None, "fallback"), "D": (None, "fallback")}


def test_vendor_bar_gaps_counts(spark):
    from datetime import datetime, timezone

    from tidemark.operators.vendor import vendor_bar_gaps

    def t(h, m):
        return datetime(2025, 3, 14, h, m, tzinfo=timezone.utc)

    bars = spark.createDataFrame(
        [("A", t(3, 45), 1.0, 1.0, 1.0, 1.0, 1), ("A", t(3, 45), 1.0, 1.0, 1.0, 1.0, 1),   # exact repeat
         ("A", t(3, 46), 1.0, 1.0, 1.0, 1.0, 1), ("A", t(3, 46), 1.0, 1.0, 1.0, 2.0, 1),   # restated close
         ("A", t(10, 0), 1.0, 1.0, 1.0, 1.0, None), ("A", t(3, 44), 1.0, 1.0, 1.0, float("nan"), 1)],
        "feed_symbol string, bar_time timestamp, open double, high double, low double, close double, volume bigint")
    row = vendor_bar_gaps(bars).collect()[0]
    assert (row["bars"], row["minutes"], row["missing_minutes"], row["outside_session"], row["repeated"],
            row["restated"]) == (6, 2, 373, 2, 1, 1)


def test_session_tick_gaps(spark):
    from tidemark.operators.consistency import session_tick_gaps

    inst = spark.createDataFrame([("AAA", None, "NSE", "Energy", 1.0)],
                                 "symbol string, feed_symbol string, exchange string, sector string, fallback_price double")
    df = ticks(spark, [tick(t="2025-03-14 03:50:10"), tick(t="2025-03-14 03:50:40", ltp=101.0),
                       tick(t="2025-03-14 04:00:00"), tick(t="2025-03-14 10:05:00"), tick(symbol="ZZZ")])
    row = session_tick_gaps(df, inst).collect()[0]
    # minutes 03:50 and 04:00 have ticks; the longest gap runs from 04:01 to the 10:00 close
    assert (row["minutes_with_ticks"], row["missing_minutes"], row["longest_gap_minutes"]) == (2, 373, 359)


def test_kafka_starting_offsets_name_every_partition():
    said = kafka_starting_offsets({("ticks", 1): 40}, {"ticks": 3, "other": 1})
    assert json.loads(said) == {"ticks": {"0": -2, "1": 40, "2": -2}, "other": {"0": -2}}
