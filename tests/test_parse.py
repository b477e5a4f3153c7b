"""Payload parsing and ingest rules. The payloads, including the truncated and
malformed ones, are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import messages, tick_json
from tidemark.functions import is_json_object, parse_event_time
from tidemark.functions.payload import parse_payload, payload_field_names
from tidemark.operators.lineage import rejected_messages
from tidemark.operators.ticks import clean_ticks, parse_ticks, with_payload_text


def _parse(spark, payloads):
    df = parse_ticks(with_payload_text(messages(spark, payloads)))
    return df.orderBy("offset").collect()


def test_event_time_forms(spark):
    cases = {
        "2025-03-03T09:15:00+05:30": "2025-03-03 03:45:00.000000",
        "2025-03-03T03:45:00.123456Z": "2025-03-03 03:45:00.123456",
        "2025-03-03T03:45:00.5": "2025-03-03 03:45:00.500000",
        "2025-03-03T03:45:00+00:00": "2025-03-03 03:45:00.000000",
        "03/03/2025 03:45:00": None,
        "1741000000": None,
        "": None,
        "not-a-time": None,
        "2025-03-03": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", F.date_format(parse_event_time(F.col("s")),
                                                                "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()}
    for text, expected in cases.items():
        if expected is None:
            assert got[text] is None, text
        else:
            assert got[text] == expected, text


def test_payload_fields_are_typed_one_by_one(spark):
    rows = _parse(spark, [
        tick_json(ltp="79.15"),             # quoted price: that field only is null
        tick_json(volume=12.5),             # fractional volume: null
        tick_json(src="x", seq=7),          # extra fields ignored
        tick_json().replace("100.0", "NaN", 1),  # NaN stays NaN
    ])
    assert rows[0]["ltp"] is None and rows[0]["symbol"] == "AAA"
    assert rows[1]["volume"] is None and rows[1]["ltp"] == 100.0
    assert rows[2]["ltp"] == 100.0
    assert math.isnan(rows[3]["ltp"])


def test_json_object_test(spark):
    texts = [tick_json(), tick_json()[:-10], "[" + tick_json() + "]", "", None,
             tick_json().replace("100.0", "NaN", 1), '{"a": 1}']
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(is_json_object(F.col("p"))).collect()]
    assert got == [True, False, False, False, False, True, True]


def test_reject_reasons_first_rule_wins(spark):
    payloads = [
        None,                                   # not_json
        "[" + tick_json() + "]",                # not_json
        tick_json(symbol=None),                 # no_symbol
        tick_json(symbol=None, ltp=0),          # no_symbol first
        tick_json(ltp=0),                       # bad_ltp
        tick_json(ltp=-1, bid=0),               # bad_ltp first
        tick_json(bid=None),                    # bad_bid
        tick_json(ask=99.0),                    # crossed_quote
        tick_json(ask=None),                    # crossed_quote
        tick_json(ask=99.98),                   # ask = bid: valid
        tick_json(),                            # valid
    ]
    df = rejected_messages(messages(spark, payloads))
    got = {r["offset"]: r["reason"] for r in df.collect()}
    assert got == {0: "not_json", 1: "not_json", 2: "no_symbol", 3: "no_symbol", 4: "bad_ltp", 5: "bad_ltp",
                   6: "bad_bid", 7: "crossed_quote", 8: "crossed_quote"}


def test_clean_ticks_keep_earliest_copy(spark):
    same = dict(event_time="2025-03-03T03:45:10.000001+00:00")
    payloads = [tick_json(side="SELL", **same), tick_json(side="BUY", **same), tick_json(side="HOLD", **same)]
    df = clean_ticks(messages(spark, payloads))
    rows = df.collect()
    assert len(rows) == 1
    assert rows[0]["side"] == "SELL"
    assert rows[0]["spread"] == 0.04 and rows[0]["trade_value"] == 1000.0


def test_spread_zero_and_rounding(spark):
    rows = clean_ticks(messages(spark, [tick_json(ltp=1.005, bid=1.0, ask=1.0, volume=1)])).collect()
    assert rows[0]["spread"] == 0.0
    assert rows[0]["trade_value"] == 1.01


GOOD = '{"symbol":"A","ltp":1.5,"bid":1.0,"ask":2.0,"volume":3,"event_time":"2025-03-14T04:00:00Z"}'


@pytest.mark.parametrize("payload", [
    GOOD + " junk", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "]", GOOD + "],[" + GOOD, "[" + GOOD + "]",
    GOOD[:-1], GOOD.replace('"', "'"), "5", "null", "", "   ", None,
])
def test_payload_that_is_not_one_object(spark, payload):
    row = spark.createDataFrame([(payload,)], "payload string").select(
        parse_payload(F.col("payload"))["symbol"].alias("symbol"), is_json_object(F.col("payload")).alias("object"),
        payload_field_names(F.col("payload")).alias("names"),
    ).first()
    assert tuple(row) == (None, False, None)


def test_fields_not_of_their_type_are_null(spark):
    """Made-up payloads: numbers as text and text as numbers."""
    rows = [
        (' {"symbol":123,"side":true,"sector":{"a":1},"exchange":"NSE","ltp":"NaN","bid":NaN,"ask":"2.0","volume":1.5} ',),
        ('{"meta":{"symbol":5},"symbol":"A","exchange":null,"ltp":1,"bid":NaN,"volume":7}',),
        ("{}",),
    ]
    fields = ["symbol", "side", "sector", "exchange", "ltp", "bid", "ask", "volume"]
    parsed = spark.createDataFrame(rows, "payload string").select(parse_payload(F.col("payload")).alias("t"))
    got = [tuple("NaN" if v != v else v for v in r) for r in parsed.select(*[F.col("t")[f] for f in fields]).collect()]
    assert got == [
        (None, None, None, "NSE", None, "NaN", None, None),
        ("A", None, None, None, 1.0, "NaN", None, 7),
        (None,) * 8,
    ]
