import pytest
from pyspark.sql import functions as F

from helpers import tick, ticks
from tidemark.operators.quality import GateFailed, tick_gate
from tidemark.operators.ticks import arriving_ticks
from tidemark.plans import layers
from tidemark.plans.certify import certify_ticks
from tidemark.schemas import INSTRUMENT_SCHEMA
from tidemark.sources.tables import read_instruments


def _arriving(spark, rows):
    """Rows arrive in the given order."""
    df = ticks(spark, rows)
    numbered = [(*r, i) for i, r in enumerate(df.collect())]
    return spark.createDataFrame(numbered, df.schema.add("offset", "long")).withColumns(
        {"timestamp": F.lit("2025-03-05").cast("timestamp"), "partition": F.lit(0)})


def test_spellings_rules_and_repeats(spark, scratch):
    listed = spark.createDataFrame([("AAA", None, "BSE", "Energy ", None), ("aab", None, "NSE", None, None), ("AAB", None, "NSE", "IT", None)],
                                   INSTRUMENT_SCHEMA)
    rows = [tick(side="SELL"), tick(symbol=" aaa"), tick(symbol="ＡＡＡ", ltp=101.0), tick(symbol="aab", ltp=5.0), tick(symbol="Aab", ltp=6.0),
            tick(symbol="ZZZ"), tick(side="HOLD", volume=0), tick(t=None), tick(exchange="MCXQ", ltp=102.0)]
    rows.append(tick(symbol="aaa ", ltp=101.0, side="SELL"))
    daily = {r["symbol"]: r for r in certify_ticks(spark, _arriving(spark, rows), listed, scratch).collect()}
    assert {s: (r["exchange"], r["sector"], r["day_ticks"]) for s, r in daily.items()} == {
        "AAA": ("BSE", "Energy ", 3), "aab": ("NSE", None, 1), "AAB": ("NSE", "IT", 1)}
    kept = spark.read.parquet(f"{scratch}/certified")
    assert [r["side"] for r in kept.filter("ltp = 100").collect()] == ["SELL"]  # the first to arrive
    parted = {(r["symbol"], tuple(r["broken"])) for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert parted == {("ZZZ", ("symbol_known",)), ("AAA", ("volume_at_least_1", "side_known")), ("AAA", ("event_time_not_null",))}


def test_all_ticks_are_accounted_for(spark, odd_dir, scratch):
    found = arriving_ticks(layers.feed(spark, odd_dir))
    daily = certify_ticks(spark, found, read_instruments(spark, odd_dir), scratch)
    assert daily.count() == daily.select("event_date", "symbol").distinct().count()
    certified, parted = spark.read.parquet(f"{scratch}/certified"), spark.read.parquet(f"{scratch}/quarantine")
    judged = spark.read.parquet(f"{scratch}/judged").filter("size(broken) = 0")
    repeats = judged.count() - judged.select("symbol", "event_time", "ltp", "volume").distinct().count()
    assert certified.count() + parted.count() + repeats == found.count() == layers.silver(spark, odd_dir).count()
    assert all(r["passed"] for r in tick_gate(certified).collect() if r["rule"] != "rows_present")
    assert parted.filter("size(broken) = 0").count() == 0


def test_listed_exchange_unknown_to_the_gate_stops_the_mart(spark, scratch, monkeypatch):
    from tidemark.operators import certify

    monkeypatch.setattr(certify, "suite_row_rules", lambda: [])
    listed = spark.createDataFrame([("AAA", None, "MCXQ", None, None)], INSTRUMENT_SCHEMA)
    monkeypatch.setattr(certify, "certified", lambda judged: judged.select(*ticks(spark, []).columns))
    monkeypatch.setattr(certify, "quarantined", lambda judged: judged.select("symbol").limit(0))
    judge = certify.judge
    monkeypatch.setattr(certify, "judge", lambda t, i: judge(t, i).withColumn("broken", F.array().cast("array<string>")))
    with pytest.raises(GateFailed, match="known_exchanges"):
        certify_ticks(spark, _arriving(spark, [tick()]), listed, scratch)
