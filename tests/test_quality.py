import pytest

from helpers import tick, ticks
from tidemark.operators import quality
from tidemark.plans import reports


def _instruments(spark, symbols=("AAA", "BBB")):
    return spark.createDataFrame([(s, None, "NSE", "Energy", 1.0) for s in symbols],
                                 "symbol string, feed_symbol string, exchange string, sector string, fallback_price double")


def _bad_rows():
    t = "2025-03-14 09:30:00"
    return [
        tick(t=t),                                              # clean
        tick(symbol=None, t=t),                                 # symbol_not_null
        tick(ltp=None, t=t, volume=1),                          # ltp_not_null
        tick(t=None),                                           # event_time_not_null
        tick(ltp=0.0, t=t, bid=0.01, ask=0.02),                 # ltp_positive
        tick(t=t, bid=-1.0, ask=1.0),                           # bid_positive
        tick(t=t, volume=0),                                    # volume_at_least_1
        tick(t=t, spread=-0.01),                                # spread_non_negative
        tick(t=t, side="HOLD"),                                 # side_known
        tick(symbol="ZZZ", t=t),                                # symbol_known
        tick(t=t, exchange="MCXQ"),                             # exchange_known
        tick(t=t, bid=101.0, ask=100.0),                        # ask_ge_bid
        tick(t=t, ltp=float("nan"), volume=2),                  # NaN breaks no range rule
        tick(t=t, side=None, exchange=None, volume=None, spread=None),  # nulls skipped by non-null rules
    ]


def test_full_table_report_counts_each_rule(spark):
    report = {r["rule"]: (r["observed"], r["passed"])
              for r in quality.tick_rules_full(ticks(spark, _bad_rows()), _instruments(spark)).collect()}
    assert len(report) == 18
    for name in ["symbol_not_null", "ltp_not_null", "event_time_not_null", "ltp_positive", "bid_positive",
                 "volume_at_least_1", "side_known", "symbol_known", "exchange_known", "ask_ge_bid"]:
        assert report[name] == (1, False), name
    # the crossed quote also carries a negative spread
    assert report["spread_non_negative"] == (2, False)
    assert all(report[f"has_{c}"] == (0, True) for c in quality.REQUIRED_COLUMNS)


def test_violations_agree_with_report(spark):
    df, inst = ticks(spark, _bad_rows()), _instruments(spark)
    per_rule = {r["rule"]: r["count"] for r in quality.tick_rule_violations(df, inst).groupBy("rule").count().collect()}
    report = {r["rule"]: r["observed"] for r in quality.tick_rules_full(df, inst).collect()}
    assert all(report[k] == v for k, v in per_rule.items())
    assert sum(per_rule.values()) == sum(v for k, v in report.items() if not k.startswith("has_"))


def test_quarantine_is_stored_beside_its_report(spark, odd_dir, scratch):
    returned = reports.tick_rule_violations(spark, odd_dir, scratch)
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert returned.count() == quarantine.count() > 0
    stored = {r["rule"]: (r["observed"], r["passed"]) for r in spark.read.parquet(f"{scratch}/report").collect()}
    full = {r["rule"]: (r["observed"], r["passed"]) for r in reports.tick_rules_full_table(spark, odd_dir).collect()}
    assert stored == {k: v for k, v in full.items() if not k.startswith("has_")}


def test_missing_column_fails_presence_first(spark):
    df = ticks(spark, [tick(t="2025-03-14 09:30:00")]).drop("spread")
    report = {r["rule"]: r["observed"] for r in quality.tick_rules_full(df, _instruments(spark)).collect()}
    assert report["has_spread"] == 1 and "spread_non_negative" not in report


def test_suite_slice_is_inclusive_and_empty_means_no_data(spark):
    df = ticks(spark, [tick(t="2025-03-14 09:00:00", side="HOLD"), tick(t="2025-03-14 08:59:59.999999", volume=0)])
    rows = quality.tick_suite(df, _instruments(spark), "2025-03-14T10:00:00+00:00").collect()
    report = {r["rule"]: r["observed"] for r in rows}
    assert report["side_known"] == 1 and report["volume_at_least_1"] == 0
    assert quality.suite_exit_code(rows) == 1
    empty = quality.tick_suite(df, _instruments(spark), "2025-03-15T10:00:00+00:00").collect()
    assert empty == [] and quality.suite_exit_code(empty) == 2


def test_gate_raises_naming_every_failure(spark):
    df = ticks(spark, [tick(t="2025-03-14 09:30:00", exchange="MCXQ"), tick(t="2025-03-14 09:30:01", exchange=None)])
    report = {r["rule"]: (r["observed"], r["passed"]) for r in quality.tick_gate(df, "2025-03-14T10:00:00+00:00").collect()}
    assert report["rows_present"] == (2, True)
    assert report["known_exchanges"] == (1, False)
    with pytest.raises(quality.GateFailed, match="known_exchanges"):
        quality.enforce(quality.tick_gate(df, "2025-03-14T10:00:00+00:00"))
    stale = quality.tick_gate(df, "2025-03-15T10:00:00+00:00")
    with pytest.raises(quality.GateFailed, match="rows_present.*known_exchanges"):
        quality.enforce(stale)


def test_model_tests_and_key_duplicates(spark):
    from tidemark.operators import marts
    from tidemark.operators.candles import candles

    df = ticks(spark, [tick(t="2025-03-14 09:30:00"), tick(t="2025-03-14 09:31:00", exchange="BSE")])
    c = candles(df)
    daily = marts.symbol_daily(c)
    report = {(r["model"], r["rule"]): r["observed"] for r in
              quality.model_tests(df, daily, marts.sector_performance(daily), marts.symbol_volatility(c)).collect()}
    assert len(report) == 9
    assert report[("mart_symbol_daily", "event_date_symbol_unique")] == 1
    dups = quality.daily_key_duplicates(daily).collect()
    assert len(dups) == 1 and dups[0]["exchanges"] == ["BSE", "NSE"] and dups[0]["rows"] == 2
