"""Each report against its DuckDB SQL restatement, on the odd-row tables and
the smallest scale."""

import pytest

from compare import duck_rows, multiset, spark_rows
from tidemark.plans import duckdb_sql, layers, refresh, reports

BATCH = [
    "stage_ticks", "rejected_messages", "ingest_funnel", "stage_candles", "candles_5m", "mart_symbol_daily",
    "mart_sector_performance", "sector_performance_history", "daily_vwap", "mart_symbol_volatility",
    "recent_tick_count", "active_symbols", "sector_turnover_recent", "close_series_watchlist", "latest_candles",
    "last_price_per_symbol", "tick_gate", "unknown_symbol_ticks", "instrument_mismatches", "stale_symbols",
    "reconcile_layers", "offset_gaps", "ingest_rate", "ingest_lag_by_minute", "payload_field_census",
    "reference_prices", "tag_instruments", "duplicate_ticks", "future_dated_ticks",
    "vendor_bar_gaps", "candle_vendor_drift", "tick_rules_full_table", "tick_suite_recent",
    "tick_rule_violations", "model_tests", "daily_key_duplicates", "sector_ranking", "top_movers_latest_day",
    "intraday_vwap_series", "session_tick_gaps",
]


def _check(spark, source_dir, df, sql):
    cols, got = spark_rows(df)
    dcols, expected = duck_rows(source_dir, sql)
    assert dcols == cols
    g, e = multiset(got, cols), multiset(expected, cols)
    assert g == e, (list((g - e).items())[:3], list((e - g).items())[:3])


@pytest.mark.parametrize("name", BATCH)
def test_report_matches_sql(spark, odd_dir, name):
    _check(spark, odd_dir, getattr(reports, name)(spark, odd_dir), duckdb_sql.BY_QUERY[name])


def test_clean_ticks_match_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        _check(spark, d, layers.silver(spark, d), duckdb_sql.CLEAN_TICKS)


def test_replay_matches_sql(spark, small_dir):
    _check(spark, small_dir, refresh.replay_silver_from_bronze(spark, small_dir), duckdb_sql.CLEAN_TICKS)


def test_stream_jobs_match_sql(spark, small_dir):
    from tidemark.plans import streams

    for name in ["stream_gold_candles", "stream_ingest_rate", "run_medallion_streams", "ingest_bronze"]:
        _check(spark, small_dir, getattr(streams, name)(spark, small_dir), duckdb_sql.BY_QUERY[name])
    _check(spark, small_dir, refresh.register_tables(spark, small_dir), duckdb_sql.BY_QUERY["register_tables"])
