"""Report jobs: one function per report, each ``(spark, source_dir, ...)``
returning a DataFrame over the whole input tables.

Clock-based reports take ``as_of``; its default is the close of the last
trading session held in the sample feed, 2025-03-14 10:00:00 UTC, so reruns
give the same figures. Pass ``as_of=None`` for the current time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import cutoff
from tidemark.operators import consistency, correlation, forecast, gaps, lineage, marts, quality, serving, signals, vendor
from tidemark.operators.candles import candles
from tidemark.operators.reference import reference_prices as _reference_prices
from tidemark.operators.ticks import (
    parse_ticks,
    stage_ticks as _stage_ticks,
    tag_instruments as _tag_instruments,
    valid_ticks,
    with_payload_text,
    with_tick_metrics,
)
from tidemark.plans import layers
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_instruments, read_vendor_bars

SESSION_CLOSE = "2025-03-14T10:00:00+00:00"


# ---- layers -----------------------------------------------------------------

def stage_ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed view over the clean ticks re-checking ``ltp > 0`` and ``ask >= bid``."""
    return _stage_ticks(layers.silver(spark, source_dir))


def stage_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.staged_gold(spark, source_dir)


def mart_symbol_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.daily(spark, source_dir)


def mart_sector_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sector mart, as its readers see it: largest turnover first."""
    return layers.sectors(spark, source_dir).orderBy(F.col("sector_turnover").desc_nulls_last(), "sector")


def mart_symbol_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.volatility(spark, source_dir)


def sector_performance_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.sector_performance_history(layers.daily(spark, source_dir))


def daily_vwap(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.daily_vwap(layers.daily(spark, source_dir))


def intraday_vwap_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.intraday_vwap(layers.staged_gold(spark, source_dir))


def top_movers_latest_day(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return marts.top_movers(layers.daily(spark, source_dir), k)


def tag_instruments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tag_instruments(layers.silver(spark, source_dir), read_instruments(spark, source_dir))


def candles_5m(spark: SparkSession, source_dir: str, width: str = "5 minutes") -> DataFrame:
    return candles(layers.silver(spark, source_dir), width)


def backfill_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candles for every window of the clean ticks (the batch backfill)."""
    return layers.gold(spark, source_dir)


# ---- dashboards ---------------------------------------------------------------

def recent_tick_count(spark: SparkSession, source_dir: str, as_of=SESSION_CLOSE, interval: str = "5 minutes"):
    return serving.recent_tick_count(layers.silver(spark, source_dir), as_of, interval)


def active_symbols(spark: SparkSession, source_dir: str, as_of=SESSION_CLOSE, interval: str = "5 minutes"):
    return serving.active_symbols(layers.silver(spark, source_dir), as_of, interval)


def active_symbols_approx(spark: SparkSession, source_dir: str, as_of=SESSION_CLOSE, interval: str = "5 minutes"):
    return serving.active_symbols_approx(layers.silver(spark, source_dir), as_of, interval)


def sector_turnover_recent(spark: SparkSession, source_dir: str, as_of=SESSION_CLOSE, interval: str = "2 minutes"):
    return serving.sector_turnover_recent(layers.gold(spark, source_dir), as_of, interval)


def close_series_watchlist(spark: SparkSession, source_dir: str, symbols=None, as_of=SESSION_CLOSE,
                           interval: str = "1 hour"):
    return serving.close_series(layers.gold(spark, source_dir), symbols, as_of, interval)


def latest_candles(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    return serving.latest_candles(layers.gold(spark, source_dir), n)


def sector_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.sector_ranking(layers.sectors(spark, source_dir))


def last_price_per_symbol(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.last_price_per_symbol(layers.silver(spark, source_dir))


def vendor_bar_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor.vendor_bar_gaps(read_vendor_bars(spark, source_dir))


def candle_vendor_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor.candle_vendor_drift(
        layers.gold_per_listing(spark, source_dir), read_instruments(spark, source_dir), read_vendor_bars(spark, source_dir)
    )


def fill_candle_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-minute prices of every listed instrument, with the vendor's where we have none."""
    own = candles(tag_instruments(spark, source_dir))
    return gaps.fill_gaps(own, read_instruments(spark, source_dir), read_vendor_bars(spark, source_dir))


def technical_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    return signals.technical_indicators(candles(tag_instruments(spark, source_dir)))


def backtest_breakout(spark: SparkSession, source_dir: str, entry: int = 20, exit: int = 10) -> DataFrame:
    return signals.breakout_trades(candles(tag_instruments(spark, source_dir)), entry, exit)


def forecast_volume(spark: SparkSession, source_dir: str, width: str = "30 minutes") -> DataFrame:
    return forecast.forecast_volume(tag_instruments(spark, source_dir), width)


def return_correlations(spark: SparkSession, source_dir: str, width: str = "5 minutes") -> DataFrame:
    return correlation.return_correlations(layers.silver(spark, source_dir), read_instruments(spark, source_dir), width)


def reference_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reference_prices(read_instruments(spark, source_dir), read_vendor_bars(spark, source_dir))


# ---- quality ------------------------------------------------------------------

def tick_suite_recent(spark: SparkSession, source_dir: str, as_of=SESSION_CLOSE, interval: str = "60 minutes"):
    return quality.tick_suite(layers.silver(spark, source_dir), read_instruments(spark, source_dir), as_of, interval)


def tick_rules_full_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.tick_rules_full(layers.silver(spark, source_dir), read_instruments(spark, source_dir))


def tick_rule_violations(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every clean tick that breaks a row rule, once per rule.

    The ticks are written to the table ``quarantine`` below ``root`` (by default a new
    folder in the shared one), and the count per rule to ``report`` beside it, so that
    both tell of the same ticks when the log has moved on.
    """
    root = root or fresh_dir(spark, "tick-rules")
    broken = quality.tick_rule_violations(layers.silver(spark, source_dir), read_instruments(spark, source_dir))
    broken.write.parquet(f"{root}/quarantine")
    kept = spark.read.schema(broken.schema).parquet(f"{root}/quarantine")
    quality.violation_report(kept).write.parquet(f"{root}/report")
    return kept


def tick_gate(spark: SparkSession, source_dir: str, as_of=SESSION_CLOSE) -> DataFrame:
    return quality.tick_gate(layers.silver(spark, source_dir), as_of)


def model_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    daily = layers.daily(spark, source_dir)
    return quality.model_tests(
        layers.silver(spark, source_dir), daily, marts.sector_performance(daily), layers.volatility(spark, source_dir)
    )


def daily_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.daily_key_duplicates(layers.daily(spark, source_dir))


# ---- consistency -----------------------------------------------------------------

def unknown_symbol_ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    return consistency.unknown_symbol_ticks(layers.silver(spark, source_dir), read_instruments(spark, source_dir))


def instrument_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    return consistency.instrument_mismatches(layers.silver(spark, source_dir), read_instruments(spark, source_dir))


def session_tick_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return consistency.session_tick_gaps(layers.silver(spark, source_dir), read_instruments(spark, source_dir))


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    ticks = layers.silver(spark, source_dir)
    gold = layers.gold(spark, source_dir)
    return consistency.reconcile_layers(ticks, gold, marts.symbol_daily(gold))


def stale_symbols(spark: SparkSession, source_dir: str, as_of=SESSION_CLOSE, lookback: str = "60 minutes"):
    return consistency.stale_symbols(
        layers.silver(spark, source_dir), read_instruments(spark, source_dir), cutoff(as_of, lookback)
    )


# ---- message-log audit ---------------------------------------------------------------

def ingest_rate(spark: SparkSession, source_dir: str, width: str = "5 seconds") -> DataFrame:
    return lineage.ingest_rate(layers.feed(spark, source_dir), width)


def offset_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.offset_gaps(layers.feed(spark, source_dir))


def ingest_lag_by_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.ingest_lag_by_minute(layers.feed(spark, source_dir))


def payload_field_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.payload_field_census(layers.feed(spark, source_dir))


def rejected_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.rejected_messages(layers.feed(spark, source_dir))


def future_dated_ticks(spark: SparkSession, source_dir: str, lead: str = "30 seconds") -> DataFrame:
    return lineage.future_dated_ticks(layers.feed(spark, source_dir), lead)


def ingest_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.ingest_funnel(layers.feed(spark, source_dir))


def duplicate_ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    parsed = parse_ticks(with_payload_text(layers.feed(spark, source_dir)))
    return lineage.duplicate_ticks(with_tick_metrics(valid_ticks(parsed)))
