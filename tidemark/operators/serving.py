"""Dashboard and ad-hoc read queries over the clean ticks, candles and marts.

Every look-back is taken from an explicit clock (``as_of``) and carries a date
bound, so on date-partitioned tables only the recent partitions are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import exact_sum
from tidemark.functions.clock import lookback

# Symbols shown on the closing-price chart unless a list is given.
DEFAULT_WATCH_LIST = ["MKTIDX50", "TUTRIPRE", "MARFYSA", "PREFY", "TRIFY"]


def recent_tick_count(ticks: DataFrame, as_of=None, interval: str = "5 minutes") -> DataFrame:
    """One row: ticks later than ``as_of - interval`` (strict, no upper bound)."""
    recent = lookback(ticks, "event_time", interval, as_of, date_col="event_date")
    return recent.agg(F.count(F.lit(1)).alias("ticks"))


def active_symbols(ticks: DataFrame, as_of=None, interval: str = "5 minutes") -> DataFrame:
    """One row: exact number of distinct symbols among the recent ticks."""
    recent = lookback(ticks, "event_time", interval, as_of, date_col="event_date")
    return recent.agg(F.count_distinct("symbol").alias("symbols"))


def active_symbols_approx(
    ticks: DataFrame, as_of=None, interval: str = "5 minutes", rsd: float = 0.01
) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct recent symbols.

    The sketch is merged across tasks, so its memory is fixed however many
    ticks there are; with ``rsd=0.01`` the estimate stays well within 10
    percent of the exact count, and small counts are exact.
    """
    recent = lookback(ticks, "event_time", interval, as_of, date_col="event_date")
    return recent.agg(F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols"))


def sector_turnover_recent(candles: DataFrame, as_of=None, interval: str = "2 minutes") -> DataFrame:
    """Turnover per sector over candles starting after ``as_of - interval``,
    largest first, ties by sector."""
    recent = lookback(candles, "window_start", interval, as_of, date_col="event_date")
    return (
        recent.groupBy("sector")
        .agg(exact_sum(F.col("turnover"), 2).alias("turnover"))
        .orderBy(F.col("turnover").desc(), F.col("sector").asc())
    )


def close_series(
    candles: DataFrame, symbols: list[str] | None = None, as_of=None, interval: str = "1 hour"
) -> DataFrame:
    """Closing prices of a watch list over the last ``interval``, oldest first."""
    watch = symbols if symbols is not None else DEFAULT_WATCH_LIST
    recent = lookback(candles, "window_start", interval, as_of, date_col="event_date")
    return (
        recent.filter(F.col("symbol").isin(watch))
        .select(F.col("window_start").alias("time"), F.col("symbol").alias("metric"), F.col("close").alias("value"))
        .orderBy("time", "metric")
    )


def latest_candles(candles: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest candles; ties on start time broken by symbol, exchange
    and sector ascending, nulls first. Planned as a top-k: each task keeps
    ``n`` rows."""
    return candles.orderBy(
        F.col("window_start").desc(),
        F.col("symbol").asc_nulls_first(),
        F.col("exchange").asc_nulls_first(),
        F.col("sector").asc_nulls_first(),
    ).limit(n)


def sector_ranking(sectors: DataFrame) -> DataFrame:
    """The sector mart numbered by turnover, largest first, null turnover
    last; ties by sector ascending with null last. The mart holds one row per
    sector, so the numbering window is small."""
    order = [F.col("sector_turnover").desc_nulls_last(), F.col("sector").asc_nulls_last()]
    ranked = sectors.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("position", *sectors.columns).orderBy("position")


def last_price_per_symbol(ticks: DataFrame) -> DataFrame:
    """The newest tick of each symbol: latest event time, then largest ltp,
    then largest volume. A grouped ``max_by``, reduced in each task before the
    shuffle, so a busy symbol costs one row per task."""
    timed = ticks.filter(F.col("event_time").isNotNull())
    newest = F.max_by(
        F.struct("event_time", "ltp", "bid", "ask", "exchange", "sector"),
        F.struct("event_time", "ltp", "volume"),
    ).alias("t")
    return timed.groupBy("symbol").agg(newest).select(
        "symbol", "t.event_time", "t.ltp", "t.bid", "t.ask", "t.exchange", "t.sector"
    )
