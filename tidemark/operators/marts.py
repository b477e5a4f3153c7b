"""Reporting marts rolled up from one-minute candles.

The marts read candles, never ticks: a day of a busy symbol is a few hundred
candle rows instead of its raw ticks, so every mart is a small aggregate even
when the tick table is very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import exact_mean, exact_sum, percent_change, ratio_pct
from tidemark.schemas import (
    SECTOR_PERFORMANCE_COLUMNS,
    SYMBOL_DAILY_COLUMNS,
    SYMBOL_VOLATILITY_COLUMNS,
)

# Turnover of a minute up to which a day's minutes add up exactly as cents.
LARGEST_TURNOVER = 1e13


def symbol_daily(candles: DataFrame) -> DataFrame:
    """Per (event_date, symbol, exchange, sector): day range, open of the first
    candle, close of the last one, totals and the plain mean of candle spreads."""
    daily = candles.groupBy("event_date", "symbol", "exchange", "sector").agg(
        F.min("low").alias("day_low"),
        F.max("high").alias("day_high"),
        F.min_by("open", "window_start").alias("day_open"),
        F.max_by("close", "window_start").alias("day_close"),
        F.sum("volume").alias("day_volume"),
        exact_sum(F.col("turnover"), 2).alias("day_turnover"),
        F.sum("tick_count").alias("day_ticks"),
        exact_mean(F.col("avg_spread"), 20).alias("avg_spread"),
    )
    return daily.select(*SYMBOL_DAILY_COLUMNS)


def latest_day(df: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Rows on the largest date of a stored table. The maximum is a scalar
    subquery: on a date-partitioned table it reads one partition. Over a
    computed input prefer ``keep_latest_date``, which needs no second pass."""
    return df.filter(F.col(date_col) == df.select(F.max(date_col)).scalar())


def keep_latest_date(small: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Rows of ``small`` on its largest date, in one pass.

    ``small`` must be an aggregate with a few rows per date (sectors, or a
    top-k per date): the unpartitioned window gathers it in one task.
    """
    latest = F.max(date_col).over(Window.partitionBy())
    return small.withColumn("_latest", latest).filter(F.col(date_col) == F.col("_latest")).drop("_latest")


def _sector_figures(daily: DataFrame) -> DataFrame:
    return daily.groupBy("event_date", "sector").agg(
        F.count_distinct("symbol").alias("num_symbols"),
        exact_sum(F.col("day_turnover"), 2).alias("sector_turnover"),
        F.sum("day_volume").alias("sector_volume"),
        F.avg(percent_change(F.col("day_close"), F.col("day_open"))).alias("avg_pct_change"),
        F.avg(F.col("avg_spread")).alias("avg_spread"),
    ).select(*SECTOR_PERFORMANCE_COLUMNS)


def sector_performance(daily: DataFrame) -> DataFrame:
    """Per sector on the latest trading day; a sector idle that day has no row.

    The figures are built per (date, sector), a table of dates times sectors,
    and the latest date is kept from that small table.
    """
    return keep_latest_date(_sector_figures(daily))


def sector_performance_history(daily: DataFrame) -> DataFrame:
    """The sector figures for every day, for trend charts."""
    return _sector_figures(daily)


def symbol_volatility(candles: DataFrame) -> DataFrame:
    """Per (event_date, symbol, sector), exchange ignored: minutes traded, mean
    one-minute range and the population deviation of in-candle returns."""
    vol = candles.groupBy("event_date", "symbol", "sector").agg(
        F.count(F.lit(1)).alias("minutes_traded"),
        F.avg(ratio_pct(F.col("high") - F.col("low"), F.col("low"))).alias("avg_minute_range_pct"),
        F.stddev_pop(percent_change(F.col("close"), F.col("open"))).alias("return_volatility_pct"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
    )
    return vol.select(*SYMBOL_VOLATILITY_COLUMNS)


def daily_vwap(daily: DataFrame) -> DataFrame:
    """Volume-weighted average price per daily row: turnover over volume."""
    return daily.select(
        "event_date", "symbol", "exchange", "sector",
        (F.col("day_turnover") / F.nullif(F.col("day_volume"), F.lit(0)).cast("double")).alias("vwap"),
        "day_volume",
    )


def top_movers(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest open-to-close moves on the latest day, ranked.

    Each date keeps its own top ``k`` (a window partitioned by date), then the
    latest date is kept from those ``k`` rows per date, so no step gathers
    the whole mart in one task and the mart is read once.
    """
    moves = daily.select(
        "event_date", "symbol", "exchange", "sector",
        percent_change(F.col("day_close"), F.col("day_open")).alias("pct_change"),
    )
    order = [F.col("pct_change").desc_nulls_last(), F.col("symbol").asc(), F.col("exchange").asc()]
    per_date = moves.withColumn("rank", F.row_number().over(Window.partitionBy("event_date").orderBy(*order)))
    top = keep_latest_date(per_date.filter(F.col("rank") <= k)).filter(F.col("pct_change").isNotNull())
    return top.select(F.col("rank").cast("int").alias("rank"), "event_date", "symbol", "exchange", "sector",
                      "pct_change").orderBy("rank")


def intraday_vwap(candles: DataFrame) -> DataFrame:
    """Per symbol, exchange and minute: the volume-weighted price since the
    first candle of the day, from the running sums of turnover and volume.

    Candles of one minute whose ticks named different sectors are added up
    first. The running sums are windows partitioned by (date, symbol, exchange),
    each holding at most one day of minutes; turnover is summed exactly as
    cents, so the series does not depend on row order.
    """
    day = Window.partitionBy("event_date", "symbol", "exchange").orderBy("minute").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    special = F.isnan("turnover") | (F.abs("turnover") > LARGEST_TURNOVER)
    minutes = candles.groupBy("event_date", "symbol", "exchange", F.col("window_start").alias("minute")).agg(
        F.sum(F.when(~special, F.rint(F.col("turnover") * 100.0)).cast("long")).alias("_cents"),
        F.sum(F.when(special, F.col("turnover"))).alias("_special"), F.sum("volume").alias("_volume"),
    )
    running = minutes.select(
        "event_date", "symbol", "exchange", "minute", F.sum("_volume").over(day).alias("cum_volume"),
        F.coalesce(F.sum("_cents").over(day) / 100.0 + F.coalesce(F.sum("_special").over(day), F.lit(0.0)),
                   F.sum("_special").over(day)).alias("cum_turnover"),
    )
    vwap = F.col("cum_turnover") / F.nullif(F.col("cum_volume"), F.lit(0)).cast("double")
    return running.withColumn("vwap", vwap).select(
        "event_date", "symbol", "exchange", "minute", "cum_volume", "cum_turnover", "vwap")
