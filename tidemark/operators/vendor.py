"""Completeness of the vendor's one-minute bars, which the reference prices
depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import utc_date

BAR_COLUMNS = ["open", "high", "low", "close", "volume"]


def _minute_of_day(ts_col: str):
    return F.floor(F.pmod(F.unix_seconds(F.col(ts_col)), F.lit(86400)) / 60)


def vendor_bar_gaps(bars: DataFrame, session_open: str = "03:45", session_close: str = "10:00") -> DataFrame:
    """Per vendor code and UTC day with bars: rows delivered, session minutes
    covered and missing, bars outside the session, exact repeats, and minutes
    delivered in more than one version (restated).

    Bars are reduced per (code, minute, version), then per (code, minute),
    then per (code, day): each step is a partial aggregation, so a code with
    a great many bars never sits whole in one task.
    """
    oh, om = (int(x) for x in session_open.split(":"))
    ch, cm = (int(x) for x in session_close.split(":"))
    first, end = oh * 60 + om, ch * 60 + cm
    versions = bars.groupBy("feed_symbol", "bar_time", *BAR_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    minutes = versions.groupBy("feed_symbol", "bar_time").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    minute = _minute_of_day("bar_time")
    inside = (minute >= first) & (minute < end)
    per_day = minutes.groupBy("feed_symbol", utc_date(F.col("bar_time")).alias("bar_date")).agg(
        F.sum("_rows").alias("bars"),
        F.count_if(inside).alias("minutes"),
        F.sum(F.when(~inside, F.col("_rows")).otherwise(0)).alias("outside_session"),
        F.sum(F.col("_rows") - F.col("_versions")).alias("repeated"),
        F.count_if(F.col("_versions") > 1).alias("restated"),
    )
    return per_day.select(
        "feed_symbol", "bar_date",
        F.col("bars").cast("bigint"), F.col("minutes").cast("bigint"),
        (F.lit(end - first) - F.col("minutes")).cast("bigint").alias("missing_minutes"),
        F.col("outside_session").cast("bigint"), F.col("repeated").cast("bigint"), F.col("restated").cast("bigint"),
    )


def vendor_minute_close(bars: DataFrame) -> DataFrame:
    """Per vendor code and minute: the bar's close, ignoring null and NaN
    closes; of restated versions of one minute, the largest close (the rule
    the reference prices use)."""
    usable = bars.filter(F.col("close").isNotNull() & ~F.isnan("close"))
    return usable.groupBy("feed_symbol", "bar_time").agg(F.max("close").alias("vendor_close"))


def candle_vendor_drift(candles: DataFrame, instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Our one-minute close against the vendor's close for the same minute,
    for listed symbols with a vendor code, as a percent difference.

    ``candles`` has one row per symbol, exchange and minute. Candles and vendor
    minutes are both large, so they meet in a shuffle join on (vendor code,
    minute).
    """
    codes = instruments.filter(F.col("feed_symbol").isNotNull()).select("symbol", "feed_symbol")
    ours = candles.join(codes, "symbol").select(
        "symbol", "exchange", "feed_symbol", F.col("window_start").alias("minute"), "close"
    )
    theirs = vendor_minute_close(bars).withColumnRenamed("bar_time", "minute")
    joined = ours.join(theirs, ["feed_symbol", "minute"])
    return joined.select(
        "symbol", "exchange", "minute", "close", "vendor_close",
        ((F.col("close") - F.col("vendor_close")) / F.nullif(F.col("vendor_close"), F.lit(0.0)) * 100.0)
        .alias("drift_pct"),
    )
