"""One price history from two sources: own candles, and vendor bars where the feed
was silent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICES = ["open", "high", "low", "close"]


def vendor_minutes(instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """One bar per instrument and minute, of those with a usable close: the largest by
    close, then by time and the other figures, so a restated bar with a higher close
    wins. NaN becomes null."""
    usable = bars.filter(~F.isnan("close") & (F.col("close") > 0))
    listed = instruments.select("symbol", "exchange", "sector", "feed_symbol")
    best = F.max(F.struct("close", "bar_time", "open", "high", "low", "volume")).alias("b")
    minutes = usable.groupBy("feed_symbol", F.window("bar_time", "1 minute").start.alias("window_start")).agg(best)
    return minutes.join(listed, "feed_symbol").select(
        "symbol", "window_start", "exchange", "sector", *[F.nanvl(f"b.{p}", F.lit(None).cast("double")).alias(p) for p in PRICES], "b.volume")


def fill_gaps(candles: DataFrame, instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Own one-minute candles of listed instruments, and a vendor bar for each of their
    minutes without one; ``source`` says which.

    Both sides are reduced to a row per instrument and minute before they meet.
    """
    own = candles.select("symbol", "window_start", F.struct("exchange", "sector", *PRICES, "volume").alias("own"))
    other = vendor_minutes(instruments, bars).select(
        "symbol", "window_start", F.struct("exchange", "sector", *PRICES, "volume").alias("other"))
    both = own.join(other, ["symbol", "window_start"], "full").withColumn("row", F.coalesce("own", "other"))
    return both.select("symbol", "window_start", "row.*", F.when(F.col("own").isNotNull(), "feed").otherwise("vendor").alias("source"))
