"""Reference prices per listed instrument from the vendor's one-minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def last_vendor_close(bars: DataFrame) -> DataFrame:
    """Per vendor code: close of the latest bar whose close is neither null
    nor NaN; the largest close when several bars share that time. Restated and
    repeated bars need no dedup: the choice is the same either way."""
    usable = bars.filter(F.col("close").isNotNull() & ~F.isnan("close"))
    return usable.groupBy("feed_symbol").agg(
        F.max_by("close", F.struct("bar_time", "close")).alias("last_close")
    )


def reference_prices(instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per instrument: the vendor's last close when it is positive,
    else the listed fallback price (possibly null)."""
    closes = last_vendor_close(bars)
    joined = instruments.join(closes, instruments["feed_symbol"] == closes["feed_symbol"], "left")
    vendor = F.col("last_close") > 0
    return joined.select(
        instruments["symbol"],
        F.when(vendor, F.col("last_close")).otherwise(F.col("fallback_price")).alias("price"),
        F.when(vendor, F.lit("vendor")).otherwise(F.lit("fallback")).alias("source"),
    )
