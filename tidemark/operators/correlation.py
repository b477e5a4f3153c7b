"""Correlation of price returns between symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import utc_date
from tidemark.functions.timecols import interval_seconds


def interval_returns(ticks: DataFrame, width: str = "5 minutes") -> DataFrame:
    """(day, slot, symbol, change) on a grid that all symbols share: a day's intervals
    run from the first to the last with a tick of any symbol. A price lasts until the
    next one of its day; the change is that from the interval before.

    Ticks are reduced to one price per symbol and interval before anything is moved.
    """
    seconds = int(interval_seconds(width))
    slot = F.floor(F.unix_micros("event_time") / F.lit(seconds * 1_000_000)).alias("slot")
    last = ticks.groupBy(utc_date(F.col("event_time")).alias("day"), "symbol", slot).agg(
        F.max_by("ltp", F.struct("event_time", "ltp")).alias("price"))
    ends = last.groupBy("day").agg(F.max("slot").alias("last"))
    spans = last.groupBy("day", "symbol").agg(F.min("slot").alias("first")).join(ends, "day")
    grid = spans.select("day", "symbol", F.explode(F.sequence("first", "last")).alias("slot"))
    order = Window.partitionBy("day", "symbol").orderBy("slot")
    held = grid.join(last, ["day", "symbol", "slot"], "left").withColumn("price", F.last("price", ignorenulls=True).over(order))
    before = F.lag("price").over(order)
    return held.select("day", "slot", "symbol", ((F.col("price") - before) / before).alias("change")).filter("change is not null")


def return_correlations(ticks: DataFrame, instruments: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Pearson correlation of the returns of every pair of listed symbols, over the
    intervals in which both have one; null if either never varies.

    Pairs meet per interval, so the work grows with the square of the listed symbols and
    with the length of the history, but not with the number of ticks.
    """
    usable = ticks.filter(F.col("event_time").isNotNull() & ~F.isnan("ltp") & (F.abs("ltp") < float("inf")))
    returns = interval_returns(usable.join(instruments.select("symbol").distinct(), "symbol", "left_semi"), width)
    left = returns.select("day", "slot", F.col("symbol").alias("symbol_a"), F.col("change").alias("a"))
    right = returns.select("day", "slot", F.col("symbol").alias("symbol_b"), F.col("change").alias("b"))
    pairs = left.join(right, ["day", "slot"]).filter("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    deviation = F.nullif(F.stddev_pop("a") * F.stddev_pop("b"), F.lit(0.0))
    return pairs.agg(F.count(F.lit(1)).alias("intervals"), F.when(varies, F.covar_pop("a", "b") / deviation).alias("correlation"))
