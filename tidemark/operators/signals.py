"""Price indicators and a breakout strategy over one-minute candles.

A symbol has at most one candle a minute, however many ticks it gets, so its candles
can follow each other within one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEANS = (12, 26)  # candles of the exponential means
SMOOTH = 14  # candles of the smoothed gains, losses and ranges
INDICATORS = [f"ema_{n}" for n in MEANS] + [f"rsi_{SMOOTH}", f"atr_{SMOOTH}"]


def usable(candles: DataFrame, figures: list[str]) -> DataFrame:
    """Candles whose ``figures`` are all finite numbers."""
    for name in figures:
        candles = candles.filter(F.abs(name) < float("inf"))  # false for NaN, null for null
    return candles


class _Symbol:
    """What the next candle of one symbol needs to know of those before it."""

    def __init__(self, name: str):
        self.name, self.changes, self.close = name, 0, None
        self.means, self.smooth = [None] * len(MEANS), [0.0, 0.0, 0.0]

    def add(self, high: float, low: float, close: float) -> tuple:
        if self.close is None:
            self.means = [close] * len(MEANS)
        else:
            self.means = [m + 2 / (n + 1) * (close - m) for m, n in zip(self.means, MEANS)]
            change = close - self.close
            values = max(change, 0.0), max(-change, 0.0), max(high, self.close) - min(low, self.close)
            self.changes += 1
            if self.changes <= SMOOTH:  # so far a sum, then a mean
                self.smooth = [s + v for s, v in zip(self.smooth, values)]
                if self.changes == SMOOTH:
                    self.smooth = [s / SMOOTH for s in self.smooth]
            else:
                self.smooth = [s + (v - s) / SMOOTH for s, v in zip(self.smooth, values)]
        self.close = close
        if self.changes < SMOOTH:
            return (*self.means, None, None)
        gain, loss, spread = self.smooth
        return (*self.means, 100 * gain / (gain + loss) if gain + loss else None, spread)


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol = _Symbol("")
    for batch in batches:
        rows = []
        for name, *prices in zip(*(batch[c].to_pylist() for c in ("symbol", "high", "low", "close"))):
            if name != symbol.name or symbol.close is None:
                symbol = _Symbol(name)
            rows.append(symbol.add(*prices))
        out = batch.select(["symbol", "window_start", "close"])
        for i, name in enumerate(INDICATORS):
            out = out.append_column(name, pa.array([row[i] for row in rows], pa.float64()))
        yield out


def technical_indicators(candles: DataFrame) -> DataFrame:
    """Per candle with finite prices: exponential means of the close over 12 and 26
    candles, the relative strength index and the average true range over 14.

    Takes one candle per symbol and minute. Every figure follows from the candle before,
    so each symbol is read once in order, and a task remembers one candle at a time.
    """
    prices = usable(candles, ["high", "low", "close"]).select("symbol", "window_start", "high", "low", "close")
    ordered = prices.repartition("symbol").sortWithinPartitions("symbol", "window_start")
    figures = ", ".join(f"{name} double" for name in INDICATORS)
    return ordered.mapInArrow(_follow, f"symbol string, window_start timestamp, close double, {figures}")


def breakout_trades(candles: DataFrame, entry: int = 20, exit: int = 10) -> DataFrame:
    """Trades of a breakout strategy: buy after a close above the highest high of the
    ``entry`` candles before, sell after one below the lowest low of the ``exit``
    candles before, each at the next candle's open.

    Takes one candle per symbol and minute. A row per purchase, with the result before
    cost and the cost of half a spread each way, both in percent of the entry price;
    nulls while it is unsold. Signals that repeat the one before change nothing, so
    trades are read off the places where the signal turns.
    """
    order = Window.partitionBy("symbol").orderBy("window_start")
    above, below = order.rowsBetween(-entry, -1), order.rowsBetween(-exit, -1)
    buy = (F.count("*").over(above) == entry) & (F.col("close") > F.max("high").over(above))
    sell = (F.count("*").over(below) == exit) & (F.col("close") < F.min("low").over(below))
    fill = F.lead(F.struct("window_start", "open", "avg_spread")).over(order)
    signals = usable(candles, ["open", "high", "low", "close", "avg_spread"]).select(
        "symbol", "window_start", F.when(buy, "buy").when(sell, "sell").alias("signal"), fill.alias("fill")).filter("signal is not null")
    turns = signals.withColumn("last", F.lag("signal", 1, "sell").over(order)).filter("signal <> last")
    trades = turns.withColumn("sale", F.lead("fill").over(order)).filter("signal = 'buy' and fill is not null")
    price = F.col("fill.open")
    return trades.select(
        "symbol", F.col("fill.window_start").alias("entry_time"), price.alias("entry_price"),
        F.col("sale.window_start").alias("exit_time"), F.col("sale.open").alias("exit_price"),
        ((F.col("sale.open") - price) / price * 100).alias("gross_pct"),
        ((F.col("fill.avg_spread") + F.col("sale.avg_spread")) / 2 / price * 100).alias("cost_pct"),
    )
