"""Corrections of candles that were published before all of their ticks arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import utc_date
from tidemark.operators.candles import GROUP_COLUMNS
from tidemark.schemas import TICK_KEY

FIGURES = ["high", "low", "close", "volume"]


def null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equality of ``keys`` in which nulls are equal."""
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(right[key])
    return condition


def split_late(ticks: DataFrame, width: str = "1 minute", delay: str = "1 minute") -> tuple[DataFrame, DataFrame]:
    """``ticks`` with a column ``arrived``, as those that arrived while their candle was
    open and those that came after it was published, ``delay`` behind its end."""
    timed = ticks.filter(F.col("event_time").isNotNull())
    published = F.window("event_time", width).end + F.expr(f"INTERVAL {delay}")
    late = F.coalesce(F.col("arrived") > published, F.lit(False))
    return timed.filter(~late), timed.filter(late)


def new_late_ticks(in_time: DataFrame, late: DataFrame) -> DataFrame:
    """Late ticks that repeat none of the ticks ``in_time``, each once, by its first
    arrival."""
    rest = [c for c in late.columns if c not in TICK_KEY]
    once = late.groupBy(*TICK_KEY).agg(F.min_by(F.struct(*rest), F.struct("arrived", *sorted(set(rest) - {"arrived"}))).alias("t"))
    once = once.select(*TICK_KEY, "t.*").select(*late.columns)
    stored = in_time.select(*TICK_KEY)
    return once.join(stored, null_safe(once, stored, TICK_KEY), "left_anti")


def corrections(in_time: DataFrame, late: DataFrame, width: str = "1 minute") -> DataFrame:
    """One row per candle with late ticks: how many and the last arrival, the figures
    published from the ticks in time (null without any), and those over all ticks.

    Both sets of figures come from one aggregation, reduced in each task before the
    shuffle.
    """
    columns = ["event_time", *GROUP_COLUMNS, "ltp", "volume", "arrived"]
    all_ticks = in_time.withColumn("arrived", F.lit(None).cast("timestamp")).select(*columns, F.lit(False).alias("late")).unionByName(
        late.select(*columns, F.lit(True).alias("late")))
    old = lambda c: F.when(~F.col("late"), c)
    ltp, when = F.col("ltp"), F.struct("event_time", "ltp")
    figures = all_ticks.groupBy(F.window("event_time", width).start.alias("window_start"), *GROUP_COLUMNS).agg(
        F.count_if("late").alias("late_ticks"), F.max(F.when(F.col("late"), F.col("arrived"))).alias("last_arrival"),
        F.max(old(ltp)).alias("published_high"), F.min(old(ltp)).alias("published_low"),
        F.max_by(ltp, old(when)).alias("published_close"), F.sum(old(F.col("volume"))).alias("published_volume"),
        F.max(ltp).alias("high"), F.min(ltp).alias("low"), F.max_by(ltp, when).alias("close"), F.sum("volume").alias("volume"),
    )
    return figures.filter("late_ticks > 0")


def touched_windows(late: DataFrame, width: str = "1 minute") -> DataFrame:
    """Keys of the candles that ``late`` ticks belong to, with their dates."""
    start = F.window("event_time", width).start
    return late.select(start.alias("window_start"), *GROUP_COLUMNS).distinct().withColumn("event_date", utc_date(F.col("window_start")))
