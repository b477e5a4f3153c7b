"""Cross-table consistency checks: ticks against the instrument list, and
tick, candle and daily totals against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def unknown_symbol_ticks(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Symbols no instrument lists (exact text), with tick counts and the
    first and last event times."""
    listed = instruments.select("symbol").distinct()
    unknown = ticks.join(listed, "symbol", "left_anti")
    return unknown.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def instrument_mismatches(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Ticks of listed symbols whose exchange or sector differs from the list
    (exact text, null equal only to null), grouped by the differing values."""
    listed = (
        instruments.select("symbol", F.col("exchange").alias("listed_exchange"), F.col("sector").alias("listed_sector"))
    )
    matched = ticks.join(listed, "symbol", "inner")
    differs = ~(F.col("exchange").eqNullSafe(F.col("listed_exchange")) & F.col("sector").eqNullSafe(F.col("listed_sector")))
    return matched.filter(differs).groupBy("symbol", "exchange", "sector", "listed_exchange", "listed_sector").agg(
        F.count(F.lit(1)).alias("ticks")
    )


def stale_symbols(ticks: DataFrame, instruments: DataFrame, cutoff_col) -> DataFrame:
    """Listed instruments with no tick later than the cutoff, with their latest
    event time over all ticks (null if they never ticked).

    Ticks are reduced to one row per symbol (latest time) before they meet the
    instrument list, so the join is between two small tables.
    """
    latest = ticks.filter(F.col("event_time").isNotNull()).groupBy("symbol").agg(
        F.max("event_time").alias("last_event_time")
    )
    listed = instruments.select("symbol", "exchange", "sector")
    joined = listed.join(latest, "symbol", "left")
    return joined.filter(F.col("last_event_time").isNull() | (F.col("last_event_time") <= cutoff_col)).select(
        "symbol", "exchange", "sector", "last_event_time"
    )


def reconcile_layers(ticks: DataFrame, candles: DataFrame, daily: DataFrame) -> DataFrame:
    """Tick and volume totals per (event_date, symbol) from the three layers.

    Each layer is aggregated on its own, the partial results are stacked and
    summed per key: one shuffle of small rows, and no outer joins.
    """
    silver = ticks.filter(F.col("event_time").isNotNull()).groupBy("event_date", "symbol").agg(
        F.count(F.lit(1)).alias("silver_ticks"), F.sum("volume").alias("silver_volume")
    )
    gold = candles.groupBy("event_date", "symbol").agg(
        F.sum("tick_count").alias("gold_ticks"), F.sum("volume").alias("gold_volume")
    )
    day = daily.groupBy("event_date", "symbol").agg(
        F.sum("day_ticks").alias("daily_ticks"), F.sum("day_volume").alias("daily_volume")
    )
    figures = ["silver_ticks", "gold_ticks", "daily_ticks", "silver_volume", "gold_volume", "daily_volume"]
    stacked = silver.unionByName(gold, allowMissingColumns=True).unionByName(day, allowMissingColumns=True)
    totals = stacked.groupBy("event_date", "symbol").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in figures]
    )
    matched = (
        (F.col("silver_ticks") == F.col("gold_ticks"))
        & (F.col("gold_ticks") == F.col("daily_ticks"))
        & (F.col("silver_volume") == F.col("gold_volume"))
        & (F.col("gold_volume") == F.col("daily_volume"))
    )
    return totals.withColumn("matched", matched).select("event_date", "symbol", *figures, "matched")


def session_tick_gaps(
    ticks: DataFrame, instruments: DataFrame, session_open: str = "03:45", session_close: str = "10:00"
) -> DataFrame:
    """Per listed symbol and UTC day with ticks in the session: minutes with
    a tick, minutes without one, and the longest run of minutes without a
    tick, counted from the open and to the close.

    Ticks are first reduced to distinct (day, symbol, minute) rows, so each
    window below holds at most one session's minutes.
    """
    oh, om = (int(x) for x in session_open.split(":"))
    ch, cm = (int(x) for x in session_close.split(":"))
    first, end = oh * 60 + om, ch * 60 + cm
    listed = instruments.select("symbol").distinct()
    minute = F.floor(F.pmod(F.unix_seconds("event_time"), F.lit(86400)) / 60)
    timed = ticks.filter(F.col("event_time").isNotNull()).join(listed, "symbol", "left_semi")
    minutes = timed.select("event_date", "symbol", minute.alias("m")).filter(
        (F.col("m") >= first) & (F.col("m") < end)
    ).distinct()
    order = Window.partitionBy("event_date", "symbol").orderBy("m")
    gaps = minutes.withColumn("_gap", F.col("m") - F.coalesce(F.lag("m").over(order), F.lit(first - 1)) - 1)
    per_day = gaps.groupBy("event_date", "symbol").agg(
        F.count(F.lit(1)).alias("minutes_with_ticks"),
        F.max("_gap").alias("_inner"),
        F.max("m").alias("_last"),
    )
    return per_day.select(
        "event_date", "symbol", "minutes_with_ticks",
        (F.lit(end - first) - F.col("minutes_with_ticks")).alias("missing_minutes"),
        F.greatest(F.col("_inner"), F.lit(end - 1) - F.col("_last")).cast("bigint").alias("longest_gap_minutes"),
    )
