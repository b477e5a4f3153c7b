"""Forecast of traded volume through the day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import utc_date
from tidemark.functions.timecols import interval_seconds

DAY = 86_400


def forecast_volume(ticks: DataFrame, width: str = "30 minutes", trust: int = 10) -> DataFrame:
    """Expected and traded volume of each symbol per interval of the latest day.

    The forecast is the symbol's mean volume in that interval over all earlier days. One
    symbol's few days are noisy, so the mean is drawn towards what the symbol's daily
    volume gives when spread over the day as the whole market spreads its own; that
    counts as much as ``trust`` days. No tick of the latest day changes it.

    A row per symbol with earlier ticks and interval in which any symbol had some; no
    rows without earlier days. Ticks without a time or volume are left out. Ticks are
    reduced to one row per symbol and interval before they are moved.
    """
    seconds = int(interval_seconds(width))
    slot = F.floor(F.pmod(F.unix_seconds("event_time"), F.lit(DAY)) / seconds).cast("int").alias("slot")
    traded = ticks.filter("event_time is not null and volume is not null").groupBy(
        utc_date(F.col("event_time")).alias("day"), "symbol", slot).agg(F.sum("volume").alias("volume"))
    latest = traded.agg(F.max("day").alias("latest"), F.count_distinct("day").alias("days"))
    total = F.sum(F.when(F.col("day") < F.col("latest"), F.col("volume").cast("double")))
    known = F.count_if(F.col("day") < F.col("latest")) > 0
    dated = traded.join(F.broadcast(latest), F.col("day") <= F.col("latest"))  # one row
    cells = dated.groupBy("latest", "days", "symbol", "slot").agg(
        total.alias("total"), F.sum(F.when(F.col("day") == F.col("latest"), F.col("volume"))).alias("actual"))
    slots = dated.groupBy("slot").agg(total.alias("slot_total"), known.alias("known")).filter("known").drop("known")
    symbols = dated.groupBy("latest", "days", "symbol").agg(total.alias("symbol_total"), known.alias("known")).filter("known").drop("known")
    market = slots.agg(F.sum("slot_total").alias("market"), F.collect_list(F.struct("slot", "slot_total")).alias("slots"))  # a day's intervals
    grid = symbols.join(F.broadcast(market), F.col("market").isNotNull()).select("*", F.inline("slots")).drop("slots")
    spread = F.coalesce(F.try_divide(F.col("symbol_total") * F.col("slot_total"), F.col("market")), F.lit(0.0))
    past = F.col("days") - 1
    forecast = (F.coalesce("total", F.lit(0.0)) + trust * spread / past) / (past + trust)
    return grid.join(cells.drop("latest", "days"), ["symbol", "slot"], "left").select(
        "symbol", F.timestamp_seconds(F.unix_date("latest").cast("long") * DAY + F.col("slot") * seconds).alias("interval_start"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast"), F.coalesce("actual", F.lit(0)).cast("long").alias("actual"))
