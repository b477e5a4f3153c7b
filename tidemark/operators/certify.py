"""Puts ticks under their listed symbol and parts those that break a rule."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.quality import suite_row_rules
from tidemark.operators.ticks import ARRIVAL_ORDER, dedup_earliest
from tidemark.schemas import SILVER_COLUMNS

RECEIVED = ["symbol", "exchange", "sector"]


def plain_symbols(symbols: DataFrame) -> DataFrame:
    """(symbol, plain) for each distinct symbol: NFKC form, stripped, in upper case.
    Python sees each spelling once, never the ticks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(plain=[unicodedata.normalize("NFKC", s).strip().upper() for s in batch["symbol"]])

    return symbols.select("symbol").filter("symbol is not null").distinct().mapInPandas(run, "symbol string, plain string")


def listed_symbols(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """(symbol, listed): the instrument that each spelling belongs to. An exact match
    wins, then the lowest symbol that is equal in plain form."""
    same = plain_symbols(instruments).groupBy("plain").agg(F.min("symbol").alias("similar"))
    exact = instruments.select("symbol", F.col("symbol").alias("exact")).distinct()
    found = plain_symbols(ticks).join(same, "plain", "left").join(exact, "symbol", "left")
    return found.select("symbol", F.coalesce("exact", "similar").alias("listed")).filter("listed is not null")


def judge(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """``ticks`` under their listed symbol, exchange and sector, with ``received`` (the
    three as they came) and ``broken`` (names of the row rules that each breaks)."""
    lists = instruments.select(F.col("symbol").alias("listed"), F.col("exchange").alias("_exchange"), F.col("sector").alias("_sector"))
    found = ticks.join(listed_symbols(ticks, instruments), "symbol", "left").join(lists, "listed", "left")
    known = F.col("listed").isNotNull()
    tagged = found.withColumn("received", F.struct(*RECEIVED)).withColumns({
        "symbol": F.coalesce("listed", "symbol"), "exchange": F.when(known, F.col("_exchange")).otherwise(F.col("exchange")),
        "sector": F.when(known, F.col("_sector")).otherwise(F.col("sector")), "_listed": F.when(known, True)})
    broken = F.array_compact(F.array(*[F.when(breaks, F.lit(name)) for name, _, breaks in suite_row_rules()]))
    return tagged.withColumn("broken", broken).drop("listed", "_exchange", "_sector", "_listed")


def certified(judged: DataFrame) -> DataFrame:
    """Clean ticks that break no rule; of those that are now equal, the earliest arrival."""
    return dedup_earliest(judged.filter(F.size("broken") == 0).select(*SILVER_COLUMNS, *ARRIVAL_ORDER)).select(*SILVER_COLUMNS)


def quarantined(judged: DataFrame) -> DataFrame:
    """Ticks that break a rule, as received, with every rule they break."""
    return judged.filter(F.size("broken") > 0).select(
        *[F.col(f"received.{c}" if c in RECEIVED else c).alias(c) for c in SILVER_COLUMNS], "broken")
