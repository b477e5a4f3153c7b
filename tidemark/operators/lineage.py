"""Audit queries over the message log: arrival rates, offset gaps, delays,
payload fields, rejects and the ingest funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import payload_field_names, utc_date
from tidemark.functions.timecols import interval_seconds
from tidemark.operators.ticks import (
    is_valid_tick,
    parse_ticks,
    reject_reason,
    with_payload_text,
)
from tidemark.schemas import TICK_KEY, WIRE_FIELDS


def interval_counts(messages: DataFrame, width: str = "5 seconds", time_col: str = "timestamp") -> DataFrame:
    """Messages per epoch-aligned interval of broker time."""
    return messages.groupBy(F.window(time_col, width).alias("w")).agg(F.count(F.lit(1)).alias("messages")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages"
    )


def running_aggregate(
    rows: DataFrame, value_col: str, order_col: str, out_col: str, how: str = "sum", include_current: bool = True
) -> DataFrame:
    """Running sum or max of ``value_col`` in ``order_col`` order, computed per
    UTC day of ``order_col``.

    Each day is accumulated in its own window partition, then the totals of
    earlier days (one row per day) are added, so no step holds more than one
    day of rows. With ``include_current=False`` each row gets the figure of
    the rows strictly before it.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    combine = (lambda a, b: a + b) if how == "sum" else (lambda a, b: F.greatest(a, b))
    empty = F.lit(0) if how == "sum" else F.lit(None)
    last = 0 if include_current else -1
    with_day = rows.withColumn("_day", utc_date(F.col(order_col)))
    within = with_day.withColumn(
        "_within",
        agg(value_col).over(Window.partitionBy("_day").orderBy(order_col).rowsBetween(Window.unboundedPreceding, last)),
    )
    per_day = with_day.groupBy("_day").agg(agg(value_col).alias("_day_figure"))
    before = per_day.withColumn(
        "_before", agg("_day_figure").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_day", "_before")
    joined = within.join(before, "_day")
    figure = F.coalesce(combine(F.col("_within"), F.col("_before")), F.col("_within"), F.col("_before"), empty)
    return joined.withColumn(out_col, figure).drop("_day", "_within", "_before")


def ingest_rate(messages: DataFrame, width: str = "5 seconds") -> DataFrame:
    """Messages per second in each interval of broker time, with the running total."""
    counts = interval_counts(messages, width).withColumn("rate", F.col("messages") / F.lit(interval_seconds(width)))
    return running_aggregate(counts, "messages", "window_start", "running_total").select(
        "window_start", "window_end", "messages", "rate", F.col("running_total").cast("bigint").alias("running_total")
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, rows, missing and repeated offsets.

    Offsets are first reduced to one row per distinct offset, so a partition
    holding a third of the log is still spread over many tasks.
    """
    per_offset = messages.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    per_partition = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum("_n").alias("messages"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return per_partition.select(
        "topic", "partition", "first_offset", "last_offset",
        F.col("messages").cast("bigint").alias("messages"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_distinct")).alias("missing"),
        (F.col("messages") - F.col("_distinct")).cast("bigint").alias("repeated"),
    )


def ingest_lag_by_minute(messages: DataFrame, late_after_s: float = 30.0) -> DataFrame:
    """Per minute of arrival: messages with a readable event time, their mean
    and largest delay behind the broker clock, and how many are late.

    Delays are summed as whole microseconds, so the mean is exact and does not
    depend on row order.
    """
    parsed = parse_ticks(with_payload_text(messages)).filter(F.col("event_time").isNotNull())
    lag_us = F.unix_micros("timestamp") - F.unix_micros("event_time")
    timed = parsed.select(F.window("timestamp", "1 minute").start.alias("minute"), lag_us.alias("_lag_us"))
    return timed.groupBy("minute").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.sum("_lag_us").cast("double") / F.count(F.lit(1)) / 1e6).alias("mean_lag_s"),
        (F.max("_lag_us") / 1e6).alias("max_lag_s"),
        F.count_if(F.col("_lag_us") > int(late_after_s * 1_000_000)).alias("late"),
    )


def payload_field_census(messages: DataFrame) -> DataFrame:
    """Top-level field names of the JSON-object payloads, how many payloads
    carry each, and whether the tick schema knows it."""
    names = with_payload_text(messages).select(F.explode(payload_field_names(F.col("payload"))).alias("field"))
    return names.groupBy("field").agg(F.count(F.lit(1)).alias("messages")).withColumn(
        "known", F.col("field").isin(WIRE_FIELDS)
    )


def classified_messages(messages: DataFrame) -> DataFrame:
    """Parsed messages with ``reason``: the first ingest rule each breaks, null
    for valid ticks."""
    parsed = parse_ticks(with_payload_text(messages))
    return parsed.withColumn("reason", reject_reason())


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Quarantine list: every message that never becomes a clean tick, with
    the first rule it breaks."""
    return classified_messages(messages).filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", "payload", F.col("timestamp").alias("kafka_ingest_time")
    )


def ingest_funnel(messages: DataFrame) -> DataFrame:
    """One row: messages, unreadable, invalid, valid, removed copies, ticks.

    Message-level counts and dedup-group counts are two aggregations whose
    one-row results are stacked and summed, with no join.
    """
    classified = classified_messages(messages)
    by_reason = classified.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason") == "not_json").alias("not_json"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "not_json")).alias("invalid"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
    )
    groups = classified.filter(is_valid_tick()).groupBy(*TICK_KEY).agg(F.count(F.lit(1)).alias("_n"))
    by_group = groups.agg(
        F.sum(F.col("_n") - 1).alias("duplicates"),
        F.count(F.lit(1)).alias("ticks"),
    )
    cols = ["messages", "not_json", "invalid", "valid", "duplicates", "ticks"]
    stacked = by_reason.unionByName(by_group, allowMissingColumns=True)
    return stacked.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def duplicate_ticks(valid: DataFrame) -> DataFrame:
    """Per (event_date, symbol): valid rows the dedup removes, and dedup groups
    whose copies disagree in exchange, sector, bid, ask or side.

    ``valid`` is the validated tick rows before dedup. Disagreement is found
    by comparing the smallest and largest of the non-key fields per group,
    which null-safely equal each other only when all copies agree.
    """
    rest = F.struct("exchange", "sector", "bid", "ask", "side")
    groups = valid.groupBy(*TICK_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.min(rest).alias("_lo"), F.max(rest).alias("_hi")
    ).filter(F.col("_n") > 1)
    return groups.groupBy(utc_date(F.col("event_time")).alias("event_date"), "symbol").agg(
        F.sum(F.col("_n") - 1).cast("bigint").alias("removed"),
        F.count_if(~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
    )


def future_dated_ticks(messages: DataFrame, lead: str = "30 seconds") -> DataFrame:
    """Valid ticks whose event time lies ahead of the broker clock by more than
    ``lead``. One such tick moves a live stream's watermark forward by its
    lead, and every tick that follows it within that lead is dropped as late."""
    parsed = parse_ticks(with_payload_text(messages))
    valid = parsed.filter(is_valid_tick() & F.col("event_time").isNotNull())
    lead_us = F.unix_micros("event_time") - F.unix_micros("timestamp")
    return valid.filter(F.col("event_time") > F.col("timestamp") + F.expr(f"INTERVAL {lead}")).select(
        "topic", "partition", "offset", "symbol", "event_time",
        F.col("timestamp").alias("kafka_ingest_time"),
        (lead_us / 1e6).alias("lead_s"),
        F.col("event_time_text"),
    )
