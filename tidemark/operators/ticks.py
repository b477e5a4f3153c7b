"""Message-to-tick operators: bronze projection, payload parse, validation,
derived measures, dedup and reject reasons.

All of them are ``DataFrame -> DataFrame`` functions that work the same on a
batch scan and on a stream, except ``dedup_earliest``, which takes a batch or one
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import is_json_object, parse_event_time, parse_payload, utc_date
from tidemark.schemas import SILVER_COLUMNS, TICK_KEY, WIRE_FIELDS

# Order in which copies of one tick are ranked: earliest broker time, then
# lowest partition, then lowest offset.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def to_bronze(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """Raw layer: key and value as UTF-8 text, lineage columns, processing date.

    Nothing is filtered: every message becomes one row. ``ingest_date`` is the
    UTC date of ``now`` (the processing clock, ``current_timestamp()`` by
    default) written ``yyyy-MM-dd``.
    """
    clock = F.current_timestamp() if now is None else now
    return messages.select(
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("payload"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_ingest_time"),
        F.date_format(utc_date(clock), "yyyy-MM-dd").alias("ingest_date"),
    )


def bronze_as_messages(bronze: DataFrame) -> DataFrame:
    """Bronze rows seen with the message-log column names used by the tick parser."""
    return bronze.select(
        F.col("payload"),
        "topic",
        "partition",
        "offset",
        F.col("kafka_ingest_time").alias("timestamp"),
    )


def with_payload_text(messages: DataFrame) -> DataFrame:
    """Adds ``payload``, the message value as UTF-8 text, unless it is there."""
    if "payload" in messages.columns:
        return messages
    return messages.withColumn("payload", F.col("value").cast("string"))


def parse_ticks(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Parses the JSON payload into the nine wire columns, ``event_time`` typed.

    Keeps the incoming columns (lineage) and adds ``event_time_text`` with the
    raw text of the event time. The payload is parsed once per message: the
    parsed struct is expanded by a generator, so later filters on its fields
    cannot be pushed below it and re-parse the text.
    """
    keep = [c for c in df.columns if c not in WIRE_FIELDS]
    expanded = df.select(*keep, F.inline(F.array(parse_payload(F.col(payload_col)))))
    return expanded.select(
        *keep,
        *[name for name in WIRE_FIELDS if name != "event_time"],
        F.col("event_time").alias("event_time_text"),
        parse_event_time(F.col("event_time")).alias("event_time"),
    )


def is_valid_tick() -> Column:
    """The ingest rules: a symbol, ``ltp > 0``, ``bid > 0`` and ``ask >= bid``.

    A null in any of them fails the row. NaN is larger than every number in
    Spark's comparisons, so a NaN price passes.
    """
    return F.coalesce(
        F.col("symbol").isNotNull()
        & (F.col("ltp") > 0)
        & (F.col("bid") > 0)
        & (F.col("ask") >= F.col("bid")),
        F.lit(False),
    )


def valid_ticks(df: DataFrame) -> DataFrame:
    """Keeps rows that pass the ingest rules; rejects stay only in bronze."""
    return df.filter(is_valid_tick())


def with_tick_metrics(df: DataFrame) -> DataFrame:
    """Adds ``spread`` (4 places), ``trade_value`` (2 places, half up) and ``event_date``."""
    return df.withColumns(
        {
            "spread": F.round(F.col("ask") - F.col("bid"), 4),
            "trade_value": F.round(F.col("ltp") * F.col("volume"), 2),
            "event_date": utc_date(F.col("event_time")),
        }
    )


def reject_reason(payload_col: str = "payload") -> Column:
    """The first ingest rule a parsed message breaks, or null for a valid tick.

    A valid tick is always a JSON object, so the object test only runs for
    messages that fail validation.
    """
    return (
        F.when(is_valid_tick(), F.lit(None).cast("string"))
        .when(~is_json_object(F.col(payload_col)), F.lit("not_json"))
        .when(F.col("symbol").isNull(), F.lit("no_symbol"))
        .when(F.coalesce(F.col("ltp") <= 0, F.lit(True)), F.lit("bad_ltp"))
        .when(F.coalesce(F.col("bid") <= 0, F.lit(True)), F.lit("bad_bid"))
        .when(F.coalesce(F.col("ask") < F.col("bid"), F.lit(True)), F.lit("crossed_quote"))
    )


def dedup_earliest(
    df: DataFrame,
    keys: list[str] | None = None,
    order: list[str] | None = None,
) -> DataFrame:
    """One row per key, nulls equal: the row first in ``order`` survives.

    Built as a grouped ``min_by`` so copies collapse map-side before the
    shuffle; a key with very many copies never lands whole in one task.
    The output keeps every column of ``df`` except those in ``order``.
    """
    keys = keys or TICK_KEY
    order = order or ARRIVAL_ORDER
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min_by(F.struct(*rest), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def silver_columns(df: DataFrame) -> DataFrame:
    """Projects to the clean tick table's columns, in order."""
    return df.select(*SILVER_COLUMNS)


def arriving_ticks(messages: DataFrame) -> DataFrame:
    """The clean ticks of ``clean_ticks`` with the timestamp, partition and offset of
    the message that each came with."""
    rows = with_tick_metrics(valid_ticks(parse_ticks(with_payload_text(messages))))
    arrival = F.struct(*ARRIVAL_ORDER)
    kept = dedup_earliest(rows.select(*SILVER_COLUMNS, *ARRIVAL_ORDER, arrival.alias("_arrival")))
    return kept.select(*SILVER_COLUMNS, "_arrival.*")


def clean_ticks(messages: DataFrame) -> DataFrame:
    """Batch message log (or bronze seen as messages) to the clean tick table.

    Parse, validate, derive, then keep the earliest arrival of each tick. No
    watermark applies, so no row is lost as late.
    """
    parsed = parse_ticks(with_payload_text(messages))
    candidates = with_tick_metrics(valid_ticks(parsed)).select(*SILVER_COLUMNS, *ARRIVAL_ORDER)
    return silver_columns(dedup_earliest(candidates))


def stage_ticks(ticks: DataFrame) -> DataFrame:
    """Typed view over the clean ticks that re-checks ``ltp > 0`` and
    ``ask >= bid`` (a null fails, NaN passes), in the staged column order."""
    kept = ticks.filter(F.coalesce((F.col("ltp") > 0) & (F.col("ask") >= F.col("bid")), F.lit(False)))
    return kept.select(
        "symbol", "exchange", "sector",
        F.col("ltp").cast("double"), F.col("bid").cast("double"), F.col("ask").cast("double"),
        F.col("volume").cast("bigint"), F.col("spread").cast("double"), F.col("trade_value").cast("double"),
        "side", "event_time", "event_date",
    )


def tag_instruments(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Keeps ticks of listed symbols (exact match) and takes exchange and sector
    from the instrument list, nulls and untidy labels included."""
    listed = instruments.select(
        "symbol", F.col("exchange").alias("_listed_exchange"), F.col("sector").alias("_listed_sector")
    )
    joined = ticks.join(listed, "symbol", "inner")
    return joined.select(
        *[
            F.col("_listed_exchange").alias("exchange")
            if c == "exchange"
            else F.col("_listed_sector").alias("sector")
            if c == "sector"
            else F.col(c)
            for c in ticks.columns
        ]
    )
