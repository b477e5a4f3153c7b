"""Stream jobs run to completion over the current log, for backfills and
checks: each drains what is available (``availableNow``), commits, stops, and
returns the table it wrote, read back.

Outputs and checkpoints go to a fresh folder below the session's shared
folder. A live deployment calls ``tidemark.streaming.medallion`` directly
with processing-time triggers instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.encode import encode_messages as _encode
from tidemark.plans import layers
from tidemark.schemas import BRONZE_SCHEMA, CANDLE_COLUMNS, CANDLE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from tidemark.session import fresh_dir, use_utc
from tidemark.sources.sinks import append_stream
from tidemark.sources.tables import feed_source, path_exists, stream_feed
from tidemark.streaming import medallion
from tidemark.streaming.alerts import ALERT_SCHEMA, start_alerts
from tidemark.streaming.offsets import from_offsets
from tidemark.streaming.rate import stream_ingest_rate as _stream_rate
from tidemark.streaming.silver_writer import start_silver_query

DRAIN = {"availableNow": True}


def _drain(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def ingest_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the log into the raw table and returns what was committed."""
    use_utc(spark)
    paths = medallion.LakePaths(fresh_dir(spark, "bronze"))
    messages = stream_feed(spark, source_dir)
    _drain(append_stream(medallion.bronze_stream(messages), paths.bronze, paths.checkpoint("bronze"),
                         ["ingest_date"], DRAIN))
    return spark.read.schema(BRONZE_SCHEMA).parquet(paths.bronze)


def _silver_into(spark: SparkSession, source_dir: str, paths: medallion.LakePaths, starting=None) -> None:
    messages = stream_feed(spark, source_dir)
    if starting:
        messages = from_offsets(messages, starting)
    _drain(start_silver_query(messages, paths.silver, paths.checkpoint("silver"), DRAIN, medallion.DEDUP_DELAY, paths.late))


def _stored_silver(spark: SparkSession, paths: medallion.LakePaths) -> DataFrame:
    """The committed ticks; an empty log leaves no table."""
    if not path_exists(spark, paths.silver):
        return spark.createDataFrame([], SILVER_SCHEMA)
    return spark.read.schema(SILVER_SCHEMA).parquet(paths.silver).select(*SILVER_COLUMNS)


def ingest_silver_ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the log into the clean tick table and returns what was committed."""
    use_utc(spark)
    paths = medallion.LakePaths(fresh_dir(spark, "silver"))
    _silver_into(spark, source_dir, paths)
    return _stored_silver(spark, paths)


def ingest_from_offsets(spark: SparkSession, source_dir: str, starting: dict | None = None) -> DataFrame:
    """The clean-tick stream started at ``{(topic, partition): offset}``;
    partitions not named start at their first offset."""
    use_utc(spark)
    paths = medallion.LakePaths(fresh_dir(spark, "from-offsets"))
    _silver_into(spark, source_dir, paths, starting or {})
    return _stored_silver(spark, paths)


def stream_gold_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams clean ticks, then candles from them; returns the committed
    candles (the closed windows: the newest minute stays open)."""
    use_utc(spark)
    paths = medallion.LakePaths(fresh_dir(spark, "gold"))
    _silver_into(spark, source_dir, paths)
    if not path_exists(spark, paths.silver):
        return spark.createDataFrame([], CANDLE_SCHEMA)
    _drain(medallion.start_gold(spark, paths, DRAIN))
    return spark.read.schema(CANDLE_SCHEMA).parquet(paths.gold).select(*CANDLE_COLUMNS)


def stream_price_alerts(spark: SparkSession, source_dir: str, threshold: float = 1.0) -> DataFrame:
    """Streams clean ticks, then alerts on moves of ``threshold`` percent; returns the
    committed alerts."""
    use_utc(spark)
    paths = medallion.LakePaths(fresh_dir(spark, "alerts"))
    _silver_into(spark, source_dir, paths)
    if not path_exists(spark, paths.silver):
        return spark.createDataFrame([], ALERT_SCHEMA)
    _drain(start_alerts(spark, paths, threshold, DRAIN))
    return spark.read.schema(ALERT_SCHEMA).parquet(paths.table("alerts"))


def run_medallion_streams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Starts the three layers together, drains the log through them, and
    reports the rows each layer committed."""
    use_utc(spark)
    root = fresh_dir(spark, "medallion")
    source, options = feed_source(spark, source_dir)
    queries = medallion.start_medallion(
        spark, source, root, options=options,
        triggers={"bronze": DRAIN, "silver": DRAIN, "gold": DRAIN},
    )
    _drain(*queries)
    paths = medallion.LakePaths(root)
    counts = [
        spark.read.schema(schema).parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(layer).alias("layer"), "rows")
        for layer, path, schema in (("bronze", paths.bronze, BRONZE_SCHEMA), ("silver", paths.silver, SILVER_SCHEMA),
                                    ("gold", paths.gold, CANDLE_SCHEMA))
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def stream_ingest_rate(spark: SparkSession, source_dir: str, width: str = "5 seconds",
                       delay: str = "10 seconds") -> DataFrame:
    """Streams interval counts of arriving messages; returns the closed intervals."""
    use_utc(spark)
    root = fresh_dir(spark, "ingest-rate")
    counted = _stream_rate(stream_feed(spark, source_dir), width, delay)
    _drain(append_stream(counted, f"{root}/rate", f"{root}/_checkpoints/rate", None, DRAIN))
    return spark.read.schema(counted.schema).parquet(f"{root}/rate")


def encode_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ticks encoded back into keyed JSON messages."""
    return _encode(layers.silver(spark, source_dir))
