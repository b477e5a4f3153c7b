"""Restores messages that the stored lake missed, as after an outage of its streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import utc_date
from tidemark.operators.candles import candles
from tidemark.operators.restate import null_safe
from tidemark.operators.ticks import arriving_ticks, bronze_as_messages, dedup_earliest, to_bronze
from tidemark.schemas import BRONZE_SCHEMA, CANDLE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA, TICK_KEY
from tidemark.session import fresh_dir
from tidemark.sources.sinks import replace_partitions
from tidemark.streaming.medallion import LakePaths

PLACE = ["topic", "partition", "offset"]
RUN = 10_000  # offsets that are counted together


def missed_messages(log: DataFrame, bronze: DataFrame) -> DataFrame:
    """Messages of ``log`` that ``bronze`` lacks. Counts per run of offsets tell where
    some are missing; only those runs are compared message by message."""
    run = F.floor(F.col("offset") / RUN).alias("run")
    count = lambda df, name: df.groupBy("topic", "partition", run).agg(F.count(F.lit(1)).alias(name))
    runs = count(log, "sent").join(count(bronze, "held"), ["topic", "partition", "run"], "left")
    short = runs.filter("held is null or held < sent").select("topic", "partition", "run")
    suspects = log.withColumn("run", run).join(short, ["topic", "partition", "run"], "left_semi").drop("run")
    return suspects.join(bronze.select(*PLACE), PLACE, "left_anti")


def _days(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Rows and ticks per layer and day, as stored now."""
    read = lambda layer, schema: spark.read.schema(schema).parquet(paths.table(layer))
    one = F.lit(1)
    parts = [
        read("bronze", BRONZE_SCHEMA).select(F.lit("bronze").alias("layer"), utc_date(F.col("kafka_ingest_time")).alias("day"), one.alias("ticks")),
        read("silver", SILVER_SCHEMA).select(F.lit("silver").alias("layer"), F.col("event_date").alias("day"), one.alias("ticks")),
        read("gold", CANDLE_SCHEMA).select(F.lit("gold").alias("layer"), F.col("event_date").alias("day"), F.col("tick_count").alias("ticks")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counted = rows.groupBy("layer", "day").agg(F.count(one).alias("rows"), F.sum("ticks").alias("ticks")).collect()
    return spark.createDataFrame(counted, "layer string, day date, rows long, ticks long")


def repair_lake(spark: SparkSession, log: DataFrame, paths: LakePaths) -> DataFrame:
    """Brings the three tables to what they are over the whole ``log``, and returns rows
    and ticks per layer and day before and after.

    Missed messages are appended to the raw table. Only the dates of their ticks are
    written again. Where a missed tick repeats a stored one, the raw table decides which
    of them arrived first. A second run finds nothing to do.
    """
    before = _days(spark, paths)
    staged = fresh_dir(spark, "repair")
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(paths.bronze)
    missed_messages(log, bronze).write.parquet(f"{staged}/messages")
    missed = spark.read.parquet(f"{staged}/messages")
    arriving_ticks(missed).write.parquet(f"{staged}/ticks")
    found = spark.read.parquet(f"{staged}/ticks")
    if not missed.isEmpty():
        days = [r[0] for r in found.select("event_date").distinct().collect()]  # calendar days
        touched = F.col("event_date").isin([d for d in days if d is not None])
        touched = F.coalesce(touched, F.lit(None in days))
        to_bronze(missed).write.mode("append").partitionBy("ingest_date").parquet(paths.bronze)
        silver = spark.read.schema(SILVER_SCHEMA).parquet(paths.silver).filter(touched).select(*SILVER_COLUMNS)
        keys = found.select(*TICK_KEY)
        others = silver.join(keys, null_safe(silver, keys, TICK_KEY), "left_anti")
        twice = silver.select(*TICK_KEY).join(keys, null_safe(silver, keys, TICK_KEY), "left_semi")
        if not twice.isEmpty():
            held = arriving_ticks(bronze_as_messages(bronze))
            found = dedup_earliest(found.unionByName(held.join(twice, null_safe(held, twice, TICK_KEY), "left_semi")))
        others.unionByName(found.select(*SILVER_COLUMNS)).write.partitionBy("event_date").parquet(f"{staged}/silver")
        ticks = spark.read.schema(SILVER_SCHEMA).parquet(f"{staged}/silver")
        replace_partitions(ticks, paths.silver, ["event_date"])
        replace_partitions(candles(ticks), paths.gold, ["event_date"])
    after = _days(spark, paths)
    both = before.select("layer", "day", F.col("rows").alias("rows_before"), F.lit(0).alias("rows_after"),
                         F.col("ticks").alias("ticks_before"), F.lit(0).alias("ticks_after")).unionByName(
        after.select("layer", "day", F.lit(0).alias("rows_before"), F.col("rows").alias("rows_after"),
                     F.lit(0).alias("ticks_before"), F.col("ticks").alias("ticks_after")))
    counts = ["rows_before", "rows_after", "ticks_before", "ticks_after"]
    return both.groupBy("layer", "day").agg(*[F.sum(c).alias(c) for c in counts])
