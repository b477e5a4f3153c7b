import os

from pyspark.sql import functions as F

from tidemark.operators.candles import candles
from tidemark.operators.encode import encode_messages
from tidemark.operators.marts import symbol_daily
from tidemark.operators.ticks import clean_ticks
from tidemark.plans import backfill, layers, refresh


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replay_and_backfill_are_idempotent(spark, small_dir, scratch):
    paths = backfill.build_lake(spark, small_dir, scratch)
    first = spark.read.parquet(paths.silver).collect()
    again = backfill.replay_silver(spark, paths.bronze, paths.silver)
    assert sorted(map(str, again.collect())) == sorted(map(str, first))
    assert _same(again, layers.silver(spark, small_dir))
    gold = backfill.backfill_gold(spark, paths.silver, paths.gold)
    assert _same(gold, layers.gold(spark, small_dir))


def test_incremental_daily_equals_full_rebuild(spark, small_dir, scratch):
    all_candles = layers.gold(spark, small_dir)
    gold_path, daily_path = os.path.join(scratch, "gold"), os.path.join(scratch, "daily")
    hour = F.hour("window_start")
    for part in (all_candles.filter(hour < 6), all_candles.filter(hour >= 6)):
        backfill.upsert_daily(spark, part, gold_path, daily_path)
    backfill.upsert_daily(spark, all_candles.filter(hour >= 6), gold_path, daily_path)  # a rerun changes nothing
    assert _same(backfill.read_daily(spark, daily_path), symbol_daily(all_candles))


def test_register_twice_and_refresh_blocks_marts_on_failed_gate(spark, small_dir, scratch):
    paths = backfill.build_lake(spark, small_dir, scratch)
    from tidemark.sources.catalog import register_tables

    first = register_tables(spark, "market_t1", refresh.layer_locations(paths)).collect()
    second = register_tables(spark, "market_t1", refresh.layer_locations(paths)).collect()
    assert first == second
    counts = {r["table_name"]: r["row_count"] for r in first}
    assert counts["silver_market_ticks"] == spark.read.parquet(paths.silver).count()
    steps = refresh.refresh(spark, paths, schema="market_t2")
    assert [s[0] for s in steps] == ["register", "gate", "marts", "tests", "compact"]
    status = dict((s[0], s[1]) for s in steps)
    assert status["gate"] == "failed" and status["marts"] == "skipped" and status["compact"] == "skipped"
    assert not spark.catalog.tableExists("market_t2.mart_symbol_daily")


def test_encode_round_trip(spark, small_dir):
    silver = layers.silver(spark, small_dir)
    encoded = encode_messages(silver)
    as_messages = encoded.select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    back = clean_ticks(as_messages)
    assert _same(back, silver)
    assert encoded.filter(F.col("key").cast("string") != F.get_json_object(F.col("value").cast("string"), "$.symbol")).count() == 0


def test_candles_of_wider_width_roll_up(spark, small_dir):
    silver = layers.silver(spark, small_dir)
    five = candles(silver, "5 minutes")
    one = candles(silver)
    rolled = one.groupBy(F.window("window_start", "5 minutes").start.alias("window_start"), "symbol", "exchange",
                         "sector").agg(F.sum("volume").alias("volume"), F.sum("tick_count").alias("tick_count"),
                                       F.max("high").alias("high"), F.min("low").alias("low"))
    assert _same(five.select(rolled.columns), rolled)


def test_quarantine_of_rejects_is_idempotent(spark, small_dir, scratch):
    from tidemark.operators.lineage import rejected_messages

    paths = backfill.build_lake(spark, small_dir, scratch)
    target = os.path.join(scratch, "quarantine")
    first = backfill.quarantine_rejects(spark, paths.bronze, target).count()
    again = backfill.quarantine_rejects(spark, paths.bronze, target)
    expected = rejected_messages(layers.feed(spark, small_dir))
    assert _same(again.select(expected.columns), expected)
    assert first == again.count()


def test_bronze_keeps_every_batch_and_adds_none_twice(spark, small_dir, scratch):
    from tidemark.plans.backfill import write_bronze
    from tidemark.sources.tables import read_feed

    feed = read_feed(spark, small_dir)
    first, second = feed.filter("offset % 2 = 0"), feed.filter("offset % 2 = 1")
    for batch in (first, second, first):
        write_bronze(batch, scratch + "/bronze")
    stored = spark.read.parquet(scratch + "/bronze")
    assert stored.count() == stored.select("topic", "partition", "offset").distinct().count() == feed.count()


def test_arriving_candles_are_worked_out_once(spark, small_dir, scratch):
    worked_out = spark.sparkContext.accumulator(0)

    def counted(day):
        worked_out.add(1)
        return day

    arriving = layers.gold(spark, small_dir).withColumn("event_date", F.udf(counted, "date")("event_date"))
    gold_path = os.path.join(scratch, "gold")
    backfill.upsert_daily(spark, arriving, gold_path, os.path.join(scratch, "daily"))
    assert worked_out.value == spark.read.parquet(gold_path).count()
