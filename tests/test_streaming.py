import os

import pytest
from pyspark.sql import functions as F

from helpers import messages, tick_json
from tidemark.operators.candles import candles, closed_windows
from tidemark.operators.ticks import parse_ticks
from tidemark.plans import layers, streams
from tidemark.streaming import medallion, silver_writer
from tidemark.streaming.silver_writer import SilverWriter

DRAIN = {"availableNow": True}


def _t(mmss: str) -> str:
    return f"2025-03-03T04:{mmss}.000000+00:00"


def _drop_file(spark, folder, payloads, start):
    messages(spark, payloads, start=start).coalesce(1).write.mode("append").parquet(folder)


def _run_silver(spark, src, paths):
    q = medallion.start_silver(spark, src, paths, options={"maxFilesPerTrigger": 1}, trigger=DRAIN)
    q.awaitTermination()
    assert q.exception() is None
    return q


def test_silver_stream_dedups_keeps_null_time_and_drops_late(spark, scratch):
    src = os.path.join(scratch, "log")
    paths = medallion.LakePaths(os.path.join(scratch, "lake"))
    _drop_file(spark, src, [tick_json(event_time=_t("00:40"), ltp=3.0), tick_json(event_time=_t("00:10"), ltp=1.0),
                            tick_json(event_time=_t("00:10"), ltp=1.0), tick_json(event_time="garbage", ltp=77.0)],
               "2025-03-03 04:00:41")
    _drop_file(spark, src, [tick_json(event_time=_t("02:00"), ltp=5.0)], "2025-03-03 04:02:01")
    _drop_file(spark, src, [tick_json(event_time=_t("02:10"), ltp=6.0)], "2025-03-03 04:02:11")
    _drop_file(spark, src, [tick_json(event_time=_t("00:30"), ltp=100.0), tick_json(event_time=_t("02:00"), ltp=5.0),
                            tick_json(event_time=_t("03:45"), ltp=7.0)], "2025-03-03 04:03:46")
    _run_silver(spark, src, paths)
    got = sorted(r["ltp"] for r in spark.read.parquet(paths.silver).collect())
    # the repeated 00:10 and 02:00 ticks appear once; 00:30 arrives after the
    # watermark passed 01:30 and is dropped; the unreadable time is kept
    assert got == [1.0, 3.0, 5.0, 6.0, 7.0, 77.0]

    before = spark.read.parquet(paths.silver).count()
    _run_silver(spark, src, paths)
    assert spark.read.parquet(paths.silver).count() == before

    g = medallion.start_gold(spark, paths, DRAIN)
    g.awaitTermination()
    gold = {r["window_start"].minute: r for r in spark.read.parquet(paths.gold).collect()}
    # the watermark reaches 04:02:45 (latest 04:03:45 less 1 minute): minute 0
    # is closed; minute 2 (ending 04:03) and minute 3 stay open
    assert set(gold) == {0}
    assert (gold[0]["open"], gold[0]["close"], gold[0]["tick_count"]) == (1.0, 3.0, 2)
    g2 = medallion.start_gold(spark, paths, DRAIN)
    g2.awaitTermination()
    assert spark.read.parquet(paths.gold).count() == 1


def test_streamed_layers_equal_batch(spark, small_dir):
    gold = streams.stream_gold_candles(spark, small_dir)
    silver = layers.silver(spark, small_dir)
    expected = closed_windows(candles(silver), silver)
    assert gold.exceptAll(expected).count() == 0 and expected.exceptAll(gold).count() == 0
    bronze = streams.ingest_bronze(spark, small_dir)
    feed = layers.feed(spark, small_dir)
    assert bronze.count() == feed.count()
    back = bronze.select(F.col("payload").cast("binary").alias("value"), "topic", "partition", "offset")
    assert back.exceptAll(feed.select("value", "topic", "partition", "offset")).count() == 0


def test_from_offsets_covers_only_later_messages(spark, small_dir):
    feed = layers.feed(spark, small_dir)
    first = feed.filter("partition = 0").agg(F.min("offset"), F.max("offset"), F.first("topic")).collect()[0]
    mid = (first[0] + first[1]) // 2
    got = streams.ingest_from_offsets(spark, small_dir, {(first[2], 0): mid})
    from tidemark.operators.ticks import clean_ticks

    expected = clean_ticks(feed.filter((F.col("partition") != 0) | (F.col("offset") >= mid)))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stream_rate_matches_batch_rate(spark, small_dir):
    from tidemark.operators.lineage import ingest_rate

    streamed = streams.stream_ingest_rate(spark, small_dir)
    batch = ingest_rate(layers.feed(spark, small_dir)).select("window_start", "window_end", "messages", "rate")
    latest = layers.feed(spark, small_dir).agg(F.max("timestamp")).collect()[0][0]
    closed = batch.filter(F.col("window_end") <= F.lit(latest) - F.expr("INTERVAL 10 seconds"))
    assert streamed.exceptAll(closed).count() == 0 and closed.exceptAll(streamed).count() == 0


def test_restart_from_checkpoint_equals_one_run(spark, scratch):
    src = os.path.join(scratch, "log")
    first = [tick_json(event_time=_t(f"00:{s:02d}"), ltp=10.0 + s) for s in range(0, 30, 3)]
    second = [tick_json(event_time=_t(f"00:{s:02d}"), ltp=10.0 + s) for s in range(30, 60, 3)] + first[:2]
    _drop_file(spark, src, first, "2025-03-03 04:00:31")
    stopped = medallion.LakePaths(os.path.join(scratch, "stopped"))
    _run_silver(spark, src, stopped)
    _drop_file(spark, src, second, "2025-03-03 04:01:01")
    _run_silver(spark, src, stopped)
    once = medallion.LakePaths(os.path.join(scratch, "once"))
    _run_silver(spark, src, once)
    a, b = spark.read.parquet(stopped.silver), spark.read.parquet(once.silver)
    assert a.count() == 20
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restart_keeps_the_late_cutoff(spark, scratch):
    """A tick older than the newest watermark, yet in time by the trailing one,
    is kept whether or not the stream restarts before it; so is one that a half
    written micro-batch has lost."""
    src = os.path.join(scratch, "log")
    files = [([tick_json(event_time=_t("00:40"), ltp=1.0)], "2025-03-03 04:00:41"),
             ([tick_json(event_time=_t("02:00"), ltp=2.0)], "2025-03-03 04:02:01"),
             ([tick_json(event_time=_t("00:20"), ltp=3.0)], "2025-03-03 04:02:11"),
             ([tick_json(event_time=_t("00:30"), ltp=4.0), tick_json(event_time=_t("03:00"), ltp=5.0)], "2025-03-03 04:03:01")]
    paths = medallion.LakePaths(os.path.join(scratch, "lake"))
    for payloads, start in files:
        _drop_file(spark, src, payloads, start)
        _run_silver(spark, src, paths)
    kept = sorted(r["ltp"] for r in spark.read.parquet(paths.silver).collect())
    assert kept == [1.0, 2.0, 3.0, 5.0]

    # Replay the second micro-batch as if its newest tick alone had been written.
    lake = os.path.join(scratch, "half")
    marks = os.path.join(scratch, "marks")

    def log(*ticks):
        rows = [(t, "ticks", 0, i, None) for i, t in enumerate(ticks)]
        return spark.createDataFrame(rows, "payload string, topic string, partition int, offset long, timestamp timestamp")

    old, new = tick_json(event_time=_t("00:10"), ltp=1.0), tick_json(event_time=_t("05:00"), ltp=2.0)
    SilverWriter(lake, marks)(log(tick_json(event_time=_t("00:05"), ltp=9.0)), 0)
    SilverWriter(lake, os.path.join(scratch, "other"))(log(new), 1)
    SilverWriter(lake, marks)(log(old, new), 1)
    assert sorted(r["ltp"] for r in spark.read.parquet(lake).collect()) == [1.0, 2.0, 9.0]


def test_stored_late_and_repeated_ticks_are_all_valid_ticks(spark, scratch):
    """Over one run per file, so after restarts, too."""
    src = os.path.join(scratch, "log")
    files = [
        ([tick_json(event_time=_t("00:40"), ltp=3.0), tick_json(event_time=_t("00:10"), ltp=1.0)], "2025-03-03 04:00:41"),
        ([tick_json(event_time=_t("02:00"), ltp=5.0), tick_json(event_time=_t("02:00"), ltp=5.0)], "2025-03-03 04:02:01"),
        ([tick_json(event_time=_t("00:20"), ltp=9.0), tick_json(event_time=None, ltp=6.0)], "2025-03-03 04:02:11"),
        ([tick_json(event_time=_t("00:30"), ltp=100.0), tick_json(event_time=None, ltp=6.0)], "2025-03-03 04:03:46"),
        ([tick_json(event_time="9999-12-31T00:00:00Z", ltp=8.0), tick_json(event_time=_t("00:31"), ltp=2.0)], "2025-03-03 04:03:50"),
        ([tick_json(event_time=None, ltp=6.0), tick_json(event_time=None, ltp=7.0)], "2025-03-03 04:03:55"),
    ]
    paths = medallion.LakePaths(os.path.join(scratch, "lake"))
    for payloads, start in files:
        _drop_file(spark, src, payloads, start)
        _run_silver(spark, src, paths)
    kept = sorted(r["ltp"] for r in spark.read.parquet(paths.silver).collect())
    assert kept == [1.0, 3.0, 5.0, 6.0, 7.0, 8.0, 9.0]
    late = spark.read.parquet(paths.late)
    assert sorted(r["ltp"] for r in late.collect()) == [2.0, 100.0]
    assert late.filter("event_time > watermark").count() == 0
    # in one run, untimed repeats meet the keys that earlier micro-batches remembered
    once = medallion.LakePaths(os.path.join(scratch, "once"))
    _run_silver(spark, src, once)
    assert sorted(r["ltp"] for r in spark.read.parquet(once.silver).collect()) == kept
    assert spark.read.parquet(once.late).exceptAll(late).count() == 0


def test_empty_log_gives_empty_tables(spark, scratch):
    messages(spark, []).write.parquet(os.path.join(scratch, "feed_messages.parquet"))
    assert streams.ingest_silver_ticks(spark, scratch).count() == 0
    assert streams.stream_gold_candles(spark, scratch).count() == 0


def test_stream_keeps_earliest_copy_within_a_micro_batch(spark, scratch):
    from tidemark.schemas import MESSAGE_SCHEMA
    from helpers import ts

    src = os.path.join(scratch, "log")
    same = dict(event_time=_t("00:10"), ltp=1.0)
    later = (b"AAA", tick_json(side="SELL", **same).encode(), "t", 0, 9, ts("2025-03-03 04:00:20"))
    earlier = (b"AAA", tick_json(side="BUY", **same).encode(), "t", 1, 3, ts("2025-03-03 04:00:11"))
    spark.createDataFrame([later, earlier], MESSAGE_SCHEMA).coalesce(1).write.parquet(src)
    paths = medallion.LakePaths(os.path.join(scratch, "lake"))
    _run_silver(spark, src, paths)
    rows = spark.read.parquet(paths.silver).collect()
    assert [r["side"] for r in rows] == ["BUY"]


def test_failed_start_stops_the_other_layers(spark, scratch, monkeypatch):
    src = os.path.join(scratch, "log")
    _drop_file(spark, src, [tick_json()], "2025-03-03 03:45:01")

    def broken(*_):
        raise RuntimeError("gold cannot start")

    monkeypatch.setattr(medallion, "start_gold", broken)
    with pytest.raises(RuntimeError, match="gold cannot start"):
        medallion.start_medallion(spark, src, os.path.join(scratch, "lake"))
    assert not spark.streams.active


def _log_folder(spark, scratch):
    """A log stored as a folder of two files, with a tick every ten seconds."""
    log = os.path.join(scratch, "feed_messages.parquet")
    for minute in (0, 2):
        ticks = [tick_json(event_time=_t(f"{minute:02d}:{s}"), ltp=float(s)) for s in range(10, 60, 10)]
        _drop_file(spark, log, ticks, f"2025-03-03 04:{minute:02d}:10")


def test_rate_of_a_log_stored_as_a_folder(spark, scratch):
    _log_folder(spark, scratch)
    rates = {r["window_start"].minute * 60 + r["window_start"].second: r["messages"] for r in streams.stream_ingest_rate(spark, scratch).collect()}
    assert rates == {10: 5}


def test_layers_of_a_log_stored_as_a_folder(spark, scratch):
    _log_folder(spark, scratch)
    rows = {r["layer"]: r["rows"] for r in streams.run_medallion_streams(spark, scratch).collect()}
    assert rows == {"bronze": 10, "silver": 10, "gold": 1}


def test_small_micro_batch_writes_one_file_per_date(spark, scratch):
    """Also when it holds ticks without a time, whose keys are kept apart."""
    silver = os.path.join(scratch, "silver")
    batch = [tick_json(event_time=_t(f"00:{s}"), ltp=float(s)) for s in range(10, 50)] + [tick_json(event_time=None)]
    SilverWriter(silver, os.path.join(scratch, "marks"))(messages(spark, batch), 0)
    assert spark.read.parquet(silver).count() == 41 and len(spark.read.parquet(silver).inputFiles()) == 2


def test_micro_batch_from_one_file_is_parsed_on_all_cores(spark, scratch, monkeypatch):
    tasks = []

    def parse(rows):
        tasks.append(rows.groupBy(F.spark_partition_id()).count().collect())
        return parse_ticks(rows)

    monkeypatch.setattr(silver_writer, "parse_ticks", parse)
    batch = messages(spark, [tick_json(ltp=float(i)) for i in range(1, 801)]).coalesce(1)
    SilverWriter(os.path.join(scratch, "silver"), os.path.join(scratch, "marks"))(batch, 0)
    cores = spark.sparkContext.defaultParallelism
    assert len(tasks[0]) == cores and max(r["count"] for r in tasks[0]) < 2 * 800 / cores
