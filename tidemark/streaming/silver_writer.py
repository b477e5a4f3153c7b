"""Exactly-once, deterministic dedup of the clean-tick stream, and a record of its
late ticks.

Spark's streaming ``dropDuplicates`` keeps whichever copy of a tick it meets
first inside a micro-batch, and discards late rows without a trace. The clean tick
table must keep the earliest arrival by (broker time, partition, offset), and late
ticks are needed to correct candles. So the silver stream writes each micro-batch
through this ``foreachBatch`` writer instead:

1. parse, validate and derive, as in the batch jobs;
2. write rows at or before the late cutoff to the table of late ticks. The cutoff is
   the watermark (latest event time seen, less the delay) that the previous
   micro-batch started with, which is what Spark's own stateful steps apply;
3. keep the earliest arrival of each other tick within the micro-batch (grouped
   ``min_by``);
4. drop ticks already stored: a null-safe anti-join against the stored rows of
   only the dates and the event-time range that occur in the micro-batch;
5. append the rest, partitioned by ``event_date``.

Because step 4 sees what an earlier attempt of the same micro-batch wrote, a
micro-batch replayed after a failure adds only what is missing; its late ticks
replace those of the earlier attempt. It also judges lateness as before: the
watermarks that each micro-batch starts with are kept by its number beside the
checkpoint, so a restart drops the same rows as one uninterrupted run.

Ticks without a readable event time are never late. They can repeat one of any age,
so their keys are kept in hash buckets, of which a micro-batch reads those it touches.
Each run of the stream fills the buckets anew from the stored ticks.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import interval_seconds
from tidemark.operators.ticks import (
    ARRIVAL_ORDER,
    dedup_earliest,
    parse_ticks,
    valid_ticks,
    with_payload_text,
    with_tick_metrics,
)
from tidemark.schemas import KEY_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA, TICK_KEY
from tidemark.sources.sinks import replace_partitions
from tidemark.sources.tables import path_exists

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
KEY_BUCKETS = 256  # for the keys of ticks without a time
KEPT_MARKS = 100  # micro-batches whose watermarks stay on file, as in Spark's own checkpoints


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


class SilverWriter:
    """A ``foreachBatch`` function that appends deduplicated clean ticks to the
    table at ``path``. ``delay`` is the event-time watermark delay, ``marks`` the folder
    that holds the watermarks of each micro-batch, ``late_path`` the table of late ticks:
    clean ticks with ``arrived``, the ``watermark`` they missed and the ``batch``."""

    def __init__(self, path: str, marks: str, delay: str = "30 seconds", late_path: str | None = None):
        self.path = path
        self.marks = marks
        self.late_path = late_path
        self.delay = int(interval_seconds(delay) * 1_000_000)
        # Times are microseconds since 1970: years 1 and 9999 have no date in every zone.
        self._seen = None          # latest event time seen so far
        self._start_mark = None    # watermark the current micro-batch starts with
        self._cutoff = None        # late cutoff: watermark the previous micro-batch started with
        self._first = None         # first micro-batch of this run
        self._keys = None          # bucketed keys of the stored ticks without a time

    def _stored(self, spark: SparkSession, partitions: list[str]) -> DataFrame | None:
        return _partitions(spark, self.path, "event_date", partitions, SILVER_SCHEMA)

    def _untimed(self, spark: SparkSession, buckets: list[int]) -> DataFrame | None:
        """Known keys without a time in ``buckets``."""
        if self._keys is None:
            self._keys = os.path.join(self.marks, f"untimed-{uuid.uuid4().hex[:12]}")
            fs, folder = _file(spark, self._keys)
            fs.deleteOnExit(folder)
            stored = self._stored(spark, [NULL_PARTITION])
            if stored is not None:
                self._remember(stored)
        return _partitions(spark, self._keys, "bucket", [str(b) for b in buckets], KEY_SCHEMA)

    def _remember(self, untimed: DataFrame) -> None:
        # A fixed number of tasks shares the buckets' many small files, however few the keys.
        tasks = untimed.sparkSession.sparkContext.defaultParallelism
        keys = untimed.select(*TICK_KEY, _bucket().alias("bucket")).repartition(tasks, "bucket")
        keys.write.mode("append").partitionBy("bucket").parquet(self._keys)

    # -- watermark bookkeeping (three values per micro-batch, on the driver) ------

    def _load(self, spark: SparkSession, batch_id: int) -> None:
        """Resume with what ``batch_id`` started or would have started with.
        Without a record, as on a first start, no row is late."""
        self._first = batch_id
        fs, file = _file(spark, os.path.join(self.marks, str(batch_id)))
        if fs.exists(file):
            stream = fs.open(file)
            try:
                self._seen, self._start_mark, self._cutoff = json.loads(stream.readUTF())
            finally:
                stream.close()

    def _save(self, spark: SparkSession, batch_id: int) -> None:
        """Record what ``batch_id`` starts with. The micro-batch before it is not
        committed yet, so a failure in here replays that one from its own record."""
        fs, file = _file(spark, os.path.join(self.marks, str(batch_id)))
        stream = fs.create(file, True)
        try:
            stream.writeUTF(json.dumps([self._seen, self._start_mark, self._cutoff]))
        finally:
            stream.close()
        old = batch_id - KEPT_MARKS
        if old > self._first:  # written by this run
            fs.delete(_file(spark, os.path.join(self.marks, str(old)))[1], False)

    def _advance(self, batch_latest) -> None:
        self._cutoff = self._start_mark
        if batch_latest is not None and (self._seen is None or batch_latest > self._seen):
            self._seen = batch_latest
        self._start_mark = self._seen - self.delay if self._seen is not None else None

    # -- one micro-batch ----------------------------------------------------------

    def valid(self, messages: DataFrame) -> DataFrame:
        """Steps 1 and 2 over one micro-batch of messages: valid ticks, marked as late."""
        parsed = parse_ticks(with_payload_text(messages))
        rows = with_tick_metrics(valid_ticks(parsed)).select(*SILVER_COLUMNS, *ARRIVAL_ORDER)
        late = F.lit(False) if self._cutoff is None else F.coalesce(F.col("event_time") <= F.timestamp_micros(F.lit(self._cutoff)), F.lit(False))
        return rows.withColumn("late", late)

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        if self._first is None:
            self._load(spark, batch_id)
        # The parsed micro-batch feeds its bounds and both writes: keep it for the
        # length of this micro-batch (bounded by the trigger's intake cap).
        rows = self.valid(_spread(messages)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            in_time, untimed = ~F.col("late"), F.col("event_time").isNull()
            found = rows.agg(
                F.min(F.when(in_time, F.unix_micros("event_time"))).alias("lo"), F.max(F.unix_micros("event_time")).alias("hi"),
                F.collect_set(F.when(in_time, F.col("event_date"))).alias("days"),
                F.collect_set(F.when(untimed, _bucket())).alias("buckets"),
                F.count_if("late").alias("late"), F.count_if(in_time).alias("kept"),
            ).collect()[0]
            if found["late"] and self.late_path:
                late = rows.filter("late").select(*SILVER_COLUMNS, F.col("timestamp").alias("arrived"),
                                                  F.timestamp_micros(F.lit(self._cutoff)).alias("watermark"), F.lit(batch_id).alias("batch"))
                replace_partitions(late, self.late_path, ["batch"])
            if found["kept"]:
                self._append(spark, dedup_earliest(rows.filter(in_time).drop("late")).select(*SILVER_COLUMNS), found)
                if found["buckets"]:
                    self._remember(rows.filter(untimed).select(*TICK_KEY).distinct())
            self._advance(found["hi"])
            self._save(spark, batch_id + 1)
        finally:
            rows.unpersist()

    def _append(self, spark: SparkSession, batch: DataFrame, found) -> None:
        """Steps 4 and 5."""
        known = []
        stored = self._stored(spark, [day.isoformat() for day in found["days"]])
        if stored is not None:
            known.append(stored.filter(F.col("event_time").between(*[F.timestamp_micros(F.lit(found[b])) for b in ("lo", "hi")])))
        if found["buckets"]:
            known.append(self._untimed(spark, found["buckets"]))
        for rows in known:
            if rows is not None:
                rows = rows.select(*TICK_KEY)
                batch = batch.join(rows, _null_safe(batch, rows, TICK_KEY), "left_anti")
        batch.write.mode("append").partitionBy("event_date").parquet(self.path)


def _spread(messages: DataFrame) -> DataFrame:
    """The messages dealt evenly to all cores. A scan packs a few compressed files into
    a task or two, which would parse the whole micro-batch."""
    tasks = messages.sparkSession.sparkContext.defaultParallelism
    return messages.repartition(tasks, "partition", "offset")


def _bucket():
    return F.pmod(F.xxhash64("symbol", "ltp", "volume"), F.lit(KEY_BUCKETS)).cast("int")


def _partitions(spark: SparkSession, path: str, column: str, values: list[str], schema) -> DataFrame | None:
    """The named partitions of the table at ``path``, without listing the others."""
    existing = [p for p in (os.path.join(path, f"{column}={v}") for v in values) if path_exists(spark, p)]
    return spark.read.schema(schema).option("basePath", path).parquet(*existing) if existing else None


def _file(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def start_silver_query(messages: DataFrame, path: str, checkpoint: str, trigger: dict, delay: str = "30 seconds",
                       late_path: str | None = None):
    """Starts the clean-tick stream from a stream of messages into ``path``; late
    ticks go to ``late_path``."""
    return (
        messages.writeStream.foreachBatch(SilverWriter(path, os.path.join(checkpoint, "event_times"), delay, late_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
