"""The audit of a stored lake finds exactly the faults that were put into it."""

from helpers import messages, tick_json
from pyspark.sql import functions as F

from tidemark.plans import backfill
from tidemark.plans.audit import FAULTS, audit_lake
from tidemark.schemas import CANDLE_SCHEMA, SILVER_SCHEMA
from tidemark.streaming.medallion import LakePaths


def test_faults_of_each_kind(spark, scratch):
    at = lambda minute: f"2025-03-03T04:{minute:02}:00+00:00"
    payloads = [tick_json(event_time=at(i), volume=i) for i in range(8)] + [tick_json(event_time=None, volume=None)]
    log = messages(spark, payloads)
    whole = backfill.store_layers(spark, log, f"{scratch}/whole")
    clean = audit_lake(spark, log, whole).collect()
    assert {(r["layer"], r["event_date"] is None, r["expected"], r["stored"]) for r in clean} == {
        ("silver", False, 8, 8), ("silver", True, 1, 1), ("gold", False, 8, 8)}
    assert all(r[fault] == 0 for r in clean for fault in FAULTS)

    silver = spark.read.schema(SILVER_SCHEMA).parquet(whole.silver)
    timeless = silver.filter("event_time is null")
    silver = silver.filter("event_time is null or volume <> 0")  # one missing
    silver = silver.unionByName(silver.filter("volume = 1")).unionByName(timeless)  # two repeated
    silver = silver.withColumn("bid", F.when(F.col("volume") == 2, None).otherwise(F.col("bid")))  # altered
    silver = silver.withColumn("ask", F.when(F.col("volume") == 3, F.lit(float("nan"))).otherwise(F.col("ask") * (1 + 1e-12)))  # altered
    silver = silver.withColumn("symbol", F.when(F.col("volume") == 4, "ZZZ").otherwise(F.col("symbol")))  # missing and foreign
    bad = LakePaths(f"{scratch}/bad")
    silver.write.partitionBy("event_date").parquet(bad.silver)
    spark.read.schema(CANDLE_SCHEMA).parquet(whole.gold).write.partitionBy("event_date").parquet(bad.gold)
    found = {(r["layer"], r["event_date"] is None): tuple(r)[2:] for r in audit_lake(spark, log, bad).collect()}
    assert found == {("silver", False): (8, 8, 2, 1, 1, 2), ("silver", True): (1, 2, 0, 0, 1, 0), ("gold", False): (8, 8, 0, 0, 0, 0)}
