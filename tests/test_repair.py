"""A lake that missed messages, repaired, against one built over all messages."""

import os

from pyspark.sql import functions as F

from tidemark.plans import backfill, layers
from tidemark.plans.repair import repair_lake
from tidemark.schemas import CANDLE_COLUMNS, SILVER_COLUMNS


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repaired_lake_equals_a_whole_one(spark, odd_dir, scratch):
    log = layers.feed(spark, odd_dir)
    missed = F.col("timestamp").between("2025-03-06 05:00:00", "2025-03-07 05:00:00")
    paths = backfill.store_layers(spark, log.filter(~missed), scratch)
    idle = os.path.join(paths.silver, "event_date=2025-03-12")
    before = sorted(os.listdir(idle))

    report = repair_lake(spark, log, paths).collect()
    days = {(r["layer"], r["day"] and r["day"].day): r for r in report}
    assert sum(r["rows_after"] - r["rows_before"] for r in report if r["layer"] == "bronze") == log.filter(missed).count()
    assert days["silver", 12]["rows_before"] == days["silver", 12]["rows_after"]
    assert sorted(os.listdir(idle)) == before
    tables = lambda: (spark.read.parquet(paths.silver).select(*SILVER_COLUMNS), spark.read.parquet(paths.gold).select(*CANDLE_COLUMNS))
    silver, gold = tables()
    assert _same(silver, layers.silver(spark, odd_dir)) and _same(gold, layers.gold(spark, odd_dir))

    files = sorted(os.listdir(os.path.join(paths.silver, "event_date=2025-03-06")))
    again = repair_lake(spark, log, paths).collect()
    assert all(r["rows_before"] == r["rows_after"] for r in again)
    assert sorted(os.listdir(os.path.join(paths.silver, "event_date=2025-03-06"))) == files
