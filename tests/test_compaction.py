"""Compaction through the catalog: readers of the name see every row at any time."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import tick, ticks
from tidemark.plans import refresh
from tidemark.schemas import SILVER_SCHEMA
from tidemark.sources.catalog import register_tables
from tidemark.sources.compaction import compact_layer, publish

TABLE = "silver_market_ticks"


def _files(folder):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))


@pytest.fixture()
def sink(spark, scratch):
    rows = [tick(t=f"2025-03-0{d} 09:{m:02d}:00", ltp=100.0 + m) for d in (3, 4, 5) for m in range(20)]
    rows.append(tick(t=None))
    path = os.path.join(scratch, "silver")
    ticks(spark, rows).repartition(6).write.partitionBy("event_date").parquet(path)
    ticks(spark, [tick(t="2025-03-02 09:00:00")]).write.mode("append").partitionBy("event_date").parquet(path)
    return path


def test_copies_are_published_and_late_rows_stay_visible(spark, scratch, sink):
    target, name = os.path.join(scratch, "compacted"), f"market_{os.path.basename(scratch).replace('-', '_')}"
    compact = lambda: {r["partition_value"]: r for r in compact_layer(spark, "silver", sink, target, "event_date", SILVER_SCHEMA).collect()}

    def published():
        register_tables(spark, name, {TABLE: sink}).collect()
        publish(spark, f"{name}.{TABLE}", sink, target, "event_date", SILVER_SCHEMA)
        return spark.table(f"{name}.{TABLE}")

    before, report = _files(sink), compact()
    assert set(report) == {"2025-03-02", "2025-03-03", "2025-03-04"}
    assert all(r["rows_before"] == r["rows_after"] and r["files_after"] == 1 for r in report.values())
    read = published()
    assert read.exceptAll(spark.read.parquet(sink).select(*read.columns)).count() == 0 and read.count() == 62
    served = {r[0].rsplit("/", 3)[-3:][0] for r in read.filter("event_date = '2025-03-03'").select("_metadata.file_path").distinct().collect()}
    assert len(served) == 1 and read.filter("event_date = '2025-03-03'").select("_metadata.file_path").distinct().count() == 1

    copies = _files(target)
    assert compact() == report and _files(target) == copies and _files(sink) == before

    ticks(spark, [tick(t="2025-03-03 09:30:00", ltp=7.0)]).write.mode("append").partitionBy("event_date").parquet(sink)
    assert published().filter("ltp = 7").count() == 1
    assert compact()["2025-03-03"]["rows_after"] == 21
    assert published().count() == 63


def test_incomplete_copy_is_not_served(spark, scratch, sink):
    target = os.path.join(scratch, "compacted")
    compact_layer(spark, "silver", sink, target, "event_date", SILVER_SCHEMA)
    part = next(f for f in _files(target) if "2025-03-04" in f)
    ticks(spark, [tick(t="2025-03-04 09:00:00")]).drop("event_date").coalesce(1).write.parquet(os.path.join(scratch, "other"))
    with open(_files(os.path.join(scratch, "other"))[0], "rb") as other, open(part, "wb") as damaged:
        damaged.write(other.read())
    os.unlink(os.path.join(os.path.dirname(part), f".{os.path.basename(part)}.crc"))
    report = {r["partition_value"]: r for r in compact_layer(spark, "silver", sink, target, "event_date", SILVER_SCHEMA).collect()}
    assert report["2025-03-04"]["rows_after"] == 20
    assert spark.read.parquet(target).filter("event_date = '2025-03-04'").count() == 20


def test_refresh_starts_after_a_killed_one_but_not_beside_a_live_one(spark, scratch):
    import time

    from tidemark.sources.locks import AlreadyRunning, run_lock

    lock = os.path.join(scratch, "_refresh.lock")
    open(f"{lock}.1", "w").close()  # left by a run that was killed
    with pytest.raises(AlreadyRunning), run_lock(spark, lock, lease=60):
        pass
    time.sleep(1.2)
    with run_lock(spark, lock, lease=1.0):
        time.sleep(2.0)  # longer than the lease, but renewed
        with pytest.raises(AlreadyRunning), run_lock(spark, lock, lease=1.0):
            pass
    assert os.path.exists(f"{lock}.1") and not os.path.exists(f"{lock}.2")


def test_reports_on_a_lake_read_recent_dates_only(spark, scratch, sink):
    from tidemark.plans import reports

    report = reports.recent_tick_count(spark, scratch, as_of="2025-03-05T09:12:00Z", interval="5 minutes")
    assert report.collect()[0]["ticks"] == 12
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and ">= 2025-03-05" in plan
    assert "from_json" not in plan


def test_no_task_copies_two_days(spark, scratch):
    days = [f"2025-03-{d:02d}" for d in range(3, 13)]
    source, target = os.path.join(scratch, "silver"), os.path.join(scratch, "compacted")
    for _ in range(2):
        ticks(spark, [tick(t=f"{day} 09:00:00") for day in days]).write.mode("append").partitionBy("event_date").parquet(source)
    compact_layer(spark, "silver", source, target, "event_date", SILVER_SCHEMA)
    tasks = [os.path.basename(f).split("-")[1] for f in _files(target)]
    assert len(tasks) == len(set(tasks)) == len(days) - 1
