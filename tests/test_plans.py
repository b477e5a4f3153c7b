"""The physical plans keep the properties the jobs rely on at scale."""

import os

from helpers import tick, ticks
from tidemark.functions.clock import lookback
from tidemark.plans import layers, reports


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_on_rows(spark, small_dir):
    for name in ["mart_symbol_daily", "tick_rules_full_table", "ingest_funnel", "payload_field_census",
                 "reconcile_layers", "reference_prices"]:
        plan = _plan(getattr(reports, name)(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_dedup_and_candles_reduce_before_shuffling(spark, small_dir):
    plan = _plan(layers.gold(spark, small_dir))
    assert "partial_min_by" in plan and "partial_max_by" in plan


def test_fused_rules_scan_the_log_once(spark, small_dir):
    plan = _plan(reports.tick_rules_full_table(spark, small_dir))
    assert plan.count("feed_messages.parquet") == 1


def test_scan_reads_only_used_columns(spark, small_dir):
    plan = _plan(reports.offset_gaps(spark, small_dir))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan


def test_lookback_prunes_date_partitions(spark, scratch):
    path = os.path.join(scratch, "silver")
    ticks(spark, [tick(t="2025-03-13 09:00:00"), tick(t="2025-03-14 09:58:00")]).write.partitionBy(
        "event_date").parquet(path)
    recent = lookback(spark.read.parquet(path), "event_time", "5 minutes", "2025-03-14T10:00:00+00:00",
                      date_col="event_date")
    plan = _plan(recent)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert recent.count() == 1


def test_instrument_list_is_broadcast_after_a_size_check(spark, small_dir):
    plan = _plan(reports.tag_instruments(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
