"""The scheduled batch refresh and the jobs around the stored layers.

``refresh`` runs register, gate, marts, tests and compact in that order and
reports every step. A failed gate writes no mart and skips everything after
it; failed tests block only compaction. No step's error is swallowed: it is
reported as the step's detail, and the steps after it are skipped.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import marts, quality
from tidemark.operators.candles import stage_candles
from tidemark.operators.ticks import stage_ticks
from tidemark.plans.backfill import backfill_gold, build_lake, replay_silver, write_bronze
from tidemark.schemas import BRONZE_SCHEMA, CANDLE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA, SYMBOL_DAILY_COLUMNS
from tidemark.session import fresh_dir, use_utc
from tidemark.sources.catalog import LAYER_TABLES, materialize, register_tables as _register
from tidemark.sources.compaction import compact_layer, publish
from tidemark.sources.locks import run_lock
from tidemark.sources.tables import read_feed
from tidemark.streaming.medallion import LakePaths

SESSION_CLOSE = "2025-03-14T10:00:00+00:00"
PARTITION_COLUMNS = {"bronze": "ingest_date", "silver": "event_date", "gold": "event_date"}
LAYER_SCHEMAS = {"bronze": BRONZE_SCHEMA, "silver": SILVER_SCHEMA, "gold": CANDLE_SCHEMA}
MART_TABLES = ["mart_symbol_daily", "mart_symbol_volatility", "mart_sector_performance"]


def layer_locations(paths: LakePaths) -> dict[str, str]:
    return {LAYER_TABLES[layer]: paths.table(layer) for layer in ("bronze", "silver", "gold")}


def compact_all(spark: SparkSession, paths: LakePaths, target_root: str) -> DataFrame:
    """Compacts the closed partitions of the three layers; one report row per
    compacted partition."""
    reports = [
        compact_layer(spark, layer, paths.table(layer), os.path.join(target_root, layer), PARTITION_COLUMNS[layer],
                      schema=LAYER_SCHEMAS[layer])
        for layer in ("bronze", "silver", "gold")
    ]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def publish_all(spark: SparkSession, paths: LakePaths, schema: str, target_root: str) -> None:
    """Lets readers of the catalog names read compacted copies where they are up to date."""
    for layer in ("bronze", "silver", "gold"):
        publish(spark, f"{schema}.{LAYER_TABLES[layer]}", paths.table(layer), os.path.join(target_root, layer),
                PARTITION_COLUMNS[layer], LAYER_SCHEMAS[layer])


def build_marts(spark: SparkSession, paths: LakePaths, schema: str) -> dict[str, str]:
    """Rebuilds the three marts by full overwrite, as catalog tables under
    ``paths.root/marts``. The staged candles are a view; the sector mart reads
    the stored daily mart."""
    locations = {name: os.path.join(paths.root, "marts", name) for name in MART_TABLES}
    materialize(stage_ticks(spark.table(f"{schema}.{LAYER_TABLES['silver']}")), "stg_market_ticks", "view")
    materialize(stage_candles(spark.table(f"{schema}.{LAYER_TABLES['gold']}")), "stg_ohlc_1min", "view")
    candles = spark.table("stg_ohlc_1min")
    materialize(marts.symbol_daily(candles), f"{schema}.mart_symbol_daily", "table",
                locations["mart_symbol_daily"])
    materialize(marts.symbol_volatility(candles), f"{schema}.mart_symbol_volatility", "table",
                locations["mart_symbol_volatility"])
    daily = spark.table(f"{schema}.mart_symbol_daily").select(*SYMBOL_DAILY_COLUMNS)
    materialize(marts.sector_performance(daily), f"{schema}.mart_sector_performance", "table",
                locations["mart_sector_performance"])
    return locations


def refresh(spark: SparkSession, paths: LakePaths, schema: str = "market", as_of=None,
            compact_root: str | None = None) -> list[tuple[str, str, str]]:
    """Runs the refresh over the stored layers; returns (step, status, detail).
    The gate judges freshness against ``as_of``, by default the current time.

    Holds a run lock under the lake root, so two refreshes of one lake never
    overlap; a second one raises ``AlreadyRunning``.
    """
    with run_lock(spark, os.path.join(paths.root, "_refresh.lock")):
        return _refresh_steps(spark, paths, schema, as_of, compact_root)


def _refresh_steps(spark: SparkSession, paths: LakePaths, schema: str, as_of,
                   compact_root: str | None) -> list[tuple[str, str, str]]:
    use_utc(spark)
    steps: list[tuple[str, str, str]] = []
    compacted = compact_root or os.path.join(paths.root, "compacted")

    def skip_rest(after: str) -> None:
        order = ["register", "gate", "marts", "tests", "compact"]
        for name in order[order.index(after) + 1:]:
            steps.append((name, "skipped", f"{after} did not succeed"))

    try:
        registered = _register(spark, schema, layer_locations(paths)).collect()
        publish_all(spark, paths, schema, compacted)
        steps.append(("register", "ok", ", ".join(f"{r['table_name']}={r['row_count']}" for r in registered)))
    except Exception as err:
        steps.append(("register", "failed", _describe(err)))
        skip_rest("register")
        return steps

    silver = spark.table(f"{schema}.{LAYER_TABLES['silver']}").select(*SILVER_COLUMNS)
    try:
        quality.enforce(quality.tick_gate(silver, as_of))
        steps.append(("gate", "ok", "all five rules passed"))
    except quality.GateFailed as err:
        steps.append(("gate", "failed", str(err)))
        skip_rest("gate")
        return steps
    except Exception as err:
        steps.append(("gate", "failed", _describe(err)))
        skip_rest("gate")
        return steps

    try:
        build_marts(spark, paths, schema)
        steps.append(("marts", "ok", ", ".join(MART_TABLES)))
    except Exception as err:
        steps.append(("marts", "failed", _describe(err)))
        skip_rest("marts")
        return steps

    try:
        report = quality.model_tests(
            silver,
            spark.table(f"{schema}.mart_symbol_daily"),
            spark.table(f"{schema}.mart_sector_performance"),
            spark.table(f"{schema}.mart_symbol_volatility"),
        ).collect()
        failed = [f"{r['model']}.{r['rule']}" for r in report if not r["passed"]]
        if failed:
            steps.append(("tests", "failed", "failed: " + ", ".join(failed)))
            skip_rest("tests")
            return steps
        steps.append(("tests", "ok", f"{len(report)} tests passed"))
    except Exception as err:
        steps.append(("tests", "failed", _describe(err)))
        skip_rest("tests")
        return steps

    try:
        rows = compact_all(spark, paths, compacted).collect()
        publish_all(spark, paths, schema, compacted)
        fewer = sum(r["files_after"] < r["files_before"] for r in rows)
        steps.append(("compact", "ok", f"{fewer} of {len(rows)} closed partitions are served from fewer files"))
    except Exception as err:
        steps.append(("compact", "failed", _describe(err)))
    return steps


def _describe(err: Exception) -> str:
    """First line of the error, for the step report."""
    return f"{type(err).__name__}: {err}".splitlines()[0][:500]


# ---- report jobs over a lake built from the log -------------------------------------

def refresh_marts(spark: SparkSession, source_dir: str, as_of=SESSION_CLOSE) -> DataFrame:
    """Builds the layers from the log under a fresh folder, runs the refresh
    and returns its step report."""
    paths = build_lake(spark, source_dir, fresh_dir(spark, "refresh"))
    steps = refresh(spark, paths, schema=_fresh_schema("market"), as_of=as_of)
    return spark.createDataFrame(steps, "step string, status string, detail string")


def _fresh_schema(base: str) -> str:
    """A schema name no earlier run has used."""
    return f"{base}_{uuid.uuid4().hex[:12]}"


def register_tables(spark: SparkSession, source_dir: str, schema: str | None = None) -> DataFrame:
    """Builds the layers from the log, registers them twice (the second run
    must change nothing) and returns the row counts readable by name."""
    paths = build_lake(spark, source_dir, fresh_dir(spark, "register"))
    schema = schema or _fresh_schema("market")
    _register(spark, schema, layer_locations(paths)).collect()
    return _register(spark, schema, layer_locations(paths))


def compact_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the layers from the log and compacts their closed partitions."""
    root = fresh_dir(spark, "compact")
    paths = build_lake(spark, source_dir, root)
    return compact_all(spark, paths, os.path.join(root, "compacted"))


def replay_silver_from_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes bronze from the log, then replays silver from the stored bronze."""
    use_utc(spark)
    paths = LakePaths(fresh_dir(spark, "replay"))
    write_bronze(read_feed(spark, source_dir), paths.bronze)
    return replay_silver(spark, paths.bronze, paths.silver)


def backfill_gold_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores silver from the log, then backfills every candle from it."""
    paths = build_lake(spark, source_dir, fresh_dir(spark, "backfill"))
    return backfill_gold(spark, paths.silver, paths.gold)
