"""Catalog registration of the layer tables.

Registration points catalog names at existing locations; it never moves or
rewrites data. Repeating it is harmless: existing tables are left in place and
only their date partitions are rediscovered, so rows written since the last
run become visible through the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.schemas import BRONZE_SCHEMA, CANDLE_SCHEMA, SILVER_SCHEMA

# Catalog names of the three layers.
LAYER_TABLES = {
    "bronze": "bronze_market_ticks",
    "silver": "silver_market_ticks",
    "gold": "gold_ohlc_1min",
}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# Declared layout of each layer table: columns, and the partition column.
LAYER_LAYOUTS = {
    "bronze_market_ticks": (BRONZE_SCHEMA, "ingest_date"),
    "silver_market_ticks": (SILVER_SCHEMA, "event_date"),
    "gold_ohlc_1min": (CANDLE_SCHEMA, "event_date"),
}


def register_table(
    spark: SparkSession, schema: str, name: str, location: str, fmt: str = "parquet",
    layout: tuple[StructType, str] | None = None,
) -> str:
    """Creates ``schema.name`` over ``location`` if missing and rediscovers its
    partitions. With a ``layout`` (columns, partition column) the table is
    declared with those types instead of inferring them from the files.
    Errors propagate to the caller."""
    qualified = f"{_quote(schema)}.{_quote(name)}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(schema)}")
    if layout is None:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING {fmt} LOCATION '{location}'")
    else:
        columns, partition_col = layout
        ddl = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in columns.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl}) USING {fmt} "
                  f"PARTITIONED BY ({_quote(partition_col)}) LOCATION '{location}'")
    if any(c.isPartition for c in spark.catalog.listColumns(f"{schema}.{name}")):
        spark.catalog.recoverPartitions(f"{schema}.{name}")
    spark.catalog.refreshTable(f"{schema}.{name}")
    return f"{schema}.{name}"


def register_tables(spark: SparkSession, schema: str, locations: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """Registers each ``{table_name: location}`` and reports the rows readable
    through each name right after registration."""
    counts = []
    for name, location in locations.items():
        qualified = register_table(spark, schema, name, location, fmt, LAYER_LAYOUTS.get(name))
        counts.append(spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    result = counts[0]
    for extra in counts[1:]:
        result = result.unionByName(extra)
    return result


def materialize(df: DataFrame, name: str, kind: str, location: str | None = None) -> None:
    """Publishes ``df`` under ``name``: ``"view"`` for a staging model (a
    lazy, session-scoped view, nothing stored), ``"table"`` for a mart (stored
    by full overwrite, at ``location`` when given)."""
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        writer = df.write.mode("overwrite")
        if location:
            writer = writer.option("path", location)
        writer.saveAsTable(name)
    else:
        raise ValueError(f"unknown kind {kind!r}; expected 'view' or 'table'")
