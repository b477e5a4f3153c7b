"""Compaction of closed date partitions.

Streaming sinks leave many small files. A partition is closed once a later date
exists in the same layer. A closed partition with more files than its bytes need is
copied into fewer ones; the sink itself is never rewritten.

The copy's folder is named for the files that it was made from. So a second run finds
it and writes nothing, and a late row, which is a new file in the sink, makes the copy
outdated. ``publish`` points the layer's catalog name at each copy that is whole and up
to date, and at the sink for every other date, so readers of the name always see all
rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tidemark.sources.sinks import replace_partitions
from tidemark.sources.tables import path_exists

FILE_BYTES = 128 << 20
COPY = "copy_of"  # partition column of the copies: a digest of the files copied


def _state(table: DataFrame, partition_col: str, *more: str) -> DataFrame:
    """Per partition value: rows, data files, bytes and a digest of the files, from
    the file-metadata column (no data column is read)."""
    value = F.col(partition_col).cast("string").alias("partition_value")
    files = table.groupBy(value, *more, F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.first("_metadata.file_size").alias("bytes"))
    return files.groupBy("partition_value", *more).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
        F.lower(F.hex(F.bit_xor(F.xxhash64("file", "rows")))).alias("digest"),
    )


def _closed(spark: SparkSession, source: str, partition_col: str, schema: StructType) -> DataFrame:
    table = spark.read.schema(schema).parquet(source)
    return table.filter(F.col(partition_col) < table.select(F.max(partition_col)).scalar())


def _copies(spark: SparkSession, target: str, partition_col: str, schema: StructType) -> DataFrame | None:
    if not path_exists(spark, target):
        return None
    with_copy = StructType([*schema.fields, StructField(COPY, StringType())])
    return spark.read.schema(with_copy).parquet(target)


def compact_layer(spark: SparkSession, layer: str, source: str, target: str, partition_col: str,
                  schema: StructType, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Copies closed partitions of ``source`` into fewer files below ``target`` where
    that helps, and returns for each closed partition (layer, partition_value,
    rows_before, rows_after, files_before, files_after). Those left as they are have the
    same figures twice, as has one whose copy does not hold as many rows."""
    closed = _closed(spark, source, partition_col, schema)
    before = _state(closed, partition_col).withColumn("wanted", F.ceil(F.col("bytes") / file_bytes).cast("int"))
    days = before.collect()  # a row per calendar day
    current = {r["partition_value"]: r for r in up_to_date(spark, source, target, partition_col, schema)}
    due, files = [], 0
    for r in days:
        if r["files"] > r["wanted"] and r["partition_value"] not in current:
            due.append((r["partition_value"], r["digest"], r["wanted"], files))
            files += r["wanted"]
    if due:
        plan = spark.createDataFrame(due, StructType([
            StructField("_day", StringType()), StructField(COPY, StringType()), StructField("_files", IntegerType()),
            StructField("_first", IntegerType())]))
        rows = closed.filter(F.col(partition_col).cast("string").isin([d[0] for d in due]))
        rows = rows.join(F.broadcast(plan), F.col(partition_col).cast("string") == F.col("_day"))
        # Each task writes one file, so a day gets at most its wanted files and no task more than one file's rows.
        slices = F.pmod(F.xxhash64(*[f.name for f in schema.fields]), F.col("_files")).cast("int")
        rows = rows.repartitionById(files, F.col("_first") + slices)
        replace_partitions(rows.drop("_day", "_files", "_first"), target, [partition_col, COPY])
        current = {r["partition_value"]: r for r in up_to_date(spark, source, target, partition_col, schema)}
    report = [(layer, r["partition_value"], r["rows"], current.get(r["partition_value"], r)["rows"],
               r["files"], current.get(r["partition_value"], r)["files"]) for r in days]
    return spark.createDataFrame(report, "layer string, partition_value string, rows_before long, rows_after long, "
                                         "files_before long, files_after long")


def up_to_date(spark: SparkSession, source: str, target: str, partition_col: str, schema: StructType) -> list:
    """The copies that hold as many rows as the sink's files have now, in fewer files:
    (partition_value, rows, files, digest)."""
    copies = _copies(spark, target, partition_col, schema)
    if copies is None:
        return []
    now = _state(_closed(spark, source, partition_col, schema), partition_col)
    made = _state(copies, partition_col, COPY).drop("digest", "bytes").withColumnRenamed(COPY, "digest")
    fewer = made.join(now.withColumnRenamed("files", "_files"), ["partition_value", "digest", "rows"]).filter("files < _files")
    return fewer.select("partition_value", "rows", "files", "digest").collect()


def publish(spark: SparkSession, table: str, source: str, target: str, partition_col: str, schema: StructType) -> None:
    """Points every closed date of the catalog table at its copy if that is up to date,
    else at the sink."""
    copies = {r["partition_value"]: r["digest"] for r in up_to_date(spark, source, target, partition_col, schema)}
    if not path_exists(spark, target):
        return
    known = spark.read.parquet(target).select(F.col(partition_col).cast("string")).distinct().collect()
    for (day,) in known:
        place = os.path.join(source, f"{partition_col}={day}")
        if day in copies:
            place = os.path.join(target, f"{partition_col}={day}", f"{COPY}={copies[day]}")
        spark.sql(f"ALTER TABLE {table} PARTITION (`{partition_col}` = '{day}') SET LOCATION '{place}'")
    spark.catalog.refreshTable(table)
