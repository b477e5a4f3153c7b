"""Balanced shards by longest-processing-time scheduling."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import stored

BUNDLES = 8192  # small groups are scheduled together, in so many bundles
LARGE_SHARE = 64  # a group above 1/64 of a shard's share is scheduled alone
RUNS = 256  # runs of rows that are numbered independently in each shard


def longest_first(sizes: list[tuple[object, int]], shards: int) -> dict:
    """Give each piece, largest first, to the shard with the least so far."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for piece, size in sorted(sizes, key=lambda p: (-p[1], str(p[0]))):
        load, shard = heapq.heappop(loads)
        placed[piece] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes,
    equal texts always into the same one.

    Takes doc_id and text; other columns are ignored. Returns one row per row:
    doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law (``bytes``),
    shard, slot (numbers the rows of a shard from 0 without gaps) and
    grown_shard (null: this law gives no promise about another shard count).
    A null text counts as an empty one. An empty table gives an empty result.

    Groups of equal texts are summed before they are scheduled. Those large
    enough to matter alone number at most ``shards * LARGE_SHARE``; the others
    are bundled by hash, so the heap sees a bounded number of pieces at any
    size of input.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("same"),
    ), "sizes")
    bundle = F.pmod(F.xxhash64("same"), F.lit(BUNDLES)).cast("int")
    groups = stored(rows.groupBy("same").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = groups.filter(F.col("size") > total / (shards * LARGE_SHARE))
    small = groups.filter(F.col("size") <= total / (shards * LARGE_SHARE)).groupBy(bundle.alias("bundle")).agg(F.sum("size"))
    pieces = [(bytes(k), n) for k, n in large.collect()] + [(k, n) for k, n in small.collect()]
    placed = longest_first(pieces, shards)
    spark = docs.sparkSession
    alone = spark.createDataFrame([(k, s) for k, s in placed.items() if isinstance(k, bytes)], "same binary, alone int")
    bundled = spark.createDataFrame([(k, s) for k, s in placed.items() if isinstance(k, int)], "bundle int, bundled int")
    rows = rows.withColumn("bundle", bundle).join(F.broadcast(alone), "same", "left").join(F.broadcast(bundled), "bundle", "left")
    rows = rows.select(
        "doc_id", "size", "text_crc32", F.coalesce("alone", "bundled").alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(RUNS)).alias("run"),
    )
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("shard", "run").agg(F.count("*").alias("n"))
    runs = runs.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id")) - 1
    return rows.withColumn("place", place).join(F.broadcast(runs), ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("start") + F.col("place")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
