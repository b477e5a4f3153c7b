"""Checks a stored lake against the raw messages it was built from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.operators.candles import candles
from tidemark.operators.ticks import clean_ticks
from tidemark.schemas import CANDLE_KEY, CANDLE_SCHEMA, SILVER_SCHEMA, TICK_KEY
from tidemark.session import fresh_dir, use_utc
from tidemark.streaming.medallion import LakePaths

FAULTS = ["missing", "foreign", "repeated", "altered"]
TOLERANCE = 1e-9  # relative difference of doubles that counts as equal


def _same(a: Column, b: Column, is_double: bool) -> Column:
    if not is_double:
        return a.eqNullSafe(b)
    finite = (F.abs(a) < float("inf")) & (F.abs(b) < float("inf"))
    near = F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(finite & near, F.lit(False))


def faulty_keys(expected: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that are missing, foreign, repeated or altered in ``stored``: the key, its
    date and a count per kind of fault. Nulls are equal, and so are NaNs.

    Both tables meet in one grouping. Of a key's stored rows only the smallest and
    largest value per column are kept, so a key repeated any number of times stays small.
    """
    others = [f for f in expected.schema.fields if f.name not in keys]
    ours = F.col("is_stored")
    rows = expected.withColumn("is_stored", F.lit(False)).unionByName(stored.withColumn("is_stored", F.lit(True)))
    figures = []
    for f in others:
        value = F.when(ours, F.col(f.name))
        figures += [F.max(F.when(~ours, F.col(f.name))).alias(f"{f.name}_due"), F.min(value).alias(f"{f.name}_min"),
                    F.max(value).alias(f"{f.name}_max"), F.count(value).alias(f"{f.name}_n")]
    found = rows.groupBy(*keys).agg(F.count_if(~ours).alias("due"), F.count_if(ours).alias("held"), *figures)
    changed = F.lit(False)
    for f in others:
        due, low, high, n = (F.col(f"{f.name}_{part}") for part in ("due", "min", "max", "n"))
        double = isinstance(f.dataType, DoubleType)
        alike = _same(due, low, double) & _same(due, high, double) & n.isin(0, F.col("held"))
        changed = changed | ~alike
    date = [] if "event_date" in keys else [F.coalesce("event_date_due", "event_date_min").alias("event_date")]
    count = lambda condition: F.when(condition, 1).otherwise(0).cast("long")
    due, held = F.col("due") > 0, F.col("held") > 0
    return found.select(
        *keys, *date, count(due & ~held).alias("missing"), count(held & ~due).alias("foreign"),
        F.greatest(F.col("held") - 1, F.lit(0)).alias("repeated"), count(due & held & changed).alias("altered"),
    ).filter(" or ".join(f"{fault} > 0" for fault in FAULTS))


def audit_lake(spark: SparkSession, log: DataFrame, paths: LakePaths) -> DataFrame:
    """Compares the stored clean ticks and candles with those that ``log`` gives.

    Returns per layer and date the rows expected and stored, and how many are missing,
    foreign, repeated or altered. The faulty keys themselves are written as a table per
    layer into a new ``audit`` folder below the session's shared folder. The lake is only
    read.
    """
    use_utc(spark)
    root = fresh_dir(spark, "audit")
    clean_ticks(log).write.parquet(f"{root}/expected/silver")
    ticks = spark.read.schema(SILVER_SCHEMA).parquet(f"{root}/expected/silver")
    candles(ticks).write.parquet(f"{root}/expected/gold")
    counts = None
    for layer, schema, keys in (("silver", SILVER_SCHEMA, TICK_KEY), ("gold", CANDLE_SCHEMA, CANDLE_KEY)):
        expected = spark.read.schema(schema).parquet(f"{root}/expected/{layer}")
        stored = spark.read.schema(schema).parquet(paths.table(layer)).select(*schema.names)
        faulty_keys(expected, stored, keys).write.parquet(f"{root}/faults/{layer}")
        faults = spark.read.parquet(f"{root}/faults/{layer}")
        for rows, names in ((expected, ["expected"]), (stored, ["stored"]), (faults, FAULTS)):
            part = rows.groupBy("event_date").agg(*[F.sum(n if rows is faults else F.lit(1)).alias(n) for n in names])
            part = part.withColumn("layer", F.lit(layer))
            counts = part if counts is None else counts.unionByName(part, allowMissingColumns=True)
    return counts.groupBy("layer", "event_date").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in ["expected", "stored", *FAULTS]])
