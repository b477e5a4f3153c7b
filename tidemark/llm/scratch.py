"""Intermediate tables that cut lineage, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    A lost executor then costs only the current step. Hadoop removes the folder
    when the application ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jpath)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_share(key: Column, share: float) -> Column:
    """True for the given share of all keys, however small, by their 64-bit hash."""
    return F.xxhash64(key) < int(share * 2**64) - 2**63


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables in ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")
