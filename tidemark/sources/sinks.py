"""Writers for the lake's layers.

Streams append to date-partitioned tables with their own checkpoints; batch
rebuilds replace only the date partitions they cover (dynamic partition
overwrite), so rerunning a backfill is idempotent and leaves other dates alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import utc_date

DEFAULT_FORMAT = "parquet"
OPEN_FILES = 16


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    trigger: dict | None = None,
    fmt: str = DEFAULT_FORMAT,
    query_name: str | None = None,
) -> StreamingQuery:
    """Starts an append-only streaming write of ``df`` to ``path``.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "5 seconds"}`` for a live feed or
    ``{"availableNow": True}`` to drain what is there and stop. The checkpoint
    makes a restart resume exactly where the last committed batch ended.
    """
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = DEFAULT_FORMAT) -> None:
    """Writes ``df`` replacing exactly the partitions it holds rows for.

    A task keeps a file open for each of up to ``OPEN_FILES`` partitions, so it need
    not hold its rows in memory to sort them by partition.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, str(OPEN_FILES))
    try:
        (
            df.write.format(fmt)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .save(path)
        )
    finally:
        conf.set(setting, before)


def overwrite_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Full overwrite, as the marts are rebuilt on every refresh."""
    df.write.format(fmt).mode("overwrite").save(path)


def write_quarantine(df: DataFrame, path: str, time_col: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Writes rejected or rule-breaking rows as a quarantine table, partitioned
    by the UTC date of ``time_col`` (``quarantine_date``); a rerun replaces the
    dates it covers, so the table never holds a row twice."""
    dated = df.withColumn("quarantine_date", utc_date(F.col(time_col)))
    replace_partitions(dated, path, ["quarantine_date"], fmt)
