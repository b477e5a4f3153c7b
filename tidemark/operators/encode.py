"""Clean ticks back into keyed JSON messages in the wire shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import wire_time


def encode_messages(ticks: DataFrame, key: str = "symbol") -> DataFrame:
    """One (key, value) message per tick: the key column as UTF-8 bytes and a
    JSON object of the nine wire fields, event_time written with all six
    fraction digits in UTC. Null fields are left out of the JSON. Reading the
    value back with the tick parser gives the same nine fields."""
    payload = F.to_json(
        F.struct(
            "symbol", "exchange", "sector", "ltp", "bid", "ask", "volume", "side",
            wire_time(F.col("event_time")).alias("event_time"),
        ),
        {"ignoreNullFields": "true"},
    )
    # Spark quotes numbers such as NaN; the wire shape has them bare.
    payload = F.regexp_replace(payload, r'"(ltp|bid|ask)":"(NaN|-?Infinity)"', '"$1":$2')
    return ticks.select(F.col(key).cast("binary").alias("key"), payload.cast("binary").alias("value"))


def publish(messages: DataFrame, fmt: str, path: str | None = None, options: dict | None = None) -> None:
    """Writes encoded messages to a message-log or file sink. For Kafka pass
    ``fmt="kafka"`` with ``kafka.bootstrap.servers`` and ``topic``."""
    writer = messages.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)
