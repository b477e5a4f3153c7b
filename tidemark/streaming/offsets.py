"""Starting the clean-tick stream from chosen offsets.

With Kafka the starting offsets go to the source as ``startingOffsets``.
A file drop of the log has no such option, so the same choice is applied
as a filter on (topic, partition, offset). Either way the checkpoint wins on
restart: a query that has committed batches resumes after its last one.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


EARLIEST = -2  # Kafka's mark for a partition's first offset


def kafka_starting_offsets(starting: dict[tuple[str, int], int], partitions: dict[str, int]) -> str:
    """``{(topic, partition): offset}`` as Kafka's ``startingOffsets`` JSON.

    The source wants every partition named, so ``partitions`` gives each topic's
    count; those without an offset start at their earliest one.
    """
    return json.dumps({
        topic: {str(p): starting.get((topic, p), EARLIEST) for p in range(count)} for topic, count in partitions.items()
    })


def at_or_after(starting: dict[tuple[str, int], int]) -> Column:
    """True for messages at or after their partition's starting offset."""
    if not starting:
        return F.lit(True)
    start = F.coalesce(*[
        F.when((F.col("topic") == t) & (F.col("partition") == p), F.lit(o)) for (t, p), o in starting.items()
    ])
    return F.coalesce(F.col("offset") >= start, F.lit(True))


def from_offsets(messages: DataFrame, starting: dict[tuple[str, int], int]) -> DataFrame:
    return messages.filter(at_or_after(starting))
