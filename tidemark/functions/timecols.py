"""Event-time parsing and formatting.

Producers stamp ticks with ISO-8601 date-times. Some carry a UTC offset
(``+00:00``, ``+05:30``, ``Z``), some carry none, and some carry text that is no
date-time at all (``dd/mm/yyyy`` strings, epoch seconds, free text). Only the
ISO-8601 shape is accepted: an offset shifts the value to UTC, a missing offset
means UTC, anything else becomes null instead of failing the job.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 calendar date-time with seconds, optional fraction and optional offset.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

# Wire format of event_time as producers write it: UTC with all six fraction digits.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; null for any other text.

    A value without an offset gets ``Z`` appended, so the result never depends
    on the session time zone.
    """
    explicit = F.when(text.rlike(HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATE_TIME), explicit.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone is."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def wire_time(ts: Column) -> Column:
    """A timestamp written as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` in UTC."""
    shifted = F.to_utc_timestamp(ts, F.current_timezone())
    return F.concat(F.date_format(shifted, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


_UNIT_SECONDS = {"second": 1.0, "minute": 60.0, "hour": 3600.0, "day": 86400.0}


def interval_seconds(width: str) -> float:
    """Length in seconds of an interval written like ``"5 seconds"``."""
    m = re.fullmatch(r"\s*([0-9]+(?:\.[0-9]+)?)\s*(second|minute|hour|day)s?\s*", width.lower())
    if not m:
        raise ValueError(f"unsupported interval: {width!r}")
    return float(m.group(1)) * _UNIT_SECONDS[m.group(2)]
