"""The report clock and look-back slices.

Dashboards and checks look back from a clock (``as_of``) that is passed in,
never read from the wall, so a report can be rerun for any moment.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_date


def as_of_literal(as_of: str | datetime | None) -> Column:
    """A timestamp literal for ``as_of``; naive values are UTC; None is now."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return F.lit(as_of).cast("timestamp")


def cutoff(as_of: str | datetime | None, interval: str) -> Column:
    """``as_of`` minus an interval such as ``"60 minutes"``."""
    return as_of_literal(as_of) - F.expr(f"INTERVAL {interval}")


def lookback(
    df: DataFrame,
    time_col: str,
    interval: str,
    as_of: str | datetime | None = None,
    inclusive: bool = False,
    date_col: str | None = None,
) -> DataFrame:
    """Rows with ``time_col`` later than ``as_of - interval`` (or equal, when
    ``inclusive``), with no upper bound.

    When the table is partitioned by a date derived from ``time_col``, pass it
    as ``date_col``: the added date bound lets Spark skip older partitions,
    which a timestamp filter alone cannot do.
    """
    start = cutoff(as_of, interval)
    cond = (F.col(time_col) >= start) if inclusive else (F.col(time_col) > start)
    if date_col:
        cond = cond & (F.col(date_col) >= utc_date(start))
    return df.filter(cond)
