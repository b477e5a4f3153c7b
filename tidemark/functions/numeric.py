"""Money and ratio arithmetic.

Prices and trade values are stored as doubles rounded to cents (or to four
places for spreads). Summing doubles gives results that depend on the order of
the rows, and so on partitioning. ``exact_sum`` sums the rounded values as
decimals instead, at every number of rows; a NaN, an infinity or a senselessly large
value still makes the sum what a sum of doubles would be, and stops no job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


# Decimals hold 38 digits. Values of up to 30 digits are summed in them, which leaves
# room for a hundred million values of that size.
_DIGITS = 30


def _even(total: Column) -> Column:
    """A double to twelve digits, which hides the order in which it was added up."""
    odd = F.isnan(total) | (F.abs(total) == float("inf"))
    return F.when(odd, total).otherwise(F.format_string("%.11e", total).cast("double"))


def exact_sum(value: Column, scale: int) -> Column:
    """Aggregate: sum of doubles that carry at most ``scale`` decimals, as a double.

    Nulls are skipped and an all-null group gives null. A group that holds NaN, an
    infinity or a value too large for decimals gets the sum of its doubles, to
    twelve digits.
    """
    special = F.isnan(value) | (F.abs(value) >= 10.0 ** (_DIGITS - scale))
    exact = F.sum(F.when(~special, value).cast(f"decimal(38,{scale})")).cast("double")
    return F.when(F.bool_or(special), _even(F.sum(F.when(special, value)) + F.coalesce(exact, F.lit(0.0)))).otherwise(exact)


def exact_mean(value: Column, scale: int) -> Column:
    """Aggregate: mean of doubles that carry at most ``scale`` decimals."""
    return exact_sum(value, scale) / F.count(value)


def ratio_pct(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100``; null when the denominator is 0 or null."""
    return numerator / F.nullif(denominator, F.lit(0.0)) * 100.0


def percent_change(new: Column, old: Column) -> Column:
    """Percent change from ``old`` to ``new``; null when ``old`` is 0 or null."""
    return ratio_pct(new - old, old)
