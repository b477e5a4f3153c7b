"""Reusable data-quality rules and the one-scan report that evaluates them.

A rule is a name and an aggregate that counts violating rows (or, for
freshness, qualifying rows). ``report`` evaluates any number of rules in a
single aggregation over the table and returns one row per rule with
``observed`` and ``passed``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``observed`` is the aggregate; the rule passes when ``observed``
    equals zero, or is above zero when ``passes_when_positive``."""

    name: str
    observed: Column
    passes_when_positive: bool = False


def _breaks(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def not_null(col: str, name: str | None = None) -> Rule:
    """No nulls in ``col``."""
    return Rule(name or f"{col}_not_null", F.count_if(F.col(col).isNull()))


def in_range(col: str, minimum: float, strict: bool = False, name: str | None = None) -> Rule:
    """``col`` above ``minimum`` (or at least it); nulls and NaN are skipped."""
    c = F.col(col)
    low = (c <= minimum) if strict else (c < minimum)
    return Rule(name or f"{col}_in_range", _breaks(~F.isnan(c) & low))


def in_set(col: str, values: list, name: str | None = None) -> Rule:
    """``col`` is one of ``values`` (exact match); nulls are skipped."""
    return Rule(name or f"{col}_known", _breaks(~F.col(col).isin(values)))


def holds(name: str, predicate: Column) -> Rule:
    """A cross-column condition; rows where it is null are skipped."""
    return Rule(name, _breaks(~predicate))


def fresh(time_col: str, start: Column, name: str = "rows_present") -> Rule:
    """At least one row with ``time_col`` later than ``start``."""
    return Rule(name, F.count_if(F.col(time_col) > start), passes_when_positive=True)


def has_column(df: DataFrame, col: str) -> Rule:
    """``col`` exists in ``df`` (checked on the schema, no data read)."""
    return Rule(f"has_{col}", F.lit(0 if col in df.columns else 1))


def unique_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keys of ``cols`` held by more than one row, with their row counts."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def unique(df: DataFrame, cols: list[str], name: str | None = None) -> DataFrame:
    """One-row report: how many keys of ``cols`` repeat."""
    counted = unique_violations(df, cols).agg(F.count(F.lit(1)).alias("observed"))
    return counted.select(F.lit(name or "_".join(cols) + "_unique").alias("rule"), "observed",
                          (F.col("observed") == 0).alias("passed"))


def report(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """All ``rules`` over ``df`` in one aggregation; one row per rule."""
    counts = df.agg(*[r.observed.cast("bigint").alias(r.name) for r in rules])
    long = counts.unpivot([], [r.name for r in rules], "rule", "observed")
    positive = [r.name for r in rules if r.passes_when_positive]
    passed = F.when(F.col("rule").isin(positive), F.col("observed") > 0).otherwise(F.col("observed") == 0)
    return long.select("rule", "observed", passed.alias("passed"))
