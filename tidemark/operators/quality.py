"""Data-quality rules on the clean ticks and the marts.

A rule counts violating rows; a report has one row per rule with ``observed``
(the count) and ``passed``. All rules of one table are fused into a single
aggregation, so a report costs one scan however many rules it holds, and the
report is turned into rows with ``unpivot``.

Not-null rules count nulls; every other rule skips nulls, and NaN breaks no
range rule. Text is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.clock import as_of_literal, lookback
from tidemark.operators import rules

KNOWN_SIDES = ["BUY", "SELL"]
KNOWN_EXCHANGES = ["NSE", "BSE"]

# Columns the expectation suite requires, in the order they are reported.
REQUIRED_COLUMNS = ["symbol", "ltp", "bid", "ask", "volume", "event_time", "spread"]

_LISTED = "_listed"


def _breaks(cond: Column) -> Column:
    """A violation test that is false, not null, when an input is null."""
    return F.coalesce(cond, F.lit(False))


def _not_nan(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.isnan(F.col(c))
    return cond


def suite_row_rules() -> list[tuple[str, list[str], Column]]:
    """The eleven row rules of the tick suite: (name, columns used, violation)."""
    return [
        ("symbol_not_null", ["symbol"], F.col("symbol").isNull()),
        ("ltp_not_null", ["ltp"], F.col("ltp").isNull()),
        ("event_time_not_null", ["event_time"], F.col("event_time").isNull()),
        ("ltp_positive", ["ltp"], _breaks(_not_nan("ltp") & (F.col("ltp") <= 0))),
        ("bid_positive", ["bid"], _breaks(_not_nan("bid") & (F.col("bid") <= 0))),
        ("volume_at_least_1", ["volume"], _breaks(F.col("volume") < 1)),
        ("spread_non_negative", ["spread"], _breaks(_not_nan("spread") & (F.col("spread") < 0))),
        ("side_known", ["side"], _breaks(~F.col("side").isin(KNOWN_SIDES))),
        ("symbol_known", ["symbol"], _breaks(F.col("symbol").isNotNull() & F.col(_LISTED).isNull())),
        ("exchange_known", ["exchange"], _breaks(~F.col("exchange").isin(KNOWN_EXCHANGES))),
        ("ask_ge_bid", ["ask", "bid"], _breaks(_not_nan("ask", "bid") & (F.col("ask") < F.col("bid")))),
    ]


def with_listed_flag(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Adds ``_listed`` (true or null): whether the tick's symbol is listed."""
    listed = instruments.select("symbol").distinct().withColumn(_LISTED, F.lit(True))
    return ticks.join(listed, "symbol", "left")


def rule_report(ticks: DataFrame, instruments: DataFrame, skip_empty: bool) -> DataFrame:
    """All eighteen suite rules over ``ticks``, in one aggregation.

    Column presence is checked first, on the schema; a row rule whose columns
    are missing is left out. With ``skip_empty`` an empty input gives no rows
    (the suite's no-data outcome); otherwise every count is 0.
    """
    columns = ticks.columns
    presence = [F.lit(0 if c in columns else 1).alias(f"has_{c}") for c in REQUIRED_COLUMNS]
    rules = [(name, expr) for name, used, expr in suite_row_rules() if all(c in columns for c in used)]
    flagged = with_listed_flag(ticks, instruments) if "symbol" in columns else ticks
    counts = flagged.agg(*presence, *[F.count_if(expr).alias(name) for name, expr in rules],
                         F.count(F.lit(1)).alias("_rows"))
    if skip_empty:
        counts = counts.filter(F.col("_rows") > 0)
    names = [f"has_{c}" for c in REQUIRED_COLUMNS] + [n for n, _ in rules]
    long = counts.select(*[F.col(n).cast("bigint").alias(n) for n in names]).unpivot([], names, "rule", "observed")
    return long.select("rule", "observed", (F.col("observed") == 0).alias("passed"))


def tick_suite(ticks: DataFrame, instruments: DataFrame, as_of=None, interval: str = "60 minutes") -> DataFrame:
    """The expectation suite over the last ``interval`` before ``as_of``
    (inclusive cutoff, no upper bound). An empty slice gives no rows."""
    recent = lookback(ticks, "event_time", interval, as_of, inclusive=True, date_col="event_date")
    return rule_report(recent, instruments, skip_empty=True)


def tick_rules_full(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """The suite's rules over every tick, nulls in event_time included."""
    return rule_report(ticks, instruments, skip_empty=False)


def suite_exit_code(report_rows: list) -> int:
    """0 when every rule passed, 1 when any failed, 2 for an empty slice."""
    if not report_rows:
        return 2
    return 0 if all(r["passed"] for r in report_rows) else 1


def tick_rule_violations(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every tick that breaks a row rule, once per rule it breaks, in one scan."""
    flagged = with_listed_flag(ticks, instruments)
    names = F.array(*[F.when(expr, F.lit(name)) for name, _, expr in suite_row_rules()])
    broken = flagged.withColumn("rule", F.explode(F.filter(names, lambda n: n.isNotNull())))
    return broken.select(
        "rule", "symbol", "event_time", "ltp", "volume", "exchange", "sector", "bid", "ask", "side", "spread"
    )


def violation_report(violations: DataFrame) -> DataFrame:
    """The row rules with the number of ticks in ``violations`` that break each:
    the same figures as ``tick_rules_full``, without another look at the ticks."""
    names = [name for name, _, _ in suite_row_rules()]
    counts = violations.agg(*[F.count_if(F.col("rule") == name).alias(name) for name in names])
    return counts.unpivot([], names, "rule", "observed").withColumn("passed", F.col("observed") == 0)


def tick_gate(ticks: DataFrame, as_of=None, freshness: str = "60 minutes") -> DataFrame:
    """Freshness plus four violation counts over the whole clean tick table.

    ``rows_present`` passes when some tick is later than ``as_of - freshness``;
    the others pass when nothing violates them.
    """
    start = as_of_literal(as_of) - F.expr(f"INTERVAL {freshness}")
    counts = ticks.agg(
        F.count_if(F.col("event_time") > start).alias("rows_present"),
        F.count_if(F.col("symbol").isNull()).alias("no_null_symbol"),
        F.count_if(_breaks(F.col("ltp") <= 0)).alias("no_nonpositive_ltp"),
        F.count_if(_breaks(_not_nan("ask", "bid") & (F.col("ask") < F.col("bid")))).alias("ask_ge_bid"),
        F.count_if(_breaks(~F.col("exchange").isin(KNOWN_EXCHANGES))).alias("known_exchanges"),
    )
    long = counts.unpivot([], ["rows_present", "no_null_symbol", "no_nonpositive_ltp", "ask_ge_bid", "known_exchanges"],
                          "rule", "observed")
    passed = F.when(F.col("rule") == "rows_present", F.col("observed") > 0).otherwise(F.col("observed") == 0)
    return long.select("rule", F.col("observed").cast("bigint").alias("observed"), passed.alias("passed"))


class GateFailed(RuntimeError):
    """Raised when a quality gate has failing rules."""


def enforce(report: DataFrame) -> list:
    """Collects a (small) rule report and raises naming every failed rule."""
    rows = report.collect()
    failed = [r["rule"] for r in rows if not r["passed"]]
    if failed:
        raise GateFailed(f"quality gate failed: {', '.join(failed)}")
    return rows


def _model_report(model: str, df: DataFrame, checks: list) -> DataFrame:
    return rules.report(df, checks).select(F.lit(model).alias("model"), "rule", "observed", "passed")


def model_tests(ticks: DataFrame, daily: DataFrame, sectors: DataFrame, volatility: DataFrame) -> DataFrame:
    """The nine data tests on the clean ticks and the three marts, as one report.

    Each table's rules run in one aggregation; the uniqueness test counts the
    (event_date, symbol) keys held by more than one daily row.
    """
    daily_unique = rules.unique(daily, ["event_date", "symbol"], "event_date_symbol_unique").select(
        F.lit("mart_symbol_daily").alias("model"), "rule", "observed", "passed"
    )
    return (
        _model_report("silver", ticks, [rules.not_null("symbol"), rules.not_null("ltp")])
        .unionByName(_model_report("mart_symbol_daily", daily, [
            rules.not_null("symbol"), rules.not_null("event_date"), rules.not_null("day_close"),
            rules.in_range("day_volume", 0, name="day_volume_non_negative"),
        ]))
        .unionByName(daily_unique)
        .unionByName(_model_report("mart_sector_performance", sectors, [rules.not_null("sector")]))
        .unionByName(_model_report("mart_symbol_volatility", volatility, [rules.not_null("symbol")]))
    )


def daily_key_duplicates(daily: DataFrame) -> DataFrame:
    """The (event_date, symbol) pairs with more than one daily row, with the
    exchanges and sectors seen (each list bounded by the distinct labels)."""
    return (
        daily.groupBy("event_date", "symbol")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("exchange")).alias("exchanges"),
            F.array_sort(F.collect_set("sector")).alias("sectors"),
        )
        .filter(F.col("rows") > 1)
    )
