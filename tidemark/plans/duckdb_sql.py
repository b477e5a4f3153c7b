"""The ingest and reporting rules restated as DuckDB SQL.

These are a second, independent statement of what the Spark jobs compute,
used to check them: DuckDB reads the same Parquet tables, registered as views
named ``feed_messages``, ``instruments`` and ``vendor_bars``. Timestamps come
out as UTC wall-clock values without zone.

Each constant is a complete query named for what it computes; the shared
steps are common table expressions.
"""

from __future__ import annotations

# Non-numeric JSON number spellings the tick parser accepts inside quotes.
_NAN_TEXT = "('NaN')"
_POS_INF_TEXT = "('Infinity', '+Infinity', '+INF')"
_NEG_INF_TEXT = "('-Infinity', '-INF')"

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def _double(field: str) -> str:
    path = f"'$.{field}'"
    return f"""CASE
        WHEN json_type(j, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, {path}) AS DOUBLE)
        WHEN json_type(j, {path}) = 'VARCHAR' AND json_extract_string(j, {path}) IN {_NAN_TEXT} THEN 'NaN'::DOUBLE
        WHEN json_type(j, {path}) = 'VARCHAR' AND json_extract_string(j, {path}) IN {_POS_INF_TEXT} THEN 'Infinity'::DOUBLE
        WHEN json_type(j, {path}) = 'VARCHAR' AND json_extract_string(j, {path}) IN {_NEG_INF_TEXT} THEN '-Infinity'::DOUBLE
    END"""


_PARSED = f"""
msgs AS (
    SELECT topic, "partition", "offset", "timestamp", decode(value) AS payload FROM feed_messages
),
objs AS (
    SELECT *, CASE WHEN COALESCE(json_valid(payload), false) THEN
                   CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS j
    FROM msgs
),
fields AS (
    SELECT topic, "partition", "offset", "timestamp", payload, j IS NOT NULL AS is_object,
           json_extract_string(j, '$.symbol') AS symbol,
           json_extract_string(j, '$.exchange') AS exchange,
           json_extract_string(j, '$.sector') AS sector,
           {_double("ltp")} AS ltp,
           {_double("bid")} AS bid,
           {_double("ask")} AS ask,
           CASE WHEN json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(j, '$.volume') AS BIGINT) END AS volume,
           json_extract_string(j, '$.side') AS side,
           json_extract_string(j, '$.event_time') AS event_time_text
    FROM objs
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(event_time_text, '{_ISO}') THEN
               timezone('UTC', CAST(CASE WHEN regexp_matches(event_time_text, '{_OFFSET}') THEN event_time_text
                                         ELSE event_time_text || 'Z' END AS TIMESTAMPTZ))
           END AS event_time
    FROM fields
),
classified AS (
    SELECT *,
           CASE WHEN NOT is_object THEN 'not_json'
                WHEN symbol IS NULL THEN 'no_symbol'
                WHEN COALESCE(ltp <= 0, true) THEN 'bad_ltp'
                WHEN COALESCE(bid <= 0, true) THEN 'bad_bid'
                WHEN COALESCE(ask < bid, true) THEN 'crossed_quote'
           END AS reason
    FROM parsed
),
valid AS (
    SELECT symbol, exchange, sector, ltp, bid, ask, volume, side, event_time,
           round(ask - bid, 4) AS spread,
           round(ltp * volume, 2) AS trade_value,
           CAST(event_time AS DATE) AS event_date,
           "timestamp", "partition", "offset"
    FROM classified WHERE reason IS NULL
),
silver AS (
    SELECT symbol, exchange, sector, ltp, bid, ask, volume, side, event_time, spread, trade_value, event_date
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, event_time, ltp, volume
                                        ORDER BY "timestamp", "partition", "offset") AS copy_no
          FROM valid)
    WHERE copy_no = 1
)"""


def _exact_sum(col: str, scale: int) -> str:
    """Sum of decimals taken from the doubles' shortest text, as Spark converts them."""
    exact = f"CAST(CAST(CASE WHEN isfinite({col}) THEN {col} END AS VARCHAR) AS DECIMAL(38,{scale}))"
    return f"CASE WHEN bool_or(NOT isfinite({col})) THEN sum({col}) ELSE CAST(sum({exact}) AS DOUBLE) END"


def _candles_cte(name: str, width_us: int) -> str:
    return f"""
{name} AS (
    SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {width_us}) AS window_end,
           symbol, exchange, sector,
           arg_min(ltp, struct_pack(t := event_time, p := ltp)) AS open,
           max(ltp) AS high, min(ltp) AS low,
           arg_max(ltp, struct_pack(t := event_time, p := ltp)) AS close,
           CAST(sum(volume) AS BIGINT) AS volume,
           {_exact_sum("trade_value", 2)} AS turnover,
           count(*) AS tick_count,
           ({_exact_sum("spread", 4)}) / count(spread) AS avg_spread,
           CAST(make_timestamp(ws) AS DATE) AS event_date
    FROM (SELECT *, floor(epoch_us(event_time) / {width_us})::BIGINT * {width_us} AS ws
          FROM silver WHERE event_time IS NOT NULL)
    GROUP BY ws, symbol, exchange, sector
)"""


_CANDLES = _candles_cte("candles", 60_000_000)

_DAILY = f"""
daily AS (
    SELECT event_date, symbol, exchange, sector,
           min(low) AS day_low, max(high) AS day_high,
           arg_min(open, window_start) AS day_open,
           arg_max(close, window_start) AS day_close,
           CAST(sum(volume) AS BIGINT) AS day_volume,
           {_exact_sum("turnover", 2)} AS day_turnover,
           CAST(sum(tick_count) AS BIGINT) AS day_ticks,
           avg(avg_spread) AS avg_spread
    FROM candles
    GROUP BY event_date, symbol, exchange, sector
)"""

_SECTOR_FIGURES = f"""
sector_figures AS (
    SELECT event_date, sector,
           count(DISTINCT symbol) AS num_symbols,
           {_exact_sum("day_turnover", 2)} AS sector_turnover,
           CAST(sum(day_volume) AS BIGINT) AS sector_volume,
           avg(((day_close - day_open) / nullif(day_open, 0) * 100.0)) AS avg_pct_change,
           avg(avg_spread) AS avg_spread
    FROM daily
    GROUP BY event_date, sector
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


CLEAN_TICKS = _with(_PARSED) + "\nSELECT * FROM silver"

STAGED_TICKS = _with(_PARSED) + """
SELECT symbol, exchange, sector, ltp, bid, ask, volume, spread, trade_value, side, event_time, event_date
FROM silver WHERE ltp > 0 AND ask >= bid"""

REJECTED_MESSAGES = _with(_PARSED) + """
SELECT topic, "partition", "offset", reason, payload, timezone('UTC', "timestamp") AS kafka_ingest_time
FROM classified WHERE reason IS NOT NULL"""

INGEST_FUNNEL = _with(_PARSED) + """
SELECT (SELECT count(*) FROM classified) AS messages,
       (SELECT count(*) FROM classified WHERE reason = 'not_json') AS not_json,
       (SELECT count(*) FROM classified WHERE reason IS NOT NULL AND reason <> 'not_json') AS invalid,
       (SELECT count(*) FROM valid) AS valid,
       (SELECT count(*) FROM valid) - (SELECT count(*) FROM silver) AS duplicates,
       (SELECT count(*) FROM silver) AS ticks"""

ONE_MINUTE_CANDLES = _with(_PARSED, _CANDLES) + "\nSELECT * FROM candles"

FIVE_MINUTE_CANDLES = _with(_PARSED, _candles_cte("candles", 300_000_000)) + "\nSELECT * FROM candles"

SYMBOL_DAILY = _with(_PARSED, _CANDLES, _DAILY) + "\nSELECT * FROM daily"

SECTOR_PERFORMANCE = _with(_PARSED, _CANDLES, _DAILY, _SECTOR_FIGURES) + """
SELECT * FROM sector_figures WHERE event_date = (SELECT max(event_date) FROM daily)"""

SECTOR_PERFORMANCE_HISTORY = _with(_PARSED, _CANDLES, _DAILY, _SECTOR_FIGURES) + "\nSELECT * FROM sector_figures"

DAILY_VWAP = _with(_PARSED, _CANDLES, _DAILY) + """
SELECT event_date, symbol, exchange, sector, day_turnover / nullif(day_volume, 0) AS vwap, day_volume FROM daily"""

SYMBOL_VOLATILITY = _with(_PARSED, _CANDLES) + f"""
SELECT event_date, symbol, sector, count(*) AS minutes_traded,
       avg(((high - low) / nullif(low, 0) * 100.0)) AS avg_minute_range_pct,
       CASE WHEN bool_or(isnan(((close - open) / nullif(open, 0) * 100.0))) THEN 'NaN'::DOUBLE ELSE stddev_pop(((close - open) / nullif(open, 0) * 100.0)) END AS return_volatility_pct,
       max(high) AS high, min(low) AS low, CAST(sum(volume) AS BIGINT) AS volume
FROM candles GROUP BY event_date, symbol, sector"""

RECENT_TICK_COUNT = _with(_PARSED) + """
SELECT count(*) AS ticks FROM silver WHERE event_time > TIMESTAMP '2025-03-14 09:55:00'"""

ACTIVE_SYMBOLS = _with(_PARSED) + """
SELECT count(DISTINCT symbol) AS symbols FROM silver WHERE event_time > TIMESTAMP '2025-03-14 09:55:00'"""

SECTOR_TURNOVER_RECENT = _with(_PARSED, _CANDLES) + f"""
SELECT sector, {_exact_sum("turnover", 2)} AS turnover FROM candles
WHERE window_start > TIMESTAMP '2025-03-14 09:58:00' GROUP BY sector"""

CLOSE_SERIES_WATCHLIST = _with(_PARSED, _CANDLES) + """
SELECT window_start AS time, symbol AS metric, close AS value FROM candles
WHERE window_start > TIMESTAMP '2025-03-14 09:00:00'
  AND symbol IN ('MKTIDX50', 'TUTRIPRE', 'MARFYSA', 'PREFY', 'TRIFY')"""

LATEST_CANDLES = _with(_PARSED, _CANDLES) + """
SELECT * FROM candles
ORDER BY window_start DESC, symbol ASC NULLS FIRST, exchange ASC NULLS FIRST, sector ASC NULLS FIRST LIMIT 100"""

LAST_PRICE_PER_SYMBOL = _with(_PARSED) + """
SELECT symbol, newest.t AS event_time, newest.ltp, newest.bid, newest.ask, newest.exchange, newest.sector
FROM (SELECT symbol, arg_max(struct_pack(t := event_time, ltp := ltp, bid := bid, ask := ask,
                                         exchange := exchange, sector := sector),
                             struct_pack(t := event_time, l := ltp, v := volume)) AS newest
      FROM silver WHERE event_time IS NOT NULL GROUP BY symbol)"""

TICK_GATE = _with(_PARSED) + """
SELECT rule, observed, CASE WHEN rule = 'rows_present' THEN observed > 0 ELSE observed = 0 END AS passed
FROM (
    SELECT 'rows_present' AS rule, count(*) FILTER (WHERE event_time > TIMESTAMP '2025-03-14 09:00:00') AS observed
    FROM silver
    UNION ALL SELECT 'no_null_symbol', count(*) FILTER (WHERE symbol IS NULL) FROM silver
    UNION ALL SELECT 'no_nonpositive_ltp', count(*) FILTER (WHERE ltp <= 0) FROM silver
    UNION ALL SELECT 'ask_ge_bid', count(*) FILTER (WHERE NOT isnan(ask) AND NOT isnan(bid) AND ask < bid) FROM silver
    UNION ALL SELECT 'known_exchanges', count(*) FILTER (WHERE exchange NOT IN ('NSE', 'BSE')) FROM silver
)"""

UNKNOWN_SYMBOL_TICKS = _with(_PARSED) + """
SELECT symbol, count(*) AS ticks, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM silver WHERE symbol NOT IN (SELECT symbol FROM instruments) GROUP BY symbol"""

INSTRUMENT_MISMATCHES = _with(_PARSED) + """
SELECT s.symbol, s.exchange, s.sector, i.exchange AS listed_exchange, i.sector AS listed_sector, count(*) AS ticks
FROM silver s JOIN instruments i ON s.symbol = i.symbol
WHERE s.exchange IS DISTINCT FROM i.exchange OR s.sector IS DISTINCT FROM i.sector
GROUP BY ALL"""

STALE_SYMBOLS = _with(_PARSED) + """
SELECT i.symbol, i.exchange, i.sector, l.last_event_time
FROM instruments i
LEFT JOIN (SELECT symbol, max(event_time) AS last_event_time FROM silver GROUP BY symbol) l ON i.symbol = l.symbol
WHERE l.last_event_time IS NULL OR l.last_event_time <= TIMESTAMP '2025-03-14 09:00:00'"""

RECONCILE_LAYERS = _with(_PARSED, _CANDLES, _DAILY) + """
, s AS (SELECT event_date, symbol, count(*) AS n, sum(volume) AS v FROM silver
        WHERE event_time IS NOT NULL GROUP BY ALL)
, g AS (SELECT event_date, symbol, sum(tick_count) AS n, sum(volume) AS v FROM candles GROUP BY ALL)
, d AS (SELECT event_date, symbol, sum(day_ticks) AS n, sum(day_volume) AS v FROM daily GROUP BY ALL)
, k AS (SELECT event_date, symbol FROM s UNION SELECT event_date, symbol FROM g UNION SELECT event_date, symbol FROM d)
, t AS (
    SELECT k.event_date, k.symbol,
           CAST(COALESCE(s.n, 0) AS BIGINT) AS silver_ticks, CAST(COALESCE(g.n, 0) AS BIGINT) AS gold_ticks,
           CAST(COALESCE(d.n, 0) AS BIGINT) AS daily_ticks, CAST(COALESCE(s.v, 0) AS BIGINT) AS silver_volume,
           CAST(COALESCE(g.v, 0) AS BIGINT) AS gold_volume, CAST(COALESCE(d.v, 0) AS BIGINT) AS daily_volume
    FROM k
    LEFT JOIN s ON k.event_date = s.event_date AND k.symbol = s.symbol
    LEFT JOIN g ON k.event_date = g.event_date AND k.symbol = g.symbol
    LEFT JOIN d ON k.event_date = d.event_date AND k.symbol = d.symbol)
SELECT *, silver_ticks = gold_ticks AND gold_ticks = daily_ticks
          AND silver_volume = gold_volume AND gold_volume = daily_volume AS matched
FROM t"""

OFFSET_GAPS = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated
FROM feed_messages GROUP BY topic, "partition\""""

INGEST_RATE = """
WITH w AS (
    SELECT floor(epoch_us("timestamp") / 5000000)::BIGINT * 5000000 AS ws, count(*) AS messages
    FROM feed_messages GROUP BY 1
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, messages,
       messages / 5.0 AS rate, CAST(sum(messages) OVER (ORDER BY ws) AS BIGINT) AS running_total
FROM w"""

INGEST_LAG_BY_MINUTE = _with(_PARSED) + """
SELECT make_timestamp(floor(epoch_us("timestamp") / 60000000)::BIGINT * 60000000) AS minute,
       count(*) AS messages,
       CAST(sum(epoch_us("timestamp") - epoch_us(event_time)) AS DOUBLE) / count(*) / 1e6 AS mean_lag_s,
       max(epoch_us("timestamp") - epoch_us(event_time)) / 1e6 AS max_lag_s,
       count(*) FILTER (WHERE epoch_us("timestamp") - epoch_us(event_time) > 30000000) AS late
FROM parsed WHERE event_time IS NOT NULL GROUP BY 1"""

PAYLOAD_FIELD_CENSUS = _with(_PARSED) + """
SELECT field, count(*) AS messages,
       field IN ('symbol', 'exchange', 'sector', 'ltp', 'bid', 'ask', 'volume', 'side', 'event_time') AS known
FROM (SELECT unnest(list_distinct(json_keys(payload))) AS field FROM parsed WHERE is_object)
GROUP BY field"""

REFERENCE_PRICES = """
WITH last_close AS (
    SELECT feed_symbol, arg_max(close, struct_pack(t := bar_time, c := close)) AS last_close
    FROM vendor_bars WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY feed_symbol
)
SELECT i.symbol,
       CASE WHEN l.last_close > 0 THEN l.last_close ELSE i.fallback_price END AS price,
       CASE WHEN l.last_close > 0 THEN 'vendor' ELSE 'fallback' END AS source
FROM instruments i LEFT JOIN last_close l ON i.feed_symbol = l.feed_symbol"""

TAG_INSTRUMENTS = _with(_PARSED) + """
SELECT s.symbol, i.exchange, i.sector, s.ltp, s.bid, s.ask, s.volume, s.side, s.event_time, s.spread,
       s.trade_value, s.event_date
FROM silver s JOIN instruments i ON s.symbol = i.symbol"""

DUPLICATE_TICKS = _with(_PARSED) + """
SELECT event_date, symbol, CAST(sum(n - 1) AS BIGINT) AS removed,
       count(*) FILTER (WHERE variants > 1) AS conflicting
FROM (SELECT symbol, event_time, ltp, volume, CAST(event_time AS DATE) AS event_date, count(*) AS n,
             count(DISTINCT struct_pack(e := exchange, s := sector, b := bid, a := ask, d := side)) AS variants
      FROM valid GROUP BY symbol, event_time, ltp, volume HAVING count(*) > 1)
GROUP BY event_date, symbol"""

FUTURE_DATED_TICKS = _with(_PARSED) + """
SELECT topic, "partition", "offset", symbol, event_time, timezone('UTC', "timestamp") AS kafka_ingest_time,
       (epoch_us(event_time) - epoch_us("timestamp")) / 1e6 AS lead_s, event_time_text
FROM classified
WHERE reason IS NULL AND event_time IS NOT NULL
  AND epoch_us(event_time) - epoch_us("timestamp") > 30000000"""

VENDOR_BAR_GAPS = """
WITH versions AS (
    SELECT feed_symbol, bar_time, count(*) AS copies FROM vendor_bars
    GROUP BY feed_symbol, bar_time, "open", high, low, "close", volume
), minutes AS (
    SELECT feed_symbol, bar_time, sum(copies) AS rows_, count(*) AS versions,
           (epoch_us(bar_time) // 1000000) % 86400 // 60 AS minute_of_day
    FROM versions GROUP BY feed_symbol, bar_time
)
SELECT feed_symbol, CAST(timezone('UTC', bar_time) AS DATE) AS bar_date,
       CAST(sum(rows_) AS BIGINT) AS bars,
       count(*) FILTER (WHERE minute_of_day >= 225 AND minute_of_day < 600) AS minutes,
       375 - count(*) FILTER (WHERE minute_of_day >= 225 AND minute_of_day < 600) AS missing_minutes,
       CAST(COALESCE(sum(rows_) FILTER (WHERE minute_of_day < 225 OR minute_of_day >= 600), 0) AS BIGINT)
           AS outside_session,
       CAST(sum(rows_ - versions) AS BIGINT) AS repeated,
       count(*) FILTER (WHERE versions > 1) AS restated
FROM minutes GROUP BY 1, 2"""

CANDLE_VENDOR_DRIFT = _with(
    _PARSED, "listing AS (SELECT * REPLACE (CAST(NULL AS VARCHAR) AS sector) FROM silver)",
    _CANDLES.replace("FROM silver", "FROM listing"),
) + """
, vendor AS (
    SELECT feed_symbol, timezone('UTC', bar_time) AS minute, max("close") AS vendor_close FROM vendor_bars
    WHERE "close" IS NOT NULL AND NOT isnan("close") GROUP BY 1, 2
)
SELECT c.symbol, c.exchange, c.window_start AS minute, c."close", v.vendor_close,
       (c."close" - v.vendor_close) / nullif(v.vendor_close, 0) * 100.0 AS drift_pct
FROM candles c
JOIN instruments i ON c.symbol = i.symbol AND i.feed_symbol IS NOT NULL
JOIN vendor v ON v.feed_symbol = i.feed_symbol AND v.minute = c.window_start"""

CLOSED_ONE_MINUTE_CANDLES = _with(_PARSED, _CANDLES) + """
SELECT * FROM candles
WHERE window_end <= (SELECT max(event_time) FROM silver) - INTERVAL 1 MINUTE"""

CLOSED_INGEST_RATE = """
WITH w AS (
    SELECT floor(epoch_us("timestamp") / 5000000)::BIGINT * 5000000 AS ws, count(*) AS messages
    FROM feed_messages GROUP BY 1
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, messages,
       messages / 5.0 AS rate
FROM w
WHERE ws + 5000000 <= (SELECT epoch_us(max("timestamp")) FROM feed_messages) - 10000000"""

_ROW_RULES = """
, flagged AS (
    SELECT s.*, s.symbol IN (SELECT symbol FROM instruments) AS listed FROM {ticks} s
), rule_rows AS (
    SELECT 'has_symbol' AS rule, 0 AS observed, 0 AS ord FROM (SELECT 1)
    UNION ALL SELECT 'has_ltp', 0, 1 UNION ALL SELECT 'has_bid', 0, 2 UNION ALL SELECT 'has_ask', 0, 3
    UNION ALL SELECT 'has_volume', 0, 4 UNION ALL SELECT 'has_event_time', 0, 5 UNION ALL SELECT 'has_spread', 0, 6
    UNION ALL SELECT 'symbol_not_null', count(*) FILTER (WHERE symbol IS NULL), 7 FROM flagged
    UNION ALL SELECT 'ltp_not_null', count(*) FILTER (WHERE ltp IS NULL), 8 FROM flagged
    UNION ALL SELECT 'event_time_not_null', count(*) FILTER (WHERE event_time IS NULL), 9 FROM flagged
    UNION ALL SELECT 'ltp_positive', count(*) FILTER (WHERE NOT isnan(ltp) AND ltp <= 0), 10 FROM flagged
    UNION ALL SELECT 'bid_positive', count(*) FILTER (WHERE NOT isnan(bid) AND bid <= 0), 11 FROM flagged
    UNION ALL SELECT 'volume_at_least_1', count(*) FILTER (WHERE volume < 1), 12 FROM flagged
    UNION ALL SELECT 'spread_non_negative', count(*) FILTER (WHERE NOT isnan(spread) AND spread < 0), 13 FROM flagged
    UNION ALL SELECT 'side_known', count(*) FILTER (WHERE side NOT IN ('BUY', 'SELL')), 14 FROM flagged
    UNION ALL SELECT 'symbol_known', count(*) FILTER (WHERE symbol IS NOT NULL AND NOT listed), 15 FROM flagged
    UNION ALL SELECT 'exchange_known', count(*) FILTER (WHERE exchange NOT IN ('NSE', 'BSE')), 16 FROM flagged
    UNION ALL SELECT 'ask_ge_bid', count(*) FILTER (WHERE NOT isnan(ask) AND NOT isnan(bid) AND ask < bid), 17
        FROM flagged
)"""

TICK_RULES_FULL_TABLE = _with(_PARSED) + _ROW_RULES.format(ticks="silver") + """
SELECT rule, CAST(observed AS BIGINT) AS observed, observed = 0 AS passed FROM rule_rows"""

TICK_SUITE_RECENT = _with(_PARSED) + """
, recent AS (SELECT * FROM silver WHERE event_time >= TIMESTAMP '2025-03-14 09:00:00')""" + \
    _ROW_RULES.format(ticks="recent") + """
SELECT rule, CAST(observed AS BIGINT) AS observed, observed = 0 AS passed FROM rule_rows
WHERE (SELECT count(*) FROM recent) > 0"""

TICK_RULE_VIOLATIONS = _with(_PARSED) + """
, flagged AS (SELECT s.*, s.symbol IN (SELECT symbol FROM instruments) AS listed FROM silver s)
, broken AS (
    SELECT 'symbol_not_null' AS rule, * FROM flagged WHERE symbol IS NULL
    UNION ALL SELECT 'ltp_not_null', * FROM flagged WHERE ltp IS NULL
    UNION ALL SELECT 'event_time_not_null', * FROM flagged WHERE event_time IS NULL
    UNION ALL SELECT 'ltp_positive', * FROM flagged WHERE NOT isnan(ltp) AND ltp <= 0
    UNION ALL SELECT 'bid_positive', * FROM flagged WHERE NOT isnan(bid) AND bid <= 0
    UNION ALL SELECT 'volume_at_least_1', * FROM flagged WHERE volume < 1
    UNION ALL SELECT 'spread_non_negative', * FROM flagged WHERE NOT isnan(spread) AND spread < 0
    UNION ALL SELECT 'side_known', * FROM flagged WHERE side NOT IN ('BUY', 'SELL')
    UNION ALL SELECT 'symbol_known', * FROM flagged WHERE symbol IS NOT NULL AND NOT listed
    UNION ALL SELECT 'exchange_known', * FROM flagged WHERE exchange NOT IN ('NSE', 'BSE')
    UNION ALL SELECT 'ask_ge_bid', * FROM flagged WHERE NOT isnan(ask) AND NOT isnan(bid) AND ask < bid
)
SELECT rule, symbol, event_time, ltp, volume, exchange, sector, bid, ask, side, spread FROM broken"""

_MARTS = _with(_PARSED, _CANDLES, _DAILY, _SECTOR_FIGURES) + """
, sectors AS (SELECT * FROM sector_figures WHERE event_date = (SELECT max(event_date) FROM daily))
, volatility AS (SELECT DISTINCT event_date, symbol, sector FROM candles)"""

MODEL_TESTS = _MARTS + """
, t AS (
    SELECT 'silver' AS model, 'symbol_not_null' AS rule, count(*) FILTER (WHERE symbol IS NULL) AS observed
    FROM silver
    UNION ALL SELECT 'silver', 'ltp_not_null', count(*) FILTER (WHERE ltp IS NULL) FROM silver
    UNION ALL SELECT 'mart_symbol_daily', 'symbol_not_null', count(*) FILTER (WHERE symbol IS NULL) FROM daily
    UNION ALL SELECT 'mart_symbol_daily', 'event_date_not_null', count(*) FILTER (WHERE event_date IS NULL) FROM daily
    UNION ALL SELECT 'mart_symbol_daily', 'day_close_not_null', count(*) FILTER (WHERE day_close IS NULL) FROM daily
    UNION ALL SELECT 'mart_symbol_daily', 'day_volume_non_negative', count(*) FILTER (WHERE day_volume < 0) FROM daily
    UNION ALL SELECT 'mart_symbol_daily', 'event_date_symbol_unique', count(*)
        FROM (SELECT event_date, symbol FROM daily GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'mart_sector_performance', 'sector_not_null', count(*) FILTER (WHERE sector IS NULL) FROM sectors
    UNION ALL SELECT 'mart_symbol_volatility', 'symbol_not_null', count(*) FILTER (WHERE symbol IS NULL)
        FROM volatility
)
SELECT model, rule, CAST(observed AS BIGINT) AS observed, observed = 0 AS passed FROM t"""

DAILY_KEY_DUPLICATES = _with(_PARSED, _CANDLES, _DAILY) + """
SELECT event_date, symbol, count(*) AS rows,
       list_sort(list_distinct(list(exchange) FILTER (WHERE exchange IS NOT NULL))) AS exchanges,
       list_sort(list_distinct(list(sector) FILTER (WHERE sector IS NOT NULL))) AS sectors
FROM daily GROUP BY event_date, symbol HAVING count(*) > 1"""

SECTOR_RANKING = _with(_PARSED, _CANDLES, _DAILY, _SECTOR_FIGURES) + """
SELECT CAST(row_number() OVER (ORDER BY sector_turnover DESC NULLS LAST, sector ASC NULLS LAST) AS INTEGER)
           AS position, *
FROM sector_figures WHERE event_date = (SELECT max(event_date) FROM daily)"""

TOP_MOVERS_LATEST_DAY = _with(_PARSED, _CANDLES, _DAILY) + """
, moves AS (
    SELECT event_date, symbol, exchange, sector, (day_close - day_open) / nullif(day_open, 0) * 100.0 AS pct_change
    FROM daily WHERE event_date = (SELECT max(event_date) FROM daily)
)
SELECT CAST(row_number() OVER (ORDER BY pct_change DESC, symbol, exchange) AS INTEGER) AS rank, *
FROM moves WHERE pct_change IS NOT NULL
ORDER BY rank LIMIT 10"""

REGISTERED_LAYER_COUNTS = _with(_PARSED, _CANDLES) + """
SELECT 'bronze_market_ticks' AS table_name, (SELECT count(*) FROM feed_messages) AS row_count
UNION ALL SELECT 'silver_market_ticks', (SELECT count(*) FROM silver)
UNION ALL SELECT 'gold_ohlc_1min', (SELECT count(*) FROM candles)"""

STREAMED_LAYER_COUNTS = _with(_PARSED, _CANDLES) + """
SELECT 'bronze' AS layer, (SELECT count(*) FROM feed_messages) AS rows
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)
UNION ALL SELECT 'gold', (SELECT count(*) FROM candles
                          WHERE window_end <= (SELECT max(event_time) FROM silver) - INTERVAL 1 MINUTE)"""

RAW_LAYER = """
SELECT decode("key") AS kafka_key, decode(value) AS payload, topic, "partition", "offset",
       timezone('UTC', "timestamp") AS kafka_ingest_time,
       strftime(CAST(timezone('UTC', now()) AS DATE), '%Y-%m-%d') AS ingest_date
FROM feed_messages"""

INTRADAY_VWAP_SERIES = _with(_PARSED, _CANDLES) + """
, minutes AS (
    SELECT event_date, symbol, exchange, window_start AS minute, sum(volume) AS volume,
           sum(CASE WHEN NOT isnan(turnover) THEN CAST(round(turnover * 100.0) AS BIGINT) END) AS cents,
           bool_or(isnan(turnover)) AS has_nan
    FROM candles GROUP BY ALL
), running AS (
    SELECT event_date, symbol, exchange, minute,
           CAST(sum(volume) OVER w AS BIGINT) AS cum_volume,
           sum(cents) OVER w / 100.0 AS cum_turnover,
           bool_or(has_nan) OVER w AS has_nan
    FROM minutes
    WINDOW w AS (PARTITION BY event_date, symbol, exchange ORDER BY minute
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT event_date, symbol, exchange, minute, cum_volume,
       CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE cum_turnover END AS cum_turnover,
       CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE cum_turnover / nullif(cum_volume, 0) END AS vwap
FROM running"""

SESSION_TICK_GAPS = _with(_PARSED) + """
, minutes AS (
    SELECT DISTINCT event_date, symbol, (epoch_us(event_time) // 1000000) % 86400 // 60 AS m
    FROM silver
    WHERE event_time IS NOT NULL AND symbol IN (SELECT symbol FROM instruments)
), inside AS (SELECT * FROM minutes WHERE m >= 225 AND m < 600)
, gaps AS (
    SELECT *, m - COALESCE(lag(m) OVER (PARTITION BY event_date, symbol ORDER BY m), 224) - 1 AS gap FROM inside
)
SELECT event_date, symbol, count(*) AS minutes_with_ticks, 375 - count(*) AS missing_minutes,
       CAST(greatest(max(gap), 599 - max(m)) AS BIGINT) AS longest_gap_minutes
FROM gaps GROUP BY event_date, symbol"""

# Query name to the SQL that states its result.
BY_QUERY = {
    "stage_ticks": STAGED_TICKS,
    "rejected_messages": REJECTED_MESSAGES,
    "ingest_funnel": INGEST_FUNNEL,
    "stage_candles": ONE_MINUTE_CANDLES,
    "backfill_gold_candles": ONE_MINUTE_CANDLES,
    "candles_5m": FIVE_MINUTE_CANDLES,
    "mart_symbol_daily": SYMBOL_DAILY,
    "mart_sector_performance": SECTOR_PERFORMANCE,
    "sector_performance_history": SECTOR_PERFORMANCE_HISTORY,
    "daily_vwap": DAILY_VWAP,
    "mart_symbol_volatility": SYMBOL_VOLATILITY,
    "recent_tick_count": RECENT_TICK_COUNT,
    "active_symbols": ACTIVE_SYMBOLS,
    "sector_turnover_recent": SECTOR_TURNOVER_RECENT,
    "close_series_watchlist": CLOSE_SERIES_WATCHLIST,
    "latest_candles": LATEST_CANDLES,
    "last_price_per_symbol": LAST_PRICE_PER_SYMBOL,
    "tick_gate": TICK_GATE,
    "unknown_symbol_ticks": UNKNOWN_SYMBOL_TICKS,
    "instrument_mismatches": INSTRUMENT_MISMATCHES,
    "stale_symbols": STALE_SYMBOLS,
    "reconcile_layers": RECONCILE_LAYERS,
    "offset_gaps": OFFSET_GAPS,
    "ingest_rate": INGEST_RATE,
    "ingest_lag_by_minute": INGEST_LAG_BY_MINUTE,
    "payload_field_census": PAYLOAD_FIELD_CENSUS,
    "reference_prices": REFERENCE_PRICES,
    "tag_instruments": TAG_INSTRUMENTS,
    "duplicate_ticks": DUPLICATE_TICKS,
    "future_dated_ticks": FUTURE_DATED_TICKS,
    "vendor_bar_gaps": VENDOR_BAR_GAPS,
    "candle_vendor_drift": CANDLE_VENDOR_DRIFT,
    "replay_silver_from_bronze": CLEAN_TICKS,
    "ingest_silver_ticks": CLEAN_TICKS,
    "ingest_from_offsets": CLEAN_TICKS,
    "stream_gold_candles": CLOSED_ONE_MINUTE_CANDLES,
    "stream_ingest_rate": CLOSED_INGEST_RATE,
    "incremental_symbol_daily": SYMBOL_DAILY,
    "tick_rules_full_table": TICK_RULES_FULL_TABLE,
    "tick_suite_recent": TICK_SUITE_RECENT,
    "tick_rule_violations": TICK_RULE_VIOLATIONS,
    "model_tests": MODEL_TESTS,
    "daily_key_duplicates": DAILY_KEY_DUPLICATES,
    "sector_ranking": SECTOR_RANKING,
    "top_movers_latest_day": TOP_MOVERS_LATEST_DAY,
    "register_tables": REGISTERED_LAYER_COUNTS,
    "run_medallion_streams": STREAMED_LAYER_COUNTS,
    "ingest_bronze": RAW_LAYER,
    "intraday_vwap_series": INTRADAY_VWAP_SERIES,
    "session_tick_gaps": SESSION_TICK_GAPS,
}
