"""Table schemas of the tick lake, in column order.

Every field is nullable: the message log carries whatever producers send, and
each layer keeps nulls rather than inventing values.
"""

from pyspark.sql import types as T

# Message-log layout: what a Kafka source yields, and what a file drop of the
# same log carries.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The JSON payload of one tick as producers write it.
WIRE_TICK_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("ltp", T.DoubleType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("event_time", T.StringType()),
    ]
)

WIRE_FIELDS = [f.name for f in WIRE_TICK_SCHEMA.fields]

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_ingest_time", T.TimestampType()),
        T.StructField("ingest_date", T.StringType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("ltp", T.DoubleType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("spread", T.DoubleType()),
        T.StructField("trade_value", T.DoubleType()),
        T.StructField("event_date", T.DateType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Dedup key of the clean tick table.
TICK_KEY = ["symbol", "event_time", "ltp", "volume"]
KEY_SCHEMA = T.StructType([SILVER_SCHEMA[name] for name in TICK_KEY] + [T.StructField("bucket", T.IntegerType())])

# Ticks that reached the stream behind its watermark.
LATE_SCHEMA = T.StructType([
    *SILVER_SCHEMA.fields,
    T.StructField("arrived", T.TimestampType()),
    T.StructField("watermark", T.TimestampType()),
    T.StructField("batch", T.LongType()),
])

CANDLE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("turnover", T.DoubleType()),
        T.StructField("tick_count", T.LongType()),
        T.StructField("avg_spread", T.DoubleType()),
        T.StructField("event_date", T.DateType()),
    ]
)
CANDLE_COLUMNS = [f.name for f in CANDLE_SCHEMA.fields]
CANDLE_KEY = ["window_start", "symbol", "exchange", "sector"]

STAGED_TICK_COLUMNS = [
    "symbol", "exchange", "sector", "ltp", "bid", "ask", "volume",
    "spread", "trade_value", "side", "event_time", "event_date",
]

SYMBOL_DAILY_COLUMNS = [
    "event_date", "symbol", "exchange", "sector", "day_low", "day_high",
    "day_open", "day_close", "day_volume", "day_turnover", "day_ticks", "avg_spread",
]
SYMBOL_DAILY_KEY = ["event_date", "symbol", "exchange", "sector"]

SECTOR_PERFORMANCE_COLUMNS = [
    "event_date", "sector", "num_symbols", "sector_turnover", "sector_volume",
    "avg_pct_change", "avg_spread",
]

SYMBOL_VOLATILITY_COLUMNS = [
    "event_date", "symbol", "sector", "minutes_traded", "avg_minute_range_pct",
    "return_volatility_pct", "high", "low", "volume",
]

INSTRUMENT_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("feed_symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("fallback_price", T.DoubleType()),
    ]
)

VENDOR_BAR_SCHEMA = T.StructType(
    [
        T.StructField("feed_symbol", T.StringType()),
        T.StructField("bar_time", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
