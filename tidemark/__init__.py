"""tidemark: a market-tick lakehouse on Spark.

Raw tick messages become a bronze table kept for replay, then validated and
deduplicated clean ticks (silver), then one-minute OHLCV candles (gold), from
which daily, sector and volatility marts, dashboard reads, data-quality
reports and audits of the message log are built. Every transform is a
DataFrame function on Spark's built-in operators, shared by batch jobs and
Structured Streaming wherever both apply.
"""

__version__ = "0.1.0"
