"""DataFrame-to-DataFrame operators of the tick lake.

- ``ticks``: bronze projection, payload parse, validation, measures, dedup.
- ``candles``: OHLCV candles over event-time windows, batch and streaming.
- ``marts``: daily, sector and volatility marts from candles.
- ``quality``: rule reports, the gate and the model tests.
- ``serving``: dashboard tiles and ad-hoc reads.
- ``lineage``: audit of the message log.
- ``consistency``: cross-table checks.
- ``reference``: reference prices from vendor bars.
"""
