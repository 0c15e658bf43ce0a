"""Readers of the raw inputs (batch and stream) and the candle-page decoder."""

from dexlens.sources.tables import (
    read_candle_pages,
    read_first_trades,
    read_swaps,
    read_trades,
    stream_table,
    table_path,
)
from dexlens.sources.candles import candle_page_quarantine, decode_candles, minute_prices

__all__ = [
    "read_swaps",
    "read_trades",
    "read_first_trades",
    "read_candle_pages",
    "stream_table",
    "table_path",
    "decode_candles",
    "candle_page_quarantine",
    "minute_prices",
]
