"""Slicing, orientation and deduplication of the raw inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlens.constants import SOL_MINT
from dexlens.functions.columns import coin_of, local_time_label, oriented_direction, oriented_reserves, time_label
from dexlens.schemas import TRADE_COLUMNS

# Trades meet swaps on these columns. Both sides are deduplicated by grouping on
# them (see ``distinct_on_key``), so deduplication and the join share one shuffle.
JOIN_KEY = ["signature", "coin", "direction"]


def distinct_on_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Distinct rows of ``df``, hash-partitioned on ``key``, in one shuffle.

    Few rows repeat, so nothing is merged before the shuffle. The partitioning on
    ``key`` serves both the deduplication and a later join or window on ``key``.
    With ``key`` starting with a transaction signature, rows spread evenly however
    busy a coin or pool is.
    """
    return df.repartition(*key).dropDuplicates()


NORMALIZED_SWAP_COLUMNS = [
    "signature",
    "coin",
    "raydium_market_id",
    "direction",
    "base_pool_balance_before_corrected",
    "base_pool_balance_after_corrected",
    "quote_pool_balance_before_corrected",
    "quote_pool_balance_after_corrected",
]


def as_timestamp(value: str | dt.datetime | Column) -> Column:
    """A literal time (text read in the UTC session, or a datetime) as a timestamp column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp")


def time_window(df: DataFrame, start, end, include_end: bool = False, column: str = "block_time") -> DataFrame:
    """Rows with ``start <= column < end`` (``<= end`` with ``include_end``).

    Half-open ranges make adjacent cycles partition the rows. The comparison is on
    the bare timestamp column, so Parquet skips row groups outside the range.
    """
    ts = F.col(column)
    upper = ts <= as_timestamp(end) if include_end else ts < as_timestamp(end)
    return df.where((ts >= as_timestamp(start)) & upper)


def normalize_swaps(swaps: DataFrame, native_mint: str = SOL_MINT) -> DataFrame:
    """Every swap seen with SOL as base and the token as quote, deduplicated.

    The eight output columns are the row's identity: copies that differ only in
    ``block_time`` (re-indexed deliveries) collapse into one row.
    """
    oriented = swaps.select(
        "signature",
        coin_of(native_mint=native_mint).alias("coin"),
        "raydium_market_id",
        oriented_direction(native_mint).alias("direction"),
        *oriented_reserves(native_mint),
    )
    return distinct_on_key(oriented, JOIN_KEY)


def distinct_trades(trades: DataFrame) -> DataFrame:
    """Distinct raw trade rows (all 13 columns compared, NULLs equal), hash-partitioned on the join key."""
    return distinct_on_key(trades.select(*TRADE_COLUMNS), JOIN_KEY)


def prepare_trades(trades: DataFrame, local_zone: str | None = None) -> DataFrame:
    """Distinct trades with their time labels: UTC text, local text, minute and UTC date."""
    from dexlens.constants import LOCAL_ZONE

    zone = local_zone or LOCAL_ZONE
    return distinct_trades(trades).select(
        *TRADE_COLUMNS,
        time_label("block_time").alias("block_time_utc"),
        local_time_label("block_time", zone).alias("block_time_gtm3"),
        F.date_trunc("minute", "block_time").alias("minute"),
        F.to_date("block_time").alias("block_date_utc"),
    )
