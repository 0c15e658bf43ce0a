"""The first-trade table: each token's earliest swap, kept as insert-only state.

The table is never revised: a coin gets a row the first day a swap of it is seen,
with the earliest swap time of that day. Replaying that rule day by day in order
gives, for every coin not listed beforehand, its earliest swap over all history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.constants import SOL_MINT, TIME_LABEL_FORMAT
from dexlens.functions.columns import coin_of, time_label
from dexlens.operators.normalize import time_window

FIRST_TRADE_COLUMNS = ["coin", "token_first_trade_time_utc", "token_first_trade_dt"]


def swap_coins(swaps: DataFrame, native_mint: str = SOL_MINT) -> DataFrame:
    """(coin, block_time) of every swap; pools without SOL count under their base coin."""
    return swaps.select(coin_of(native_mint=native_mint).alias("coin"), "block_time")


def _earliest(coins: DataFrame) -> DataFrame:
    # min() is combined inside each task before the shuffle, so a coin holding a
    # large share of all swaps sends one row per task, not all of its rows.
    return (
        coins.groupBy("coin")
        .agg(F.min("block_time").alias("first_time"))
        .select(
            "coin",
            time_label("first_time").alias("token_first_trade_time_utc"),
            F.to_date("first_time").alias("token_first_trade_dt"),
        )
    )


def first_trades(swaps: DataFrame, native_mint: str = SOL_MINT) -> DataFrame:
    """Each coin's earliest swap over the whole history, ignoring any stored table."""
    return _earliest(swap_coins(swaps, native_mint))


def listed_first_trades(known: DataFrame) -> DataFrame:
    """The stored table with one row per coin: its earliest listed time and that row's date.

    Times are ``yyyy-MM-dd HH:mm:ss`` text, so text order is time order.
    """
    best = F.min(F.struct("token_first_trade_time_utc", "token_first_trade_dt"))
    return known.groupBy("coin").agg(best.alias("b")).select(
        "coin", "b.token_first_trade_time_utc", "b.token_first_trade_dt"
    )


def day_bounds(day: str | dt.date) -> tuple[str, str]:
    d = dt.date.fromisoformat(str(day))
    return f"{d} 00:00:00", f"{d + dt.timedelta(days=1)} 00:00:00"


def first_trades_on(swaps: DataFrame, day: str | dt.date, last_day: str | dt.date | None = None,
                    native_mint: str = SOL_MINT) -> DataFrame:
    """The earliest swap of each coin swapped on ``day`` (through ``last_day``).

    Swaps are cut to the UTC days first, so only those days' row groups are read.
    """
    start, _ = day_bounds(day)
    _, end = day_bounds(last_day or day)
    return _earliest(swap_coins(time_window(swaps, start, end), native_mint))


def new_tokens(swaps: DataFrame, known: DataFrame, day: str | dt.date,
               last_day: str | dt.date | None = None, native_mint: str = SOL_MINT) -> DataFrame:
    """Coins swapped on ``day`` (through ``last_day``) that ``known`` lacks, with their earliest swap.

    Listed coins are never revised, even when the day holds an earlier swap.
    """
    return first_trades_on(swaps, day, last_day, native_mint).join(known.select("coin"), "coin", "left_anti")


def replay_first_trade_dict(swaps: DataFrame, known: DataFrame, native_mint: str = SOL_MINT) -> DataFrame:
    """The first-trade table after applying the daily update to every day in order.

    Listed coins keep their earliest listed row; every other coin gets its earliest
    swap over the whole input. Both sides are aggregated by coin, so the outer join
    between them reuses that partitioning and adds no shuffle.
    """
    listed = listed_first_trades(known)
    swapped = first_trades(swaps, native_mint)
    j = listed.alias("l").join(swapped.alias("s"), "coin", "full_outer")
    listed_here = F.col("l.token_first_trade_time_utc").isNotNull()
    return j.select(
        "coin",
        F.when(listed_here, F.col("l.token_first_trade_time_utc"))
        .otherwise(F.col("s.token_first_trade_time_utc"))
        .alias("token_first_trade_time_utc"),
        F.when(listed_here, F.col("l.token_first_trade_dt"))
        .otherwise(F.col("s.token_first_trade_dt"))
        .alias("token_first_trade_dt"),
    )


def stale_first_trades(swaps: DataFrame, known: DataFrame, native_mint: str = SOL_MINT) -> DataFrame:
    """Listed coins whose stored first-trade time is later than one of their swaps."""
    stored = listed_first_trades(known).select(
        "coin", F.to_timestamp("token_first_trade_time_utc", TIME_LABEL_FORMAT).alias("stored_time")
    )
    earliest = swap_coins(swaps, native_mint).groupBy("coin").agg(F.min("block_time").alias("earliest_swap"))
    return (
        stored.join(earliest, "coin")
        .where(F.col("earliest_swap") < F.col("stored_time"))
        .select(
            "coin",
            "stored_time",
            "earliest_swap",
            (F.unix_seconds("stored_time") - F.unix_seconds("earliest_swap")).alias("lag_seconds"),
        )
    )
