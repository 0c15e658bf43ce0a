"""Enrichment of distinct trades: matched pool, units, prices, USDT value, first-trade time, row key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.constants import LOCAL_ZONE, NATIVE_DECIMALS, SOL_MINT, TOKEN_DECIMALS
from dexlens.functions.columns import ratio, row_key, scale, signed
from dexlens.operators.normalize import JOIN_KEY, normalize_swaps, prepare_trades
from dexlens.schemas import ENRICHED_COLUMNS, TRADE_COLUMNS

RESERVES = [
    "base_pool_balance_before_corrected",
    "base_pool_balance_after_corrected",
    "quote_pool_balance_before_corrected",
    "quote_pool_balance_after_corrected",
]

ATTACH_RESERVES_COLUMNS = [
    "signature", "signing_wallet", "coin", "direction", "slot", "tx_idx", "raydium_market_id", *RESERVES,
]


def join_reserves(prepared: DataFrame, normalized: DataFrame) -> DataFrame:
    """Left join of distinct trades to normalized swaps on signature, coin and direction.

    m trade rows and n swaps sharing a key give m * n rows; nothing pairs them more
    finely. A trade without a match keeps one row with NULL market and reserves; a
    swap whose direction is NULL never matches. Both inputs are already
    hash-partitioned on the key, so the join itself does not shuffle. Sending the
    swaps to every executor would save nothing and pass all of them through the
    driver; Spark would do so for streamed swaps, whose size it underestimates.
    """
    swaps = normalized.select(*JOIN_KEY, "raydium_market_id", *RESERVES)
    return prepared.join(swaps.hint("merge"), JOIN_KEY, "left")


def with_row_key(df: DataFrame) -> DataFrame:
    return df.withColumn("transaction_id", row_key())


def matched_trades(trades: DataFrame, swaps: DataFrame, native_mint: str = SOL_MINT,
                   local_zone: str = LOCAL_ZONE) -> DataFrame:
    """Distinct trades with labels, matched pool and raw reserves, and their row key."""
    joined = join_reserves(prepare_trades(trades, local_zone), normalize_swaps(swaps, native_mint))
    return with_row_key(joined)


def attach_reserves(trades: DataFrame, swaps: DataFrame, native_mint: str = SOL_MINT) -> DataFrame:
    """Each distinct trade with the pool and raw oriented reserves of every matching swap."""
    return matched_trades(trades, swaps, native_mint).select(*ATTACH_RESERVES_COLUMNS)


def scaled_columns(token_decimals: int = TOKEN_DECIMALS, native_decimals: int = NATIVE_DECIMALS):
    """Human units: |amounts| and fee scaled, gas as magnitudes, reserves scaled."""
    return {
        "coin_amount": scale("coin_amount", token_decimals, magnitude=True),
        "sol_amount": scale("lamports", native_decimals, magnitude=True),
        "provided_gas_fee": F.abs("provided_gas_fee"),
        "provided_gas_limit": F.abs("provided_gas_limit"),
        "fee": scale("fee", native_decimals, magnitude=True),
        "consumed_gas": F.abs("consumed_gas"),
        "quote_pool_balance_before": scale("quote_pool_balance_before_corrected", token_decimals),
        "quote_pool_balance_after": scale("quote_pool_balance_after_corrected", token_decimals),
        "base_pool_balance_before": scale("base_pool_balance_before_corrected", native_decimals),
        "base_pool_balance_after": scale("base_pool_balance_after_corrected", native_decimals),
    }


def price_columns():
    """Pool price of the token in SOL before and after the trade, and the relative move."""
    return {
        "price_before_deal": ratio("base_pool_balance_before", "quote_pool_balance_before"),
        "price_after_deal": ratio("base_pool_balance_after", "quote_pool_balance_after"),
    }


def slippage_column():
    """price_after / price_before - 1, a fraction (not a percentage)."""
    return ratio("price_after_deal", "price_before_deal") - F.lit(1.0)


def value_columns():
    """Trade and pool value in USDT; a missing price gives NULL, never 0."""
    p = F.col("sol_price")
    return {
        "usdt_amount": F.col("sol_amount") * p,
        "liquidity_before": F.col("base_pool_balance_before") * p
        + F.col("quote_pool_balance_before") * F.col("price_before_deal") * p,
        "liquidity_after": F.col("base_pool_balance_after") * p
        + F.col("quote_pool_balance_after") * F.col("price_after_deal") * p,
    }


AMOUNT_COLUMNS = ("coin_amount", "lamports", "provided_gas_fee", "provided_gas_limit", "fee", "consumed_gas")


def add_metrics(df: DataFrame, token_decimals: int = TOKEN_DECIMALS,
                native_decimals: int = NATIVE_DECIMALS) -> DataFrame:
    """Units and pool prices of matched trades (no price table needed).

    Amount and gas columns delivered as unsigned ``decimal(20,0)`` are first read
    as signed 64-bit values.
    """
    types = dict(df.dtypes)
    unsigned = {c: signed(c, unsigned=True) for c in AMOUNT_COLUMNS if types.get(c, "").startswith("decimal")}
    out = df.withColumns(unsigned) if unsigned else df
    raw = {c: F.col(c) for c in ("coin_amount", "lamports", "fee")}
    out = out.withColumns({f"raw_{k}": v for k, v in raw.items()})
    out = out.withColumns(scaled_columns(token_decimals, native_decimals))
    out = out.withColumns(price_columns())
    return out.withColumn("slippage_perc", slippage_column())


def scale_units(trades: DataFrame, swaps: DataFrame, token_decimals: int = TOKEN_DECIMALS,
                native_decimals: int = NATIVE_DECIMALS, native_mint: str = SOL_MINT) -> DataFrame:
    """Matched trades in human units."""
    cols = [
        "signature", "coin", "direction", "slot", "tx_idx", "raydium_market_id", "coin_amount", "sol_amount",
        "fee", "provided_gas_fee", "provided_gas_limit", "consumed_gas", "quote_pool_balance_before",
        "quote_pool_balance_after", "base_pool_balance_before", "base_pool_balance_after",
    ]
    m = matched_trades(trades, swaps, native_mint)
    return add_metrics(m, token_decimals, native_decimals).select(*cols)


def price_impact(trades: DataFrame, swaps: DataFrame, native_mint: str = SOL_MINT) -> DataFrame:
    """Pool price before and after each matched trade, and the relative price move."""
    m = add_metrics(matched_trades(trades, swaps, native_mint))
    return m.select("signature", "coin", "direction", "slot", "tx_idx", "raydium_market_id",
                    "price_before_deal", "price_after_deal", "slippage_perc")


def join_prices(df: DataFrame, prices: DataFrame) -> DataFrame:
    """The SOL price of the trade's exact UTC minute; no carrying forward."""
    return df.join(prices.select("minute", "sol_price"), "minute", "left")


def add_values(df: DataFrame, prices: DataFrame) -> DataFrame:
    return join_prices(df, prices).withColumns(value_columns())


def join_first_trades(df: DataFrame, first_trade_dict: DataFrame) -> DataFrame:
    """The token's first-trade time and date; the dictionary holds one row per coin."""
    d = first_trade_dict.select("coin", "token_first_trade_time_utc", "token_first_trade_dt")
    return df.join(d, "coin", "left")


def enrich_before_mev(trades: DataFrame, swaps: DataFrame, prices: DataFrame, first_trade_dict: DataFrame | None,
                      native_mint: str = SOL_MINT, token_decimals: int = TOKEN_DECIMALS,
                      native_decimals: int = NATIVE_DECIMALS, local_zone: str = LOCAL_ZONE) -> DataFrame:
    """All enriched columns except the three sandwich labels, plus helper columns.

    Callers decide how ``prices`` and ``first_trade_dict`` are joined (broadcast
    behind a size check, see ``dexlens.functions.joins``). Without a
    ``first_trade_dict`` the two first-trade columns are left out.
    """
    m = matched_trades(trades, swaps, native_mint, local_zone)
    m = add_metrics(m, token_decimals, native_decimals)
    m = add_values(m, prices)
    return m if first_trade_dict is None else join_first_trades(m, first_trade_dict)


def enrich(trades: DataFrame, swaps: DataFrame, prices: DataFrame, first_trade_dict: DataFrame,
           native_mint: str = SOL_MINT, token_decimals: int = TOKEN_DECIMALS,
           native_decimals: int = NATIVE_DECIMALS, local_zone: str = LOCAL_ZONE) -> DataFrame:
    """The 33-column enriched trade table (lazy).

    Before the sandwich labels, rows are range-partitioned on ``slot``. That meets
    the labels' need to see each (pool, slot) whole, so it replaces their hash
    shuffle, and each task then holds a contiguous span of chain time: the
    date-partitioned write opens one or two date folders per task instead of all
    of them, and the ranges are balanced by sampling however busy a pool is.
    """
    from dexlens.operators.mev import label_mev

    base = enrich_before_mev(trades, swaps, prices, first_trade_dict, native_mint,
                             token_decimals, native_decimals, local_zone)
    return label_mev(base.repartitionByRange("slot")).select(*ENRICHED_COLUMNS)


__all__ = [
    "JOIN_KEY", "TRADE_COLUMNS", "attach_reserves", "scale_units", "price_impact", "matched_trades",
    "enrich_before_mev", "enrich", "join_prices", "join_first_trades", "add_metrics", "add_values",
]
