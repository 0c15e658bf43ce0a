"""Column expressions. All are built-in Spark expressions, so they stay inside
whole-stage code generation; none of them calls Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dexlens.constants import LOCAL_ZONE, SOL_MINT, TIME_LABEL_FORMAT


def coin_of(base_coin: str | Column = "base_coin", quote_coin: str | Column = "quote_coin",
            native_mint: str = SOL_MINT) -> Column:
    """The token of a pool: its base coin unless that is SOL, then its quote coin."""
    base, quote = F.col(base_coin) if isinstance(base_coin, str) else base_coin, (
        F.col(quote_coin) if isinstance(quote_coin, str) else quote_coin
    )
    return F.when(base != F.lit(native_mint), base).otherwise(quote)


def oriented_reserves(native_mint: str = SOL_MINT) -> list[Column]:
    """The four reserves seen with SOL as base: kept when base is SOL, else exchanged.

    All four are computed from the raw columns in one projection, so none of them
    reads an already exchanged value.
    """
    base_is_sol = F.col("base_coin") == F.lit(native_mint)
    out = []
    for side, other in (("base", "quote"), ("quote", "base")):
        for moment in ("before", "after"):
            out.append(
                F.when(base_is_sol, F.col(f"{side}_pool_balance_{moment}"))
                .otherwise(F.col(f"{other}_pool_balance_{moment}"))
                .alias(f"{side}_pool_balance_{moment}_corrected")
            )
    return out


def oriented_direction(native_mint: str = SOL_MINT) -> Column:
    """The trade direction seen from the token.

    Raw directions are for the pool's base coin: with SOL as base a base buy is a
    token sale, so B and S swap; with SOL as quote they are kept. Pools without
    SOL and any other raw value give NULL.
    """
    sol = F.lit(native_mint)
    d = F.col("direction")
    return (
        F.when((F.col("base_coin") == sol) & (d == "B"), F.lit("S"))
        .when((F.col("base_coin") == sol) & (d == "S"), F.lit("B"))
        .when((F.col("quote_coin") == sol) & (d == "B"), F.lit("B"))
        .when((F.col("quote_coin") == sol) & (d == "S"), F.lit("S"))
    )


TWO_64 = 1 << 64
TWO_63 = 1 << 63


def signed(column: str | Column, unsigned: bool = False) -> Column:
    """A 64-bit value as a signed long.

    Sources that deliver unsigned 64-bit integers as ``decimal(20,0)`` set
    ``unsigned``: values of 2**63 and above wrap around to negative, as a 64-bit
    signed reading of the same bits does, before any magnitude is taken.
    """
    c = F.col(column) if isinstance(column, str) else column
    if not unsigned:
        return c
    wrapped = F.when(c >= F.lit(str(TWO_63)).cast("decimal(20,0)"), c - F.lit(str(TWO_64)).cast("decimal(20,0)")).otherwise(c)
    return wrapped.cast("long")


def scale_factor(decimals: int) -> float:
    """10 ** -decimals as the exact double literal ``1e-<decimals>``."""
    return float(f"1e-{decimals}")


def scale(column: str | Column, decimals: int, magnitude: bool = False) -> Column:
    """Raw integer units to human units: ``value * 1e-decimals``, optionally of ``abs(value)``.

    Multiplying by the literal (not dividing by ``1e<decimals>``) is the documented
    arithmetic of the output, which consumers compare bit for bit.
    """
    c = F.col(column) if isinstance(column, str) else column
    if magnitude:
        c = F.abs(c)
    return c * F.lit(scale_factor(decimals))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator; a zero or NULL divisor gives NULL, never infinity."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n, d)


def time_label(ts: str | Column = "block_time") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC (the session zone is pinned to UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, TIME_LABEL_FORMAT)


def local_time_label(ts: str | Column = "block_time", zone: str = LOCAL_ZONE) -> Column:
    """The same label as wall-clock time in ``zone``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.from_utc_timestamp(c, zone), TIME_LABEL_FORMAT)


def _field(c: Column, text: bool) -> Column:
    # Strings are length-prefixed so that no two different rows give the same text;
    # NULL is '~', which no prefixed string or number can equal.
    s = c.cast("string")
    if text:
        s = F.concat(F.length(s).cast("string"), F.lit(":"), s)
    return F.coalesce(s, F.lit("~"))


def exact_text(column: str) -> Column:
    """A column as text that no other value of it gives, NULL included; texts of several columns can be joined."""
    return _field(F.col(column), True)


# Columns of the row key, in order: (name, is_text). Trade columns, then the
# matched pool and its corrected reserves.
ROW_KEY_FIELDS = [
    ("block_time", False),
    ("signature", True),
    ("signing_wallet", True),
    ("coin", True),
    ("direction", True),
    ("slot", False),
    ("tx_idx", False),
    ("coin_amount", False),
    ("lamports", False),
    ("provided_gas_fee", False),
    ("provided_gas_limit", False),
    ("fee", False),
    ("consumed_gas", False),
    ("raydium_market_id", True),
    ("base_pool_balance_before_corrected", False),
    ("base_pool_balance_after_corrected", False),
    ("quote_pool_balance_before_corrected", False),
    ("quote_pool_balance_after_corrected", False),
]


def row_key() -> Column:
    """Stable row key of an enriched row: md5 over the raw trade and matched swap.

    It covers every raw trade column, the market and the four corrected reserves,
    so two different rows never share it and the same input gives the same key in
    every run and every window split. Prices and first-trade data are not part of
    it. ``block_time`` enters as epoch seconds.
    """
    parts = []
    for name, text in ROW_KEY_FIELDS:
        c = F.unix_seconds(F.col(name)) if name == "block_time" else F.col(name)
        parts.append(_field(c, text))
    return F.md5(F.concat_ws("|", *parts))
