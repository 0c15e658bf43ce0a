"""Data-quality reports on the raw inputs and on the join between them.

Each report points at data to fetch again or at a known weakness of the
enrichment: trades without swaps, swaps without trades, join keys that multiply
rows, pools without SOL, undefined prices, broken reserve chains, repeated
deliveries, price gaps and lost directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.constants import SOL_MINT
from dexlens.functions.ranking import sequence_lag
from dexlens.operators.enrich import RESERVES
from dexlens.operators.normalize import JOIN_KEY, distinct_trades, normalize_swaps
from dexlens.schemas import TRADE_COLUMNS


def trades_without_swap(trades: DataFrame, swaps: DataFrame, native_mint: str = SOL_MINT) -> DataFrame:
    """Distinct trades no normalized swap matches, and whether their slot still has swaps.

    ``slot_has_swaps`` is true when another distinct trade row of the same slot has
    its signature among the swaps (any pool, any direction): then a single swap was
    lost, otherwise the whole slot. Each slot is reduced to its count of such rows,
    so no pairs of trades are formed.
    """
    t = distinct_trades(trades)
    norm = normalize_swaps(swaps, native_mint).where(F.col("direction").isNotNull())
    orphans = t.join(norm.select(*JOIN_KEY).distinct(), JOIN_KEY, "left_anti")
    swap_sigs = swaps.select("signature").distinct().withColumn("_has_swap", F.lit(True))
    per_slot = (
        t.join(swap_sigs, "signature", "left")
        .groupBy("slot")
        .agg(F.count(F.when(F.col("_has_swap"), 1)).alias("_covered"))
    )
    keyed = orphans.join(swap_sigs, "signature", "left")
    others = F.col("_covered") - F.when(F.col("_has_swap"), 1).otherwise(0)
    return keyed.join(per_slot, "slot", "left").select(
        "signature", "coin", "direction", "slot", "tx_idx", "block_time",
        F.coalesce(others > 0, F.lit(False)).alias("slot_has_swaps"),
    )


def swaps_without_trade(trades: DataFrame, swaps: DataFrame, native_mint: str = SOL_MINT) -> DataFrame:
    """Distinct normalized SOL-pair swaps whose (signature, coin, direction) matches no trade.

    Swaps that differ only in their reserves are different swaps, so each has a row.
    """
    sol = F.lit(native_mint)
    sol_pairs = swaps.where((F.col("base_coin") == sol) | (F.col("quote_coin") == sol))
    norm = normalize_swaps(sol_pairs, native_mint)
    keys = trades.select(*JOIN_KEY).distinct()
    return norm.join(keys, JOIN_KEY, "left_anti").select("signature", "coin", "raydium_market_id", "direction")


def multi_swap_keys(trades: DataFrame, swaps: DataFrame, native_mint: str = SOL_MINT) -> DataFrame:
    """Join keys with two or more normalized swaps, and how many rows the join makes of them."""
    norm = normalize_swaps(swaps, native_mint)
    many = (
        norm.groupBy(*JOIN_KEY)
        .agg(F.count(F.lit(1)).alias("swaps"), F.countDistinct("raydium_market_id").alias("markets"))
        .where(F.col("swaps") >= 2)
    )
    trade_rows = distinct_trades(trades).groupBy(*JOIN_KEY).agg(F.count(F.lit(1)).alias("trade_rows"))
    null_safe = [many[k].eqNullSafe(trade_rows[k]) for k in JOIN_KEY]
    return many.join(trade_rows, null_safe, "left").select(
        *[many[k] for k in JOIN_KEY], "swaps", "markets",
        F.coalesce("trade_rows", F.lit(0)).alias("trade_rows"),
        (F.col("swaps") * F.coalesce("trade_rows", F.lit(0))).alias("joined_rows"),
    )


def non_sol_pairs(swaps: DataFrame, native_mint: str = SOL_MINT) -> DataFrame:
    """Pools without SOL: their most frequent pair, swap count and active period."""
    sol = F.lit(native_mint)
    rows = swaps.where((F.col("base_coin") != sol) & (F.col("quote_coin") != sol))
    pairs = rows.groupBy("raydium_market_id", "base_coin", "quote_coin").agg(
        F.count(F.lit(1)).alias("n"), F.min("block_time").alias("first_time"), F.max("block_time").alias("last_time")
    )
    # The most frequent pair wins; among equals the smallest (base, quote) text.
    ranked = pairs.groupBy("raydium_market_id").agg(
        F.min_by(F.struct("base_coin", "quote_coin"), F.struct(-F.col("n"), "base_coin", "quote_coin")).alias("pair"),
        F.sum("n").alias("swaps"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    return ranked.select(
        "raydium_market_id", "pair.base_coin", "pair.quote_coin", "swaps", "first_time", "last_time"
    )


def zero_reserve_swaps(swaps: DataFrame) -> DataFrame:
    """Distinct swaps with a zero or negative reserve (NULL reserves are not listed)."""
    raw = ["base_pool_balance_before", "base_pool_balance_after", "quote_pool_balance_before", "quote_pool_balance_after"]
    bad = F.lit(False)
    for c in raw:
        bad = bad | F.coalesce(F.col(c) <= 0, F.lit(False))
    return swaps.where(bad).distinct().select("signature", "raydium_market_id", "block_time", *raw)


def _chained(rows: Column) -> Column:
    """The swaps of one transaction in one pool, sorted by reserves, put so that each begins where the one before ended.

    The first one, and the next after a break, begins where no other that is left ends.
    """
    at = lambda row, moment: F.struct(*[row[f"{side}_pool_balance_{moment}_corrected"] for side in ("base", "quote")])

    def step(state: Column, _: Column) -> Column:
        done, left = state["done"], state["left"]
        last = F.get(done, F.size(done) - 1)
        follows = F.filter(left, lambda row: last.isNotNull() & at(row, "before").eqNullSafe(at(last, "after")))
        begins = F.filter(left, lambda row: ~F.exists(
            left, lambda other: ~other.eqNullSafe(row) & at(other, "after").eqNullSafe(at(row, "before"))))
        taken = F.coalesce(*[F.get(rows, F.lit(0)) for rows in (follows, begins, left)])
        return F.struct(F.concat(done, F.array(taken)).alias("done"), F.filter(left, lambda row: ~row.eqNullSafe(taken)).alias("left"))

    none = F.filter(rows, lambda _: F.lit(False))
    ordered = F.aggregate(rows, F.struct(none.alias("done"), rows.alias("left")), step, lambda state: state["done"])
    return F.when(F.size(rows) == 1, rows).otherwise(ordered)


def reserve_continuity_breaks(trades: DataFrame, swaps: DataFrame, native_mint: str = SOL_MINT) -> DataFrame:
    """Swaps whose before-reserves differ from the previous swap's after-reserves in the same pool.

    Rows are ordered per pool by (slot, tx_idx, signature), and swaps of one
    transaction by their reserves (see ``_chained``). A pool's history is one long sequence, so the previous row is found with ``sequence_lag``, which
    range-partitions the sequence instead of sending a whole pool to one task.
    """
    from dexlens.operators.enrich import matched_trades

    m = matched_trades(trades, swaps, native_mint).where(F.col("raydium_market_id").isNotNull())
    place = ["raydium_market_id", "slot", "tx_idx", "signature"]
    reserves = F.struct(*[f"{side}_pool_balance_{moment}_corrected" for moment in ("before", "after") for side in ("base", "quote")])
    swaps = m.groupBy(*place).agg(F.sort_array(F.collect_set(reserves)).alias("swaps"))
    rows = swaps.select(*place, F.posexplode(_chained(F.col("swaps"))).alias("_step", "swap"))
    out = sequence_lag(
        rows.select(*place, "_step", "swap.*"),
        ["raydium_market_id"],
        ["slot", "tx_idx", "signature", "_step"],
        ["slot", "tx_idx", "base_pool_balance_after_corrected", "quote_pool_balance_after_corrected"],
    ).withColumns(
        {
            "base_gap": F.col("base_pool_balance_before_corrected") - F.col("prev_base_pool_balance_after_corrected"),
            "quote_gap": F.col("quote_pool_balance_before_corrected") - F.col("prev_quote_pool_balance_after_corrected"),
        }
    )
    broken = (F.col("base_gap") != 0) | (F.col("quote_gap") != 0)
    return out.where(F.col("prev_slot").isNotNull() & F.coalesce(broken, F.lit(False))).select(
        "raydium_market_id", "slot", "tx_idx", "signature",
        F.col("prev_slot"), F.col("prev_tx_idx"), "base_gap", "quote_gap",
    )


def duplicate_trade_rows(trades: DataFrame) -> DataFrame:
    """Trade rows delivered more than once (all 13 columns equal, NULLs equal), with copies."""
    return (
        trades.groupBy(*TRADE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def price_gaps(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Minutes with trades but no SOL price, and how many distinct trades they hold."""
    per_minute = (
        distinct_trades(trades)
        .groupBy(F.date_trunc("minute", "block_time").alias("minute"))
        .agg(F.count(F.lit(1)).alias("trades"))
    )
    return per_minute.join(prices.select("minute"), "minute", "left_anti")


def direction_anomalies(swaps: DataFrame) -> DataFrame:
    """Raw swap directions other than 'B' and 'S' (NULL included), with rows and pools."""
    d = F.col("direction")
    odd = swaps.where(d.isNull() | ~d.isin("B", "S"))
    return odd.groupBy("direction").agg(
        F.count(F.lit(1)).alias("swaps"), F.countDistinct("raydium_market_id").alias("markets")
    )


def duplicate_keys(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Keys stored in more than one row, with the number of rows holding each."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
