"""Reports over the enriched trade table and the raw trades.

All of them are aggregations whose partial results are combined inside each task
before the shuffle, so a coin, wallet or pool holding a large share of all rows
sends one small row per task, not its rows. Top-k and first/last picks use
``max_by``/``min_by`` or a window limit that Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlens.constants import NATIVE_DECIMALS, TOKEN_DECIMALS
from dexlens.functions.columns import scale
from dexlens.operators.normalize import distinct_trades
from dexlens.session import checkpoint_root

MARKET = "raydium_market_id"


def _count(cond=None):
    return F.count(F.lit(1)) if cond is None else F.count(F.when(cond, 1))


def coin_daily_summary(enriched: DataFrame) -> DataFrame:
    """Per UTC day and coin: rows, buys, sells, wallets and volumes in token, SOL and USDT."""
    buy, sell = F.col("direction") == "B", F.col("direction") == "S"
    return enriched.groupBy("block_date_utc", "coin").agg(
        _count().alias("rows"),
        _count(buy).alias("buys"),
        _count(sell).alias("sells"),
        F.countDistinct("signing_wallet").alias("wallets"),
        F.sum("coin_amount").alias("coin_volume"),
        F.sum("sol_amount").alias("sol_volume"),
        F.sum("usdt_amount").alias("usdt_volume"),
        (F.sum(F.when(buy, F.col("sol_amount")).otherwise(0.0)) - F.sum(F.when(sell, F.col("sol_amount")).otherwise(0.0))).alias("net_sol_in"),
    )


def top_coins_daily(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` coins of each UTC day with the largest USDT volume (NULL volume last, then coin).

    The rank filter lets Spark keep only ``k`` rows per day in each task before
    the shuffle, so a day's group never grows with the number of coins.
    """
    daily = coin_daily_summary(enriched)
    w = Window.partitionBy("block_date_utc").orderBy(F.col("usdt_volume").desc_nulls_last(), F.col("coin").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("block_date_utc", F.col("rank").cast("int"), "coin", "usdt_volume", "rows")
    )


def market_minute_ohlc(enriched: DataFrame) -> DataFrame:
    """Pool-price candles per pool and UTC minute from the trades' post-trade prices."""
    rows = enriched.where(F.col(MARKET).isNotNull() & F.col("price_after_deal").isNotNull()).withColumn(
        "minute", F.date_trunc("minute", F.to_timestamp("block_time_utc"))
    )
    order = F.struct("slot", "tx_idx", "transaction_id")
    return rows.groupBy(MARKET, "minute").agg(
        F.min_by("price_after_deal", order).alias("open"),
        F.max("price_after_deal").alias("high"),
        F.min("price_after_deal").alias("low"),
        F.max_by("price_after_deal", order).alias("close"),
        _count().alias("trades"),
        F.sum("sol_amount").alias("sol_volume"),
    )


def pool_liquidity_daily(enriched: DataFrame) -> DataFrame:
    """End-of-day size of each pool, from its last trade of the day by (slot, tx_idx)."""
    last = F.max_by(
        F.struct("coin", "base_pool_balance_after", "quote_pool_balance_after", "liquidity_after", "slot"),
        F.struct("slot", "tx_idx", "transaction_id"),
    )
    return (
        enriched.where(F.col(MARKET).isNotNull())
        .groupBy(MARKET, "block_date_utc")
        .agg(last.alias("l"))
        .select(
            MARKET, "block_date_utc", "l.coin", "l.base_pool_balance_after", "l.quote_pool_balance_after",
            "l.liquidity_after", F.col("l.slot").alias("last_slot"),
        )
    )


def wallet_activity(enriched: DataFrame) -> DataFrame:
    """Per wallet over the whole input: rows, coins, pools, active period, SOL volume, MEV rows."""
    return enriched.groupBy("signing_wallet").agg(
        _count().alias("rows"),
        F.countDistinct("coin").alias("coins"),
        F.countDistinct(MARKET).alias("markets"),
        F.min("block_time_utc").alias("first_time"),
        F.max("block_time_utc").alias("last_time"),
        F.sum("sol_amount").alias("sol_volume"),
        F.sum("mev_victim_flg").cast("long").alias("victim_rows"),
        F.sum("mev_transactio_flg").cast("long").alias("leg_rows"),
    )


def wallet_token_pnl(trades: DataFrame, token_decimals: int = TOKEN_DECIMALS,
                     native_decimals: int = NATIVE_DECIMALS) -> DataFrame:
    """Per wallet and coin over distinct trades: SOL spent buying, received selling, net; tokens moved."""
    t = distinct_trades(trades).withColumns(
        {"sol": scale("lamports", native_decimals, True), "tok": scale("coin_amount", token_decimals, True)}
    )
    buy, sell = F.col("direction") == "B", F.col("direction") == "S"
    return (
        t.groupBy("signing_wallet", "coin")
        .agg(
            F.sum(F.when(buy, F.col("sol")).otherwise(0.0)).alias("sol_spent"),
            F.sum(F.when(sell, F.col("sol")).otherwise(0.0)).alias("sol_received"),
            F.sum(F.when(buy, F.col("tok")).otherwise(0.0)).alias("tokens_bought"),
            F.sum(F.when(sell, F.col("tok")).otherwise(0.0)).alias("tokens_sold"),
            _count().alias("trades"),
        )
        .select(
            "signing_wallet", "coin", "sol_spent", "sol_received",
            (F.col("sol_received") - F.col("sol_spent")).alias("net_sol"),
            "tokens_bought", "tokens_sold", "trades",
        )
    )


def _first_time(dictionary: DataFrame) -> DataFrame:
    return dictionary.select(
        "coin", "token_first_trade_dt", F.to_timestamp("token_first_trade_time_utc").alias("first_ts")
    )


def token_launch_cohort(enriched: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Coins grouped by first-trade date (dates of the input only), with their first 24 hours of trading.

    The enriched rows are read once, into one stored row per coin and date.
    """
    checkpoint_root(enriched.sparkSession)
    ts, first = F.to_timestamp("block_time_utc"), F.to_timestamp("token_first_trade_time_utc")
    early = (ts >= first) & (ts < first + F.expr("INTERVAL 24 HOURS"))
    daily = (
        enriched.groupBy("coin", "block_date_utc")
        .agg(F.count_if(early).alias("rows_24h"), F.sum(F.when(early, F.col("usdt_amount"))).alias("usdt_24h"),
             F.sum(F.when(early, F.col("mev_victim_flg"))).alias("victims"))
        .checkpoint()
    )
    dates = daily.select(F.col("block_date_utc").alias("token_first_trade_dt")).distinct()
    launches = _first_time(dictionary).join(F.broadcast(dates), "token_first_trade_dt", "left_semi")
    traded = daily.where("rows_24h > 0").groupBy("coin").agg(*[F.sum(c).alias(c) for c in ("rows_24h", "usdt_24h", "victims")])
    return (
        launches.join(traded, "coin", "left")
        .groupBy("token_first_trade_dt")
        .agg(
            _count().alias("launches"),
            F.count("rows_24h").alias("traded"),
            F.coalesce(F.sum("rows_24h"), F.lit(0)).cast("long").alias("rows_24h"),
            F.sum("usdt_24h").alias("usdt_24h"),
            F.coalesce(F.sum("victims"), F.lit(0)).cast("long").alias("sandwiched_24h"),
        )
    )


def token_age_volume(enriched: DataFrame) -> DataFrame:
    """Volume by token age in whole hours since the token's first trade (negative ages kept)."""
    age = F.floor(
        (F.unix_seconds(F.to_timestamp("block_time_utc")) - F.unix_seconds(F.to_timestamp("token_first_trade_time_utc")))
        / 3600
    ).cast("long")
    return (
        enriched.where(F.col("token_first_trade_time_utc").isNotNull())
        .withColumn("age_hours", age)
        .groupBy("age_hours")
        .agg(
            _count().alias("rows"),
            F.countDistinct("coin").alias("coins"),
            F.sum("usdt_amount").alias("usdt_volume"),
            F.sum("mev_victim_flg").cast("long").alias("victim_rows"),
        )
    )


def whale_trades(enriched: DataFrame, min_usdt: float = 10000.0) -> DataFrame:
    """Trades worth at least ``min_usdt``."""
    return enriched.where(F.col("usdt_amount") >= min_usdt).select(
        "transaction_id", "signature", "signing_wallet", "coin", "direction", "block_time_utc",
        "usdt_amount", "slippage_perc", "mev_victim_flg",
    )


def high_slippage_trades(enriched: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Trades that moved the pool price by more than ``threshold`` either way."""
    return enriched.where(F.abs("slippage_perc") > threshold).select(
        "transaction_id", "signature", "coin", MARKET, "direction", "slippage_perc", "sol_amount",
        "base_pool_balance_before", "mev_victim_flg",
    )


def price_impact_by_size(enriched: DataFrame) -> DataFrame:
    """Mean and worst price impact per trade-size decade in SOL and direction."""
    bucket = F.when(F.col("sol_amount") > 0, F.floor(F.log10("sol_amount"))).cast("int")
    return (
        enriched.where(F.col("slippage_perc").isNotNull())
        .withColumn("bucket", bucket)
        .groupBy("bucket", "direction")
        .agg(
            _count().alias("rows"),
            F.avg("slippage_perc").alias("avg_slippage"),
            F.max(F.abs("slippage_perc")).alias("max_abs_slippage"),
        )
    )


def hourly_volume_rollup(enriched: DataFrame) -> DataFrame:
    """USDT volume per UTC hour and coin, with hourly totals (level 1) and a grand total (level 2)."""
    hour = F.date_trunc("hour", F.to_timestamp("block_time_utc"))
    return (
        enriched.withColumn("hour", hour)
        .rollup("hour", "coin")
        .agg(
            _count().alias("rows"),
            F.sum("usdt_amount").alias("usdt_volume"),
            (F.grouping("hour") + F.grouping("coin")).alias("level"),
        )
        .select("hour", "coin", F.col("level").cast("int"), "rows", "usdt_volume")
    )


def gas_fee_stats(trades: DataFrame, native_decimals: int = NATIVE_DECIMALS) -> DataFrame:
    """Per UTC day over distinct trades: fees, trades without a compute budget, unit prices, budget use."""
    t = distinct_trades(trades).withColumn("fee_sol", scale("fee", native_decimals, True))
    use = F.when(F.col("provided_gas_limit") > 0, F.col("consumed_gas") / F.col("provided_gas_limit"))
    return t.groupBy(F.to_date("block_time").alias("block_date_utc")).agg(
        _count().alias("rows"),
        _count(F.col("provided_gas_fee").isNull()).alias("no_budget"),
        F.avg("fee_sol").alias("avg_fee_sol"),
        F.max("fee_sol").alias("max_fee_sol"),
        F.avg("provided_gas_fee").alias("avg_gas_price"),
        F.avg(use).alias("avg_use"),
    )


def cross_pool_arbitrage(matched: DataFrame, trades: DataFrame, native_decimals: int = NATIVE_DECIMALS) -> DataFrame:
    """Transactions buying a token in one pool and selling it in another.

    ``matched`` is the reserve-joined trade table. Pool sets are kept per
    (signature, coin), which stays as small as one transaction. SOL flows come
    from distinct trades, so rows multiplied by the join are not counted twice.
    """
    m = matched.where(F.col(MARKET).isNotNull())
    pools = m.groupBy("signature", "coin").agg(
        F.array_sort(F.collect_set(F.when(F.col("direction") == "B", F.col(MARKET)))).alias("buy_pools"),
        F.array_sort(F.collect_set(F.when(F.col("direction") == "S", F.col(MARKET)))).alias("sell_pools"),
    )
    # The smallest buy pool with some other sell pool, then the smallest sell pool other than it.
    buy = F.get(F.filter("buy_pools", lambda b: F.size(F.array_remove("sell_pools", b)) > 0), 0)
    pools = pools.withColumn("buy_market", buy).where(F.col("buy_market").isNotNull()).withColumn(
        "sell_market", F.get(F.array_remove("sell_pools", F.col("buy_market")), 0)
    )
    sol = scale("lamports", native_decimals, True)
    flows = distinct_trades(trades).groupBy("signature", "coin").agg(
        F.min("signing_wallet").alias("signing_wallet"),
        F.min("slot").alias("slot"),
        F.sum(F.when(F.col("direction") == "B", sol).otherwise(0.0)).alias("sol_in"),
        F.sum(F.when(F.col("direction") == "S", sol).otherwise(0.0)).alias("sol_out"),
    )
    return pools.join(flows, ["signature", "coin"]).select(
        "signature", "coin", "signing_wallet", "slot", "buy_market", "sell_market", "sol_in", "sol_out",
        (F.col("sol_out") - F.col("sol_in")).alias("gain_sol"),
    )


def sol_price_daily(prices: DataFrame) -> DataFrame:
    """Daily SOL/USDT open, high, low, close from the minute prices, and minutes missing."""
    return (
        prices.groupBy(F.to_date("minute").alias("day"))
        .agg(
            F.min_by("sol_price", "minute").alias("open"),
            F.max("sol_price").alias("high"),
            F.min("sol_price").alias("low"),
            F.max_by("sol_price", "minute").alias("close"),
            _count().alias("minutes"),
        )
        .withColumn("missing", F.lit(1440) - F.col("minutes"))
        .select("day", "open", "high", "low", "close", "minutes", "missing")
    )


def approx_distinct_wallets(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct traders per UTC day and coin (HyperLogLog++, mergeable partial sketches)."""
    return trades.groupBy(F.to_date("block_time").alias("block_date_utc"), "coin").agg(
        F.approx_count_distinct("signing_wallet", rsd).alias("wallets")
    )


def slippage_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of slippage per UTC day and coin."""
    q = F.percentile_approx("slippage_perc", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        enriched.where(F.col("slippage_perc").isNotNull())
        .groupBy("block_date_utc", "coin")
        .agg(q.alias("q"), _count().alias("rows"))
        .select(
            "block_date_utc", "coin", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"), F.col("q")[3].alias("p99"), "rows",
        )
    )


def heavy_hitter_wallets(trades: DataFrame, share: float = 1 / 150) -> DataFrame:
    """Wallets holding more than ``share`` of all distinct trades, with their trade counts.

    Counts are exact (partial aggregation keeps the shuffle to one row per wallet
    and task); the total comes from a scalar subquery, not from the driver.
    """
    t = distinct_trades(trades)
    total = t.select(F.count(F.lit(1))).scalar()
    counts = t.groupBy("signing_wallet").agg(_count().alias("est_rows"))
    return counts.where(F.col("est_rows") > total * F.lit(share))


def attacker_fee_premium(enriched: DataFrame) -> DataFrame:
    """Per UTC day: fees and compute-unit prices of sandwich legs, victims and other trades."""
    group = (
        F.when(F.col("mev_transactio_flg") == 1, "leg").when(F.col("mev_victim_flg") == 1, "victim").otherwise("other")
    )
    return enriched.groupBy("block_date_utc", group.alias("group")).agg(
        _count().alias("rows"),
        F.avg("fee").alias("avg_fee"),
        F.avg("provided_gas_fee").alias("avg_gas_price"),
        F.count("provided_gas_fee").alias("priced_rows"),
        F.max("fee").alias("max_fee"),
    )


def mev_daily_share(enriched: DataFrame) -> DataFrame:
    """Per UTC day and coin: rows, victims, legs, victim share and USDT volumes."""
    victim = F.col("mev_victim_flg") == 1
    return (
        enriched.groupBy("block_date_utc", "coin")
        .agg(
            _count().alias("rows"),
            _count(victim).alias("victims"),
            _count(F.col("mev_transactio_flg") == 1).alias("legs"),
            F.sum("usdt_amount").alias("usdt_volume"),
            F.sum(F.when(victim, F.col("usdt_amount"))).alias("victim_usdt"),
        )
        .select(
            "block_date_utc", "coin", "rows", "victims", "legs",
            (F.col("victims") / F.col("rows")).alias("victim_share"), "usdt_volume", "victim_usdt",
        )
    )

