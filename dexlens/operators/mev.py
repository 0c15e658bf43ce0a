"""Sandwich detection and labelling with one window over each pool's block.

A trade ``v`` with previous trade ``p`` and next trade ``n`` in the same pool
(ordered by slot, tx_idx, then row key) is a sandwich victim when ``p`` goes the
same way as ``v`` and ``n`` the other way, ``p`` and ``n`` share a wallet other
than ``v``'s, all three are in one slot and ``tx_idx`` rises by exactly 1 twice.
``p`` is the front leg and ``n`` the back leg; the sandwich type is ``v``'s
direction. Amounts play no part.

The window is partitioned by ``(raydium_market_id, slot)``: all three trades of a
sandwich share a slot, so this finds the same sandwiches as ordering a whole pool,
and a group never exceeds one block's transactions in one pool, however busy the
pool. Every label below is stacked on that one window specification, so the
whole labelling costs one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dexlens.session import checkpoint_root

MARKET = "raydium_market_id"


def block_window():
    """Trades of one pool and slot in chain order; the row key breaks ties."""
    return Window.partitionBy(MARKET, "slot").orderBy("tx_idx", "transaction_id")


SANDWICH_COLUMNS = [
    MARKET, "slot", "victim_tx_idx", "mev_type", "attacker_wallet", "victim_wallet",
    "front_signature", "victim_signature", "back_signature",
]


def _prev(c: str) -> Column:
    return F.lag(c).over(block_window())


def _next(c: str) -> Column:
    return F.lead(c).over(block_window())


def with_neighbours(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``prev_*``/``next_*`` of the rule's columns (and of ``carry``) and ``_victim``."""
    cols = ("signing_wallet", "direction", "tx_idx", "signature", "transaction_id", *carry)
    out = df.withColumns({f"prev_{c}": _prev(c) for c in cols} | {f"next_{c}": _next(c) for c in cols})
    d, w = F.col("direction"), F.col("signing_wallet")
    rule = (
        F.col(MARKET).isNotNull()
        & (F.col("prev_direction") == d)
        & (d != F.col("next_direction"))
        & (F.col("prev_signing_wallet") == F.col("next_signing_wallet"))
        & (w != F.col("prev_signing_wallet"))
        & (F.col("tx_idx") - F.col("prev_tx_idx") == 1)
        & (F.col("next_tx_idx") - F.col("tx_idx") == 1)
    )
    return out.withColumn("_victim", F.coalesce(rule, F.lit(False)))


def victim_rows(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Victim rows with their neighbours' columns."""
    return with_neighbours(df, carry).where("_victim")


def find_sandwiches(df: DataFrame, with_date: bool = False) -> DataFrame:
    """One row per sandwich: pool, slot, victim index, type, wallets and the three signatures.

    ``with_date`` adds the victim's UTC date as ``block_date_utc``.
    """
    date = [F.to_date("block_time").alias("block_date_utc")] if with_date else []
    return victim_rows(df).select(
        MARKET,
        "slot",
        F.col("tx_idx").alias("victim_tx_idx"),
        F.col("direction").alias("mev_type"),
        F.col("prev_signing_wallet").alias("attacker_wallet"),
        F.col("signing_wallet").alias("victim_wallet"),
        F.col("prev_signature").alias("front_signature"),
        F.col("signature").alias("victim_signature"),
        F.col("next_signature").alias("back_signature"),
        *date,
    )


def multi_victim_sandwiches(df: DataFrame) -> DataFrame:
    """Attacks with any number of victims between an attacker's two trades; takes matched rows with their metrics.

    Trades at consecutive indexes that go the same way form a run. Where the next trade
    turns the other way, it closes an attack if its wallet's last trade lies in that run
    with others behind it: those are the victims. A run ends once, so no victim belongs
    to two attacks.
    """
    pool = Window.partitionBy(MARKET, "slot")
    order = ("tx_idx", "transaction_id")
    rows = df.where(F.col(MARKET).isNotNull()).withColumns({
        "_place": F.row_number().over(pool.orderBy(*order)),
        "_next": F.col("tx_idx") - _prev("tx_idx") == 1,
        "_turns": F.col("direction") != _prev("direction"),
    })
    starts = ~F.coalesce(F.col("_next") & ~F.col("_turns"), F.lit(False))
    rows = rows.withColumn("_run", F.sum(starts.cast("int")).over(pool.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    front = F.struct(F.col("_place").alias("place"), F.col("_run").alias("run"), "tx_idx", "direction", "signature")
    rows = rows.withColumn("_front", F.lag(front).over(Window.partitionBy(MARKET, "slot", "signing_wallet").orderBy("_place")))
    closes = F.col("_next") & F.col("_turns") & (F.col("_front.run") == F.col("_run") - 1) & (F.col("_front.place") < F.col("_place") - 1)
    attack = F.struct(
        F.col("_front.place").alias("place"), F.col("_front.tx_idx").alias("front_tx_idx"), F.col("tx_idx").alias("back_tx_idx"),
        F.col("_front.direction").alias("mev_type"), F.col("signing_wallet").alias("attacker_wallet"),
        F.col("_front.signature").alias("front_signature"), F.col("signature").alias("back_signature"),
    )
    later = pool.orderBy(F.desc("_place")).rowsBetween(Window.unboundedPreceding, -1)
    victims = rows.withColumn("_attack", F.last(F.when(closes, attack), ignorenulls=True).over(later)).where("_place > _attack.place")
    return victims.groupBy(MARKET, "slot", "_attack").agg(
        F.count(F.lit(1)).alias("victims"),
        F.size(F.collect_set("signing_wallet")).cast("long").alias("victim_wallets"),
        F.sum("sol_amount").alias("victim_sol"),
    ).select(MARKET, "slot", "_attack.*", "victims", "victim_wallets", "victim_sol").drop("place")


def sandwich_listing(df: DataFrame) -> DataFrame:
    """All sandwiches in chain order per pool, numbered, with the SOL of the three trades and the pool's price.

    Takes matched rows with their metrics. A leg that matched several swaps shows
    the row with the most SOL, then the highest price afterwards.
    """
    from dexlens.functions.ranking import global_row_number

    trade = F.struct("sol_amount", "price_after_deal", "price_before_deal")
    place = Window.partitionBy(MARKET, "slot").orderBy("tx_idx")
    rows = df.where(F.col(MARKET).isNotNull()).withColumns(
        {"_front": F.max(trade).over(place.rangeBetween(-1, -1)), "_back": F.max(trade).over(place.rangeBetween(1, 1))}
    )
    listed = victim_rows(rows).select(
        MARKET, "slot", F.col("tx_idx").alias("victim_tx_idx"), "coin", F.col("direction").alias("mev_type"),
        F.col("prev_signing_wallet").alias("attacker_wallet"), F.col("signing_wallet").alias("victim_wallet"),
        F.col("_front.sol_amount").alias("front_sol"), F.col("sol_amount").alias("victim_sol"), F.col("_back.sol_amount").alias("back_sol"),
        F.col("_front.price_before_deal").alias("price_start"), F.col("_front.price_after_deal").alias("price_front"),
        F.col("price_after_deal").alias("price_victim"), F.col("_back.price_after_deal").alias("price_back"),
    )
    numbered = global_row_number(listed, [MARKET, "slot", "victim_tx_idx"], "position")
    return numbered.select("position", *listed.columns).orderBy("position")


def with_labels(df: DataFrame) -> DataFrame:
    """Adds ``_victim``, ``_front``, ``_back`` and ``_back_type`` over the same window.

    A front leg is the row before a victim, a back leg the row after one. A victim
    and a front leg take their own direction as type, a back leg its victim's; a row
    that closes one sandwich and opens the next takes the type of the one it opens.
    No row is both victim and leg: adjacent victims would need opposite directions.
    """
    n = with_neighbours(df)
    return n.withColumns(
        {
            "_front": F.coalesce(F.lead("_victim").over(block_window()), F.lit(False)),
            "_back": F.coalesce(F.lag("_victim").over(block_window()), F.lit(False)),
            "_back_type": F.col("prev_direction"),
        }
    )


def label_columns() -> dict[str, Column]:
    leg = F.col("_front") | F.col("_back")
    return {
        "mev_transactio_flg": F.when(leg, 1).otherwise(0).cast("int"),
        "mev_victim_flg": F.when(F.col("_victim"), 1).otherwise(0).cast("int"),
        "mev_type": F.when(F.col("_victim") | F.col("_front"), F.col("direction"))
        .when(F.col("_back"), F.col("_back_type"))
        .otherwise(F.lit("")),
    }


def label_mev(df: DataFrame) -> DataFrame:
    """Adds ``mev_transactio_flg``, ``mev_victim_flg`` and ``mev_type``; row count unchanged."""
    helper = [c for c in with_labels(df).columns if c not in df.columns]
    return with_labels(df).withColumns(label_columns()).drop(*helper)


def mev_labels(df: DataFrame) -> DataFrame:
    """The labels with the columns that identify each row."""
    return label_mev(df).select(
        "signature", "coin", "direction", MARKET, "slot", "tx_idx", "transaction_id",
        "mev_transactio_flg", "mev_victim_flg", "mev_type",
    )


def sandwich_victims(df: DataFrame) -> DataFrame:
    """The victim rows with their sandwich type (their own direction)."""
    return victim_rows(df).select(
        "signature", "signing_wallet", "coin", "direction", MARKET, "slot", "tx_idx",
        F.col("direction").alias("mev_type"),
    )


def sandwich_legs(df: DataFrame) -> DataFrame:
    """Front and back rows of every sandwich, with the type of the sandwich they belong to.

    A row closing one sandwich and opening the next appears twice, once per type.
    """
    labelled = with_labels(df).where(F.col("_front") | F.col("_back"))
    roles = F.array_compact(
        F.array(
            F.when(F.col("_front"), F.struct(F.lit("front").alias("role"), F.col("direction").alias("mev_type"))),
            F.when(F.col("_back"), F.struct(F.lit("back").alias("role"), F.col("_back_type").alias("mev_type"))),
        )
    )
    return labelled.select(
        "signature", "signing_wallet", "coin", "direction", MARKET, "slot", "tx_idx",
        F.explode(roles).alias("r"),
    ).select("signature", "signing_wallet", "coin", "direction", MARKET, "slot", "tx_idx", "r.role", "r.mev_type")


def sandwich_chains(df: DataFrame) -> DataFrame:
    """Maximal runs of sandwiches in which each back leg is the next one's front leg.

    Linked sandwiches have victims two rows apart in the block, so a chain starts at
    a victim whose row two places earlier is not a victim, and a running count of
    starts numbers the chains. The grouping keys extend the window's partitioning,
    so the aggregation adds no shuffle.
    """
    n = with_neighbours(df)
    n = n.withColumn("_start", F.col("_victim") & ~F.coalesce(F.lag("_victim", 2).over(block_window()), F.lit(False)))
    running = block_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = n.withColumn("_chain", F.sum(F.col("_start").cast("int")).over(running))
    order = F.array_sort(F.collect_list(F.struct("tx_idx", "direction")))
    return (
        n.where("_victim")
        .groupBy(MARKET, "slot", "_chain")
        .agg(
            F.count(F.lit(1)).alias("sandwiches"),
            (F.min("tx_idx") - 1).alias("first_tx_idx"),
            (F.max("tx_idx") + 1).alias("last_tx_idx"),
            F.min("prev_signing_wallet").alias("attacker_wallet"),
            F.array_join(F.transform(order, lambda x: x["direction"]), ",").alias("types"),
        )
        .where(F.col("sandwiches") >= 2)
        .select(MARKET, "slot", "first_tx_idx", "last_tx_idx", "sandwiches", "attacker_wallet", "types")
    )


PROFIT_CARRY = ("sol_amount", "fee", "base_pool_balance_before", "quote_pool_balance_before")


def sandwich_profit(enriched: DataFrame) -> DataFrame:
    """Each sandwich attacker's gain from its two legs, in SOL and in USDT.

    For a buy sandwich the attacker buys first and sells after, so the gain is
    back minus front SOL; for a sell sandwich the reverse. Fees of both legs are
    subtracted; the USDT value uses the victim row's SOL price.
    """
    v = victim_rows(enriched, PROFIT_CARRY)
    gross = F.when(F.col("direction") == "B", F.col("next_sol_amount") - F.col("prev_sol_amount")).otherwise(
        F.col("prev_sol_amount") - F.col("next_sol_amount")
    )
    return v.select(
        MARKET,
        "slot",
        F.col("tx_idx").alias("victim_tx_idx"),
        F.col("signature").alias("victim_signature"),
        F.col("direction").alias("mev_type"),
        F.col("prev_signing_wallet").alias("attacker_wallet"),
        gross.alias("gross_sol"),
        (F.col("prev_fee") + F.col("next_fee")).alias("fees_sol"),
        "sol_price",
        "usdt_amount",
        "signing_wallet",
        "coin",
        "block_time",
    ).select(
        MARKET, "slot", "victim_tx_idx", "victim_signature", "mev_type", "attacker_wallet", "gross_sol", "fees_sol",
        (F.col("gross_sol") - F.col("fees_sol")).alias("net_sol"),
        ((F.col("gross_sol") - F.col("fees_sol")) * F.col("sol_price")).alias("net_usdt"),
        F.col("usdt_amount").alias("victim_usdt"),
        F.col("signing_wallet").alias("victim_wallet"),
        "coin",
        "block_time",
    )


PROFIT_COLUMNS = [
    MARKET, "slot", "victim_tx_idx", "victim_signature", "mev_type", "attacker_wallet", "gross_sol", "fees_sol",
    "net_sol", "net_usdt", "victim_usdt",
]


def sandwich_pool_daily(enriched: DataFrame) -> DataFrame:
    """Per UTC day and pool: sandwiches, distinct attackers and victims, victims' USDT and attackers' gain."""
    return (
        sandwich_profit(enriched)
        .groupBy(F.to_date("block_time").alias("block_date_utc"), MARKET)
        .agg(
            F.count(F.lit(1)).alias("sandwiches"),
            F.countDistinct("attacker_wallet").alias("attackers"),
            F.countDistinct("victim_wallet").alias("victims"),
            F.sum("victim_usdt").alias("victim_usdt"),
            F.sum("net_sol").alias("attacker_net_sol"),
            F.sum("net_usdt").alias("attacker_net_usdt"),
        )
    )


def attacker_daily(enriched: DataFrame) -> DataFrame:
    """Per UTC day and attacker: sandwiches, distinct victims and pools, victims' USDT and the attacker's gain."""
    return (
        sandwich_profit(enriched)
        .groupBy(F.to_date("block_time").alias("block_date_utc"), "attacker_wallet")
        .agg(
            F.count(F.lit(1)).alias("sandwiches"),
            F.countDistinct("victim_wallet").alias("victims"),
            F.countDistinct(MARKET).alias("markets"),
            F.sum("victim_usdt").alias("victim_usdt"),
            F.sum("net_sol").alias("net_sol"),
            F.sum("net_usdt").alias("net_usdt"),
        )
    )


def attacker_summary(enriched: DataFrame) -> DataFrame:
    """Attackers ranked by sandwiches, then by net SOL gain (dense rank over all attackers)."""
    from dexlens.functions.ranking import global_dense_rank

    per = sandwich_profit(enriched).groupBy("attacker_wallet").agg(
        F.count(F.lit(1)).alias("sandwiches"),
        F.countDistinct("victim_wallet").alias("victims"),
        F.countDistinct(MARKET).alias("markets"),
        F.countDistinct("coin").alias("coins"),
        F.sum("net_sol").alias("net_sol"),
        F.sum("net_usdt").alias("net_usdt"),
        F.min("block_time").alias("first_time"),
        F.max("block_time").alias("last_time"),
    )
    return global_dense_rank(per, [("sandwiches", True), ("net_sol", True)])


def victim_summary(enriched: DataFrame) -> DataFrame:
    """Per victim wallet: times sandwiched, attackers, coins, exposed USDT and share of its trades."""
    victim = F.col("_victim")
    rows = with_neighbours(enriched).select(
        F.col("signing_wallet").alias("victim_wallet"),
        F.when(victim, F.col("prev_signing_wallet")).alias("attacker"),
        F.when(victim, F.col("coin")).alias("coin"),
        F.when(victim, F.col("usdt_amount")).alias("usdt"),
    )
    return (
        rows.groupBy("victim_wallet")
        .agg(
            F.count("attacker").alias("times"),
            F.countDistinct("attacker").alias("attackers"),
            F.countDistinct("coin").alias("coins"),
            F.sum("usdt").alias("victim_usdt"),
            F.count(F.lit(1)).alias("trades"),
        )
        .where("times > 0")
        .withColumn("share", F.col("times") / F.col("trades"))
    )


def victim_loss_estimate(enriched: DataFrame, pool_fee: float = 0.0025) -> DataFrame:
    """What each victim lost against trading the same amount without the front-run.

    The pool is taken as constant-product ``x * y = k`` with a ``pool_fee`` on the
    input. Without the attack the victim would have met the reserves seen before the
    front leg. A buy victim paid ``sol_amount`` for ``coin_amount`` tokens; the same
    tokens would have cost ``x0 * dy / ((y0 - dy) * (1 - fee))`` SOL. A sell victim
    got ``sol_amount`` for ``coin_amount`` tokens and would have got
    ``x0 * dy * (1 - fee) / (y0 + dy * (1 - fee))``. The loss is the difference, in
    SOL and at the victim's SOL price in USDT; it is NULL when reserves are unknown.
    """
    v = victim_rows(enriched, PROFIT_CARRY)
    x0, y0 = F.col("prev_base_pool_balance_before"), F.col("prev_quote_pool_balance_before")
    dy, dx = F.col("coin_amount"), F.col("sol_amount")
    keep = F.lit(1.0 - pool_fee)
    fair_cost = F.try_divide(x0 * dy, (y0 - dy) * keep)
    fair_proceeds = F.try_divide(x0 * dy * keep, y0 + dy * keep)
    valid = (x0 > 0) & (y0 > 0) & ((F.col("direction") == "S") | (y0 > dy))
    loss = F.when(valid, F.when(F.col("direction") == "B", dx - fair_cost).otherwise(fair_proceeds - dx))
    return v.select(
        MARKET,
        "slot",
        F.col("tx_idx").alias("victim_tx_idx"),
        F.col("signature").alias("victim_signature"),
        F.to_date("block_time").alias("block_date_utc"),
        F.col("direction").alias("mev_type"),
        F.col("signing_wallet").alias("victim_wallet"),
        F.col("prev_signing_wallet").alias("attacker_wallet"),
        "coin",
        "sol_amount",
        "coin_amount",
        F.try_divide(x0, y0).alias("pre_attack_price"),
        F.try_divide(dx, dy).alias("execution_price"),
        loss.alias("loss_sol"),
        (loss * F.col("sol_price")).alias("loss_usdt"),
    )


def victim_loss_daily(enriched: DataFrame, pool_fee: float = 0.0025) -> DataFrame:
    """Per UTC day and coin: sandwiched trades and the estimated loss of their victims.

    ``estimated`` counts victims whose loss could be estimated (known reserves);
    sums skip the others.
    """
    losses = victim_loss_estimate(enriched, pool_fee)
    return (
        losses.groupBy("block_date_utc", "coin")
        .agg(
            F.count(F.lit(1)).alias("victims"),
            F.count("loss_sol").alias("estimated"),
            F.sum("loss_sol").alias("loss_sol"),
            F.sum("loss_usdt").alias("loss_usdt"),
            F.sum("sol_amount").alias("victim_sol"),
        )
    )


def attacker_wallet_clusters(enriched: DataFrame) -> DataFrame:
    """Attacker wallets grouped into likely operators.

    Two attackers are linked by a hand-off: in one pool and block, the back leg of
    one attacker's sandwich is followed directly by the front leg of another
    attacker's sandwich (victims three rows apart). Back-to-back bundles from
    different wallets in the same pool and block point to one operator rotating
    wallets. Each sandwich is compared only with the next one in its block, so no
    pairs are formed inside a block. Links chain: a cluster is a connected
    component, and its id is its smallest wallet; a wallet without links is its
    own cluster. One row per attacker wallet, with its own and its cluster's
    sandwich counts.
    """
    from dexlens.functions.graph import connected_components

    checkpoint_root(enriched.sparkSession)
    v = victim_rows(enriched).select(F.col("prev_signing_wallet").alias("attacker_wallet"), MARKET, "slot", "tx_idx").checkpoint()
    by_block = Window.partitionBy(MARKET, "slot").orderBy("tx_idx")
    handoffs = (
        v.withColumns({"next_attacker": F.lead("attacker_wallet").over(by_block),
                       "next_idx": F.lead("tx_idx").over(by_block)})
        .where((F.col("next_idx") - F.col("tx_idx") == 3) & (F.col("next_attacker") != F.col("attacker_wallet")))
        .select(F.concat_ws("|", F.col(MARKET), F.col("slot").cast("string"), F.col("tx_idx").cast("string")).alias("group"),
                F.array("attacker_wallet", "next_attacker").alias("pair"))
    )
    links = handoffs.select(F.explode("pair").alias("member"), "group")
    clusters = connected_components(links)
    per_wallet = v.groupBy("attacker_wallet").agg(F.count(F.lit(1)).alias("sandwiches"))
    joined = per_wallet.join(clusters, per_wallet["attacker_wallet"] == clusters["member"], "left").select(
        "attacker_wallet", "sandwiches", F.coalesce("component", "attacker_wallet").alias("cluster_id")
    )
    per_cluster = joined.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_wallets"), F.sum("sandwiches").alias("cluster_sandwiches")
    )
    return joined.join(per_cluster, "cluster_id").select(
        "attacker_wallet", "cluster_id", "cluster_wallets", "sandwiches", "cluster_sandwiches",
    )
