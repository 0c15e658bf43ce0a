"""Hand-built block sequences for the sandwich rule and its labels.

Wallet and market names are made up for the tests.
"""

import pytest

from dexlens.operators import mev

COLUMNS = "raydium_market_id string, slot long, tx_idx long, transaction_id string, signing_wallet string, direction string, signature string, coin string"


def frame(spark, trades, market="M1", slot=100):
    """trades: list of 'wallet:dir' or (wallet_dir, tx_idx[, slot[, market]])."""
    rows = []
    for i, t in enumerate(trades):
        if isinstance(t, str):
            t = (t, i + 1)
        spec, idx = t[0], t[1]
        s = t[2] if len(t) > 2 else slot
        m = t[3] if len(t) > 3 else market
        wallet, d = spec.split(":")
        rows.append((m, s, idx, f"id{i:03d}", wallet, d, f"sig{i}", "C1"))
    return spark.createDataFrame(rows, COLUMNS)


def labels(spark, trades, **kw):
    df = mev.label_mev(frame(spark, trades, **kw)).orderBy("transaction_id")
    return [(r.mev_transactio_flg, r.mev_victim_flg, r.mev_type) for r in df.collect()]


def test_buy_sandwich(spark):
    assert labels(spark, ["a:B", "v:B", "a:S"]) == [(1, 0, "B"), (0, 1, "B"), (1, 0, "B")]


def test_sell_sandwich(spark):
    assert labels(spark, ["a:S", "v:S", "a:B"]) == [(1, 0, "S"), (0, 1, "S"), (1, 0, "S")]


@pytest.mark.parametrize(
    "trades",
    [
        ["a:B", "a:B", "a:S"],  # one wallet
        ["a:B", "v:B", "c:S"],  # different outer wallets
        ["a:B", "v:B", "a:B"],  # no reversal
        ["a:B", "v:S", "a:S"],  # middle trade goes the other way
        ["a:B", "v:B", "w:B", "a:S"],  # two victims
        [("a:B", 1), ("v:B", 2), ("a:S", 4)],  # index gap
        [("a:B", 1), ("v:B", 2), ("a:S", 3, 101)],  # last trade in another slot
        [("a:B", 1), ("v:B", 2), ("a:S", 3, 100, "M2")],  # last trade in another pool
        [("a:B", 1), ("v:B", 2), ("v:B", 2), ("a:S", 3)],  # victim with two rows at one index
    ],
)
def test_near_misses(spark, trades):
    assert all(flags == (0, 0, "") for flags in labels(spark, trades))
    assert mev.find_sandwiches(frame(spark, trades)).count() == 0


def test_no_market_is_never_a_sandwich(spark):
    df = frame(spark, ["a:B", "v:B", "a:S"], market=None)
    assert mev.find_sandwiches(df).count() == 0
    assert all(flags == (0, 0, "") for flags in labels(spark, ["a:B", "v:B", "a:S"], market=None))


def test_shared_leg(spark):
    trades = ["a:B", "v:B", "a:S", "w:S", "a:B"]
    assert [t for _, _, t in labels(spark, trades)] == ["B", "B", "S", "S", "S"]
    assert [f for f, _, _ in labels(spark, trades)] == [1, 0, 1, 0, 1]
    legs = mev.sandwich_legs(frame(spark, trades)).orderBy("tx_idx", "role").collect()
    assert [(r.tx_idx, r.role, r.mev_type) for r in legs] == [
        (1, "front", "B"), (3, "back", "B"), (3, "front", "S"), (5, "back", "S"),
    ]
    chains = mev.sandwich_chains(frame(spark, trades)).collect()
    assert [(c.first_tx_idx, c.last_tx_idx, c.sandwiches, c.attacker_wallet, c.types) for c in chains] == [
        (1, 5, 2, "a", "B,S")
    ]


def test_sandwich_listing(spark):
    s = mev.find_sandwiches(frame(spark, ["x:S", "a:B", "v:B", "a:S"])).collect()
    assert len(s) == 1
    r = s[0]
    assert (r.victim_tx_idx, r.mev_type, r.attacker_wallet, r.victim_wallet) == (3, "B", "a", "v")
    assert (r.front_signature, r.victim_signature, r.back_signature) == ("sig1", "sig2", "sig3")


def test_input_order_does_not_matter(spark):
    trades = ["a:B", "v:B", "a:S", "w:S", "a:B", "b:S", "u:S", "b:B"]
    df = frame(spark, trades)
    shuffled = df.orderBy("signature", ascending=False).repartition(3)
    a = sorted(mev.label_mev(df).collect())
    b = sorted(mev.label_mev(shuffled).collect())
    assert a == b


def test_victim_loss_on_constant_product_pool(spark):
    # Pool before the front leg: 100 SOL and 1,000,000 tokens. The victim buys
    # 10,000 tokens for 1.2 SOL after the front-run; without it, and with a 0.25%
    # fee, those tokens cost 100 * 10000 / ((1e6 - 10000) * 0.9975) SOL.
    from pyspark.sql import functions as F

    df = frame(spark, ["a:B", "v:B", "a:S"]).withColumns({
        "sol_amount": F.lit(1.2), "coin_amount": F.lit(10000.0), "fee": F.lit(0.0), "sol_price": F.lit(200.0),
        "usdt_amount": F.lit(240.0), "block_time": F.lit("2025-02-16 12:00:00").cast("timestamp"),
        "base_pool_balance_before": F.lit(100.0), "quote_pool_balance_before": F.lit(1_000_000.0),
    })
    r = mev.victim_loss_estimate(df).first()
    fair = 100 * 10000 / ((1_000_000 - 10000) * 0.9975)
    assert abs(r.loss_sol - (1.2 - fair)) < 1e-12
    assert abs(r.loss_usdt - (1.2 - fair) * 200) < 1e-9
    d = mev.victim_loss_daily(df).first()
    assert (d.victims, d.estimated) == (1, 1)
