"""Attacks with several victims against brute force over random blocks, and against the single-victim rule."""

import random

from dexlens.operators import enrich as en
from dexlens.operators.mev import find_sandwiches, multi_victim_sandwiches
from dexlens.sources import read_swaps, read_trades
from tests.conftest import sf

COLUMNS = "raydium_market_id string, slot long, tx_idx long, transaction_id string, signing_wallet string, direction string, signature string, sol_amount double"


def brute(rows):
    found, blocks = [], {}
    for r in sorted(rows, key=lambda r: r[:4]):
        blocks.setdefault(r[:2], []).append(r)
    for (pool, slot), block in blocks.items():
        for i, front in enumerate(block):
            for j in range(i + 2, len(block)):
                part, victims, back = block[i:j + 1], block[i + 1:j], block[j]
                if (all(b[2] - a[2] == 1 for a, b in zip(part, part[1:])) and front[4] == back[4] and front[5] != back[5]
                        and all(v[5] == front[5] and v[4] != front[4] for v in victims)):
                    found.append((pool, slot, front[2], back[2], front[5], front[4], front[6], back[6], len(victims), len({v[4] for v in victims}), float(sum(v[7] for v in victims))))
    return sorted(found)


def test_attacks_equal_brute_force(spark):
    rng, rows = random.Random(3), []
    for slot in range(150):
        place = 0
        for i in range(rng.randint(1, 25)):
            place += rng.choice([1, 1, 1, 1, 1, 1, 0, 2])
            rows.append((f"p{slot % 3}", slot, place, f"{slot}-{i:03}", rng.choice("abc"), rng.choice("BBS"), f"s{slot}-{i}", float(rng.randint(1, 9))))
    expected = brute(rows)
    assert max(r[8] for r in expected) > 3
    df = spark.createDataFrame(rows + [(None, *r[1:]) for r in rows[:50]], COLUMNS)
    assert sorted(tuple(r) for r in multi_victim_sandwiches(df).collect()) == expected


def test_attacks_with_one_victim_are_the_sandwiches(spark):
    rows = en.add_metrics(en.matched_trades(read_trades(spark, sf("sf0.01")), read_swaps(spark, sf("sf0.01")))).checkpoint()
    single = {(r.raydium_market_id, r.slot, r.front_tx_idx + 1, r.attacker_wallet, r.mev_type) for r in multi_victim_sandwiches(rows).where("victims = 1").collect()}
    assert single == {(r.raydium_market_id, r.slot, r.victim_tx_idx, r.attacker_wallet, r.mev_type) for r in find_sandwiches(rows).collect()}
    assert single
