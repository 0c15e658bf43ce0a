"""Gains first in first out against a queue of purchases; launch buys worked by hand."""

import datetime as dt
import random
from collections import defaultdict, deque

import pytest

from dexlens.operators.wallets import launch_snipers, realized_gains
from dexlens.schemas import FIRST_TRADES, TRADES

START = dt.datetime(2025, 2, 15, 12)


def trade(seconds, wallet, coin, direction, tokens, lamports, idx=1):
    sign = 1 if direction == "B" else -1
    return (START + dt.timedelta(seconds=seconds), f"{wallet}{seconds}-{idx}", wallet, coin, direction, seconds, idx, sign * tokens, -sign * lamports, None, None, 1, 1)


def by_queue(rows):
    """Matches every sale with the purchases at the head of a queue."""
    found = {}
    groups = defaultdict(list)
    for r in set(rows):
        groups[r[2], r[3]].append(r)
    for key, trades in groups.items():
        held, matched, unmatched, cost, proceeds, seconds = deque(), 0, 0, 0.0, 0.0, 0
        for time, _, _, _, direction, _, _, tokens, lamports, *_ in sorted(trades, key=lambda r: (r[5], r[6], r[4], r[0], abs(r[7]), abs(r[8]))):
            left, price = abs(tokens), abs(lamports) / abs(tokens) if tokens else 0
            if direction == "B":
                held.append([left, price, time])
                continue
            while left and held:
                n = min(left, held[0][0])
                matched, cost, proceeds = matched + n, cost + n * held[0][1], proceeds + n * price
                seconds += n * (time - held[0][2]).total_seconds()
                left, held[0][0] = left - n, held[0][0] - n
                if not held[0][0]:
                    held.popleft()
            unmatched += left
        if any(r[4] == "S" for r in trades):
            found[key] = [matched * 1e-6, unmatched * 1e-6, sum(h[0] for h in held) * 1e-6, cost * 1e-9, proceeds * 1e-9, (proceeds - cost) * 1e-9,
                          seconds / matched if matched else None]
    return found


def test_gains_equal_a_queue_of_purchases(spark):
    dice = random.Random(5)
    rows = [trade(dice.randrange(400), dice.choice("abc"), dice.choice("xyz"), dice.choice("BS"), dice.choice([0, 1, 5, 70, 10**15]), dice.randrange(10**9), dice.randrange(3))
            for _ in range(600)]
    rows += rows[:50] + [trade(1, "only", "x", "B", 5, 5), trade(1, "late", "x", "S", 5, 5), trade(2, "late", "x", "B", 5, 5)]
    got = {(r[0], r[1]): list(r[2:]) for r in realized_gains(spark.createDataFrame(rows, TRADES)).collect()}
    expected = by_queue(rows)
    assert got.keys() == expected.keys() and ("only", "x") not in got
    for key, values in expected.items():
        assert got[key][:-1] == pytest.approx(values[:-1], rel=1e-9, abs=1e-9), key
        assert got[key][-1] == (values[-1] if values[-1] is None else pytest.approx(values[-1], rel=1e-9)), key
    assert realized_gains(spark.createDataFrame([], TRADES)).count() == 0


def test_wallets_that_buy_at_launch(spark):
    launches = [("x", "2025-02-15 12:00:00", START.date()), ("y", "2025-02-15 12:00:30", START.date())]
    rows = [
        trade(0, "fast", "x", "B", 1, 10), trade(0, "fast", "x", "B", 1, 10), trade(500, "fast", "x", "S", 1, 50), trade(600, "fast", "x", "B", 1, 5),
        trade(89, "fast", "y", "B", 1, 7), trade(90, "slow", "y", "B", 1, 7), trade(29, "soon", "y", "B", 1, 7), trade(5, "seller", "x", "S", 1, 7),
        trade(1, "fast", "unknown", "B", 1, 1000),
    ]
    got = launch_snipers(spark.createDataFrame(rows, TRADES), spark.createDataFrame(launches, FIRST_TRADES)).collect()
    assert [r[0] for r in got] == ["fast"]
    assert list(got[0][1:]) == pytest.approx([2, 17e-9, 22e-9, 50e-9, 28e-9])
