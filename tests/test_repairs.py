"""Hand-worked cases: late swaps across midnight, emptied days, ranks of sums, lost swaps, stray text."""

import datetime as dt

from dexlens.constants import SOL_MINT
from dexlens.operators.quality import price_gaps, reserve_continuity_breaks, swaps_without_trade
from dexlens.plans.cycles import rebuild_days
from dexlens.schemas import CANDLE_PAGES, FIRST_TRADES, SWAPS, TRADES
from dexlens.sources.candles import candle_page_quarantine, decode_candles

LATE = dt.datetime(2025, 2, 15, 23, 30)


def trade(time, signature):
    return (time, signature, "wallet", "coin", "B", 5, 1, 10, -20, None, None, 1, 1)


def swap(time, signature, before=100):
    return (time, signature, "pool", "coin", SOL_MINT, "B", before, 90, 50, 60)


def write(spark, folder, trades, swaps):
    tables = {"trades": (trades, TRADES), "swaps": (swaps, SWAPS), "candle_pages": ([], CANDLE_PAGES), "token_first_trades": ([], FIRST_TRADES)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_rebuild_matches_swaps_of_any_time_and_empties_days_without_trades(spark, tmp_path):
    write(spark, f"{tmp_path}/a", [trade(LATE, "s1"), trade(LATE + dt.timedelta(days=1), "s2")], [swap(LATE + dt.timedelta(hours=1), "s1")])
    write(spark, f"{tmp_path}/b", [trade(LATE, "s1")], [swap(LATE + dt.timedelta(hours=1), "s1")])
    days, target = ["2025-02-15", "2025-02-16"], f"{tmp_path}/table"
    first = rebuild_days(spark, f"{tmp_path}/a", target, days).collect()
    assert {r.signature: r.raydium_market_id for r in first} == {"s1": "pool", "s2": None}
    assert [r.signature for r in rebuild_days(spark, f"{tmp_path}/b", target, days).collect()] == ["s1"]


def test_lost_swaps_that_differ_in_reserves_are_listed_each(spark):
    swaps = spark.createDataFrame([swap(LATE, "s1"), swap(LATE, "s1", 101), swap(LATE, "s1"), swap(LATE, "s2")], SWAPS)
    lost = swaps_without_trade(spark.createDataFrame([trade(LATE, "s2")], TRADES), swaps).collect()
    assert [tuple(r) for r in lost] == [("s1", "coin", "pool", "B")] * 2


def test_minutes_without_a_price(spark):
    trades = spark.createDataFrame([trade(LATE, "a"), trade(LATE, "a"), trade(LATE, "b"), trade(LATE + dt.timedelta(minutes=1), "c")], TRADES)
    prices = spark.createDataFrame([(LATE + dt.timedelta(minutes=1), 2.0)], "minute timestamp, sol_price double")
    assert [tuple(r) for r in price_gaps(trades, prices).collect()] == [(LATE, 2)]


def test_stray_text_behind_candles_is_malformed(spark):
    good = "[[1,2,3,4,5,6,7,8,9,10,11,12]]"
    bodies = [good, f" {good}\n", good + " x", good + good, f"{good},{good}", '{"code":1}', good[:-1], "[]", None, '{"code":1} x']  # made up for the test
    pages = spark.createDataFrame([(i, LATE, "SOLUSDT", 0, 0, b) for i, b in enumerate(bodies)], CANDLE_PAGES)
    assert {r.page_id for r in decode_candles(pages).collect()} == {0, 1}
    assert {r.page_id: r.reason for r in candle_page_quarantine(pages).collect()} == {2: "malformed", 3: "malformed", 4: "malformed", 5: "error", 6: "malformed", 8: "malformed", 9: "malformed"}


def test_a_buy_and_a_sale_of_one_transaction_follow_their_reserves(spark):
    """The buy begins where the pool stood; sorted by direction the sale would come first. Where nothing fits, the smallest reserve does."""
    one = [("s0", "B", 100, 90, 50, 55), ("s1", "B", 90, 80, 55, 60), ("s1", "S", 80, 85, 60, 57), ("s2", "B", 85, 70, 57, 65), ("s2", "B", 60, 50, 70, 80)]
    rows = [(LATE, s, "pool", "coin", SOL_MINT, d, q0, q1, b0, b1) for s, d, b0, b1, q0, q1 in one]
    trades = [(LATE, s, "wallet", "coin", d, slot, 1, 10, -20, None, None, 1, 1) for slot, s in enumerate(["s0", "s1", "s2"]) for d in "BS"]
    breaks = reserve_continuity_breaks(spark.createDataFrame(trades, TRADES), spark.createDataFrame(rows, SWAPS)).collect()
    assert [(r.signature, r.base_gap, r.quote_gap) for r in breaks] == [("s2", -25, 13), ("s2", 35, -23)]


def test_two_sales_of_one_transaction_continue_each_other(spark):
    """The pool's SOL falls with each of them, so the one that meets the higher reserve comes first."""
    swaps = [("s1", 100, 90, 50, 60), ("s1", 90, 80, 60, 70), ("s2", 80, 85, 70, 65), ("s2", 85, 95, 65, 55), ("s3", 94, 99, 55, 50)]
    rows = [(LATE, s, "pool", SOL_MINT, "coin", "S", *reserves) for s, *reserves in swaps]
    trades = [(LATE, s, "wallet", "coin", d, slot, 1, 10, -20, None, None, 1, 1) for slot, s in enumerate(["s1", "s2", "s3"]) for d in "BS"]
    breaks = reserve_continuity_breaks(spark.createDataFrame(trades, TRADES), spark.createDataFrame(rows, SWAPS)).collect()
    assert [(r.signature, r.base_gap, r.quote_gap) for r in breaks] == [("s3", -1, 0)]
