"""Reports over ranges of days from stored daily summaries, against the enriched rows themselves."""

import datetime as dt
import random

from pyspark.sql import functions as F

from dexlens.plans import summaries

COLUMNS = "block_date_utc date, coin string, signing_wallet string, slippage_perc double"


def test_ranges_are_answered_within_the_stated_error(spark, tmp_path):
    rng, path = random.Random(6), f"{tmp_path}/summaries"
    days = [dt.date(2025, 2, day) for day in range(14, 20)]
    rows = [(rng.choice(days), coin, f"w{rng.randint(0, wallets)}", None if coin == "still" else rng.gauss(0, 1))
            for coin, n, wallets in (("busy", 20_000, 3000), ("small", 30, 9), ("still", 40, 5)) for _ in range(n)]
    table = spark.createDataFrame(rows, COLUMNS).checkpoint()
    summaries.store_summaries(table.where(F.col("block_date_utc") < days[3]), path)
    before = {f: f for f in spark.read.parquet(path).inputFiles()}
    summaries.store_summaries(table.where(F.col("block_date_utc") >= days[3]), path)
    assert set(before) <= set(spark.read.parquet(path).inputFiles())
    got = {r.coin: r for r in summaries.coin_range_report(spark, path, "2025-02-15", "2025-02-18").collect()}
    for coin, r in got.items():
        held = [x for x in rows if x[1] == coin and days[1] <= x[0] <= days[4]]
        wallets, moves = len({x[2] for x in held}), sorted(x[3] for x in held if x[3] is not None)
        assert r["rows"] == len(held) and abs(r.wallets - wallets) <= max(5, wallets / 10)
        for rank, value in ((0.5, r.p50), (0.99, r.p99)):
            if not moves:
                assert value is None
                continue
            assert abs(moves.index(value) - rank * len(moves)) <= max(1, len(moves) / 100) + 1
    assert set(got) == {"busy", "small", "still"}
