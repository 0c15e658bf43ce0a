"""Reports on the stored table, and the ordered listing of sandwiches."""

import datetime as dt

from dexlens.__main__ import STORED_REPORTS, main
from dexlens.operators import mev
from dexlens.plans import batch, runs
from dexlens.session import scratch_path
from tests.compare import assert_same, rows_of_spark
from tests.conftest import sf


def test_stored_days_give_the_rows_of_the_raw_tables(spark):
    target = scratch_path(spark, "enriched")
    batch.enriched_trades(spark, sf("odd"), target)
    days = [f"2025-02-{d}" for d in range(15, 20)]
    raw = mev.attacker_daily(batch.enriched_base(batch.load_inputs(spark, sf("odd")))).where(f"block_date_utc between '{days[0]}' and '{days[-1]}'")
    together = rows_of_spark(mev.attacker_daily(batch.read_stored_days(spark, target, days[0], days[-1])))
    assert together
    assert_same(together, rows_of_spark(raw), "raw tables")
    single = [row for d in days for row in rows_of_spark(mev.attacker_daily(batch.read_stored_days(spark, target, d, d)))]
    assert len(single) == len(together) and {r[:5] for r in single} == {r[:5] for r in together}
    for name in STORED_REPORTS:  # each runs on the stored columns
        STORED_REPORTS[name](batch.read_stored_days(spark, target, days[0], days[0])).schema
    out = scratch_path(spark, "report")
    main(["stored-report", "attacker_daily", "--table", target, "--first", days[0], "--last", days[-1], "--out", out])
    assert_same(rows_of_spark(spark.read.parquet(out)), together, "command line")
    plan = batch.read_stored_days(spark, target, days[1], days[1])._jdf.queryExecution().executedPlan().toString()
    assert "block_date_utc" in plan.split("PartitionFilters:")[1].split("PushedFilters")[0]


def test_listing_is_complete_and_in_order(spark):
    rows = runs.sandwich_listing(spark, sf("odd")).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    places = [(r.raydium_market_id, r.slot, r.victim_tx_idx) for r in rows]
    assert places == sorted(places)
    assert set(places) == {(r.raydium_market_id, r.slot, r.victim_tx_idx) for r in runs.sandwiches(spark, sf("odd")).collect()}


def test_listing_shows_the_largest_row_of_each_leg(spark):
    def row(idx, wallet, direction, sol, price, key):
        return ("pool", 7, idx, wallet, direction, "coin", f"s{idx}", key, sol, price - 1, price, dt.datetime(2025, 2, 15))

    rows = [row(1, "a", "B", 3.0, 10.0, "k1"), row(1, "a", "B", 2.0, 99.0, "k2"), row(2, "v", "B", 5.0, 12.0, "k3"),
            row(3, "a", "S", 4.0, 8.0, "k4"), row(3, "a", "S", 4.0, 9.0, "k5")]
    names = "raydium_market_id slot tx_idx signing_wallet direction coin signature transaction_id sol_amount price_before_deal price_after_deal block_time"
    got = mev.sandwich_listing(spark.createDataFrame(rows, names.split())).collect()
    assert [tuple(r) for r in got] == [(1, "pool", 7, 2, "coin", "B", "a", "v", 3.0, 5.0, 4.0, 9.0, 10.0, 12.0, 9.0)]
