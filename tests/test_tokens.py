"""The insert-only first-trade table: the daily update, its replay, and stale entries."""

import datetime as dt

from pyspark.sql import functions as F

from dexlens.constants import SOL_MINT
from dexlens.operators import tokens
from dexlens.plans import batch, cycles, tables
from dexlens.schemas import FIRST_TRADES, SWAPS
from dexlens.session import scratch_path
from tests.conftest import sf


def test_day_by_day_updates_equal_the_replay(spark):
    source = sf("odd")
    inputs = batch.load_inputs(spark, source)
    state = scratch_path(spark, "state")
    tables.init_state(inputs.known, state)
    days = sorted({r.d for r in inputs.swaps.select(F.to_date("block_time").alias("d")).distinct().collect()})
    for day in days:
        cycles.add_new_tokens(spark, source, state, [day])
        assert cycles.add_new_tokens(spark, source, state, [day]).count() == 0  # rerun adds nothing
    stepped = sorted(tokens.listed_first_trades(tables.read_state(spark, state)).collect())
    replayed = sorted(tokens.replay_first_trade_dict(inputs.swaps, inputs.known).collect())
    assert stepped == replayed


def test_listed_coins_are_never_revised(spark):
    swaps = spark.createDataFrame(
        [
            (dt.datetime(2025, 2, 16, 8), "s1", "M1", SOL_MINT, "KNOWN", "B", 1, 1, 1, 1),
            (dt.datetime(2025, 2, 16, 9), "s2", "M2", SOL_MINT, "NEW", "S", 1, 1, 1, 1),
            (dt.datetime(2025, 2, 16, 7), "s3", "M3", "NEW", "USDC-made-up", "B", 1, 1, 1, 1),
        ],
        SWAPS,
    )
    known = spark.createDataFrame(
        [("KNOWN", "2025-02-16 10:00:00", dt.date(2025, 2, 16)), ("KNOWN", "2025-02-17 00:00:00", dt.date(2025, 2, 17))],
        FIRST_TRADES,
    )
    fresh = tokens.new_tokens(swaps, known, "2025-02-16").collect()
    assert [(r.coin, r.token_first_trade_time_utc) for r in fresh] == [("NEW", "2025-02-16 07:00:00")]
    replay = {r.coin: r.token_first_trade_time_utc for r in tokens.replay_first_trade_dict(swaps, known).collect()}
    assert replay == {"KNOWN": "2025-02-16 10:00:00", "NEW": "2025-02-16 07:00:00"}
    stale = tokens.stale_first_trades(swaps, known).collect()
    assert [(r.coin, r.lag_seconds) for r in stale] == [("KNOWN", 7200)]


def test_a_cycle_reads_only_the_partitions_of_its_coins(spark):
    state = scratch_path(spark, "state")
    known = spark.createDataFrame([(f"coin{i}", "2025-02-01 00:00:00", dt.date(2025, 2, 1)) for i in range(400)], FIRST_TRADES)
    tables.init_state(known, state, coins_per_prefix=10)
    late = spark.createDataFrame([("late", "2025-02-02 00:00:00", dt.date(2025, 2, 2))], FIRST_TRADES)
    tables.append_first_trades(late, state)
    assert sorted(tables.read_state(spark, state).collect()) == sorted(known.union(late).collect())

    few = spark.createDataFrame([("coin7",), ("coin7",), ("coin8",), ("unknown",), (None,)], "coin string")
    read = tables.read_state(spark, state, few)
    scan = read._jdf.queryExecution().executedPlan().toString()
    assert "hash_prefix" in scan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    coins = {r.coin for r in read.collect()}
    assert {"coin7", "coin8", "late"} <= coins and len(coins) < 40


def test_cycles_give_the_same_rows_from_a_sorted_state(spark):
    source = sf("sf0.001")
    rows = []
    for coins_per_prefix in (1, 10**6):
        target, state = scratch_path(spark, "target"), scratch_path(spark, "state")
        tables.init_state(batch.load_inputs(spark, source).known, state, coins_per_prefix)
        done = cycles.enrich_window(spark, source, target, state, "2025-02-15 00:00:00", "2025-02-16 00:00:00")
        rows.append((sorted(done.collect(), key=str), sorted(tables.read_state(spark, state).collect(), key=str)))
    assert rows[0] == rows[1] and rows[0][0]
