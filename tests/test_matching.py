"""Streamed matches: late swaps, repeated deliveries, a restart, and trades that wait until the end."""

import datetime as dt

from dexlens import schemas
from dexlens.constants import SOL_MINT
from dexlens.operators.enrich import attach_reserves
from dexlens.plans import runs
from dexlens.sources import read_swaps, read_trades
from dexlens.sources.tables import stream_table
from dexlens.streaming import matching
from tests.compare import rows_of_spark
from tests.conftest import sf

START = dt.datetime(2025, 2, 15)


def trade(minutes, signature):
    return (START + dt.timedelta(minutes=minutes), signature, "wallet", "coin", "B", minutes, 1, 10, -20, None, None, 1, 1)


def swap(minutes, signature):
    return (START + dt.timedelta(minutes=minutes), signature, "pool", "coin", SOL_MINT, "B", 100, 90, 50, 60)


def test_late_swaps_match_once_and_waiting_trades_come_last(spark, tmp_path):
    tin, sin, target, checkpoint = (f"{tmp_path}/{name}" for name in ("trades", "swaps", "out", "checkpoint"))

    def run(trades, swaps):
        """One bounded run over newly arrived files; returns what is stored afterwards."""
        spark.createDataFrame(trades, schemas.TRADES).coalesce(1).write.mode("append").parquet(tin)
        spark.createDataFrame(swaps, schemas.SWAPS).coalesce(1).write.mode("append").parquet(sin)
        query = matching.match_stream(stream_table(spark, tin, "trades", schemas.TRADES), stream_table(spark, sin, "swaps", schemas.SWAPS), target, checkpoint)
        query.awaitTermination()
        return query, sorted((r.signature, r.raydium_market_id) for r in matching.read_matches(spark, target).collect())

    _, found = run([trade(0, "a"), trade(1, "late"), trade(2, "lost")], [swap(0, "a"), swap(1, "a0")])
    assert found == [("a", "pool")]
    _, found = run([trade(0, "a"), trade(40, "b")], [swap(0, "a"), swap(31, "late"), swap(40, "b")])
    assert found == [("a", "pool"), ("b", "pool"), ("late", "pool")]
    query, found = run([trade(300, "c")], [swap(300, "d")])
    assert [f for f in found if f[0] != "lost"] == [("a", "pool"), ("b", "pool"), ("late", "pool")]
    for _ in range(2):
        matching.finish_matches(spark.read.schema(schemas.TRADES).parquet(tin), query, target)
        found = sorted((r.signature, r.raydium_market_id) for r in matching.read_matches(spark, target).collect())
        assert found == [("a", "pool"), ("b", "pool"), ("c", None), ("late", "pool"), ("lost", None)]


def test_whole_input_gives_the_batch_result(spark):
    source = sf("sf0.001")
    expected = attach_reserves(read_trades(spark, source), read_swaps(spark, source))
    assert rows_of_spark(runs.stream_matched_trades(spark, source)) == rows_of_spark(expected)
