"""Streams against the batch build: a slot split across files, a restart, a late row."""

import datetime as dt
from dexlens.operators.enrich import matched_trades
from dexlens.operators.mev import find_sandwiches
from dexlens.plans import batch
from tests.test_maintenance import inputs as made_inputs


def _write(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_swaps_do_not_pass_through_the_driver(spark, tmp_path):
    """Swaps join trades where both lie, also when Spark takes them for a small table."""
    inputs = batch.load_inputs(spark, made_inputs(spark, str(tmp_path), n=10))
    plan = matched_trades(inputs.trades, inputs.swaps)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
