"""Plan shape: pushed-down time filters, one shuffle per join side, one for the labels, no Python."""

from dexlens.operators.enrich import matched_trades
from dexlens.operators.mev import label_mev
from dexlens.operators.normalize import time_window
from dexlens.plans import batch
from dexlens.sources import read_swaps, read_trades
from tests.conftest import sf


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_reaches_the_scan(spark):
    df = time_window(read_trades(spark, sf("sf0.01")), "2025-02-15 23:55:00", "2025-02-16 00:05:00")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(block_time), GreaterThanOrEqual(block_time" in text or (
        "GreaterThanOrEqual(block_time" in text and "LessThan(block_time" in text
    )


def test_scans_read_only_needed_columns(spark):
    source = sf("sf0.01")
    df = matched_trades(read_trades(spark, source), read_swaps(spark, source)).select("transaction_id")
    text = plan(df)
    swap_scan = [line for line in text.splitlines() if "swaps.parquet" in line]
    assert swap_scan and all("block_time" not in line.split("ReadSchema")[-1] for line in swap_scan)


def test_join_sides_shuffle_once_and_labels_once(spark):
    source = sf("sf0.01")
    inputs = batch.load_inputs(spark, source)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        m = matched_trades(inputs.trades, inputs.swaps)
        before = plan(m).count("Exchange hashpartitioning")
        after = plan(label_mev(m)).count("Exchange hashpartitioning")
        assert before == 2
        assert after == before + 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_no_python_in_the_enrichment(spark):
    text = plan(batch.build_enriched(batch.load_inputs(spark, sf("sf0.001"))))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_shuffle_join_beyond_the_broadcast_bound_gives_the_same_rows(spark):
    from dexlens.plans.batch import Settings

    inputs = batch.load_inputs(spark, sf("sf0.001"))
    small = batch.build_enriched(inputs, settings=Settings(max_broadcast_bytes=1))
    default = batch.build_enriched(inputs)
    assert "strategy=broadcast" not in small._jdf.queryExecution().logical().toString()
    assert "strategy=broadcast" in default._jdf.queryExecution().logical().toString()
    assert sorted(small.collect()) == sorted(default.collect())
