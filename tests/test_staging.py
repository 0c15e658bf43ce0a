"""Raw tables stored by date and signature: same matches as from the raw ones, and no shuffle to find them."""

from dexlens.operators.enrich import attach_reserves
from dexlens.plans import staging
from dexlens.session import scratch_path
from dexlens.sources import read_swaps, read_trades
from tests.conftest import sf


def test_stored_tables_match_as_the_raw_ones_without_a_shuffle(spark):
    for folder in ("sf0.001", "odd"):
        source, location = sf(folder), scratch_path(spark, "staged")
        names = staging.table_names(location)
        counts = [sorted(map(str, staging.stage_raw_tables(spark, source, location, names, 8).collect())) for _ in range(2)]
        assert counts[0] == counts[1]
        got = staging.attach_stored_reserves(spark, names)
        assert sorted(map(str, got.collect())) == sorted(map(str, attach_reserves(read_trades(spark, source), read_swaps(spark, source)).collect()))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    plan = staging.attach_stored_reserves(spark, names)._jdf.queryExecution().executedPlan().toString()
    spark.conf.set(threshold, before)
    assert "Exchange" not in plan and "SortMergeJoin" in plan
