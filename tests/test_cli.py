"""The command line runs jobs in the current session."""

from dexlens.__main__ import main
from dexlens.plans import batch, tables
from dexlens.session import scratch_path
from tests.conftest import sf


def test_report_cycle_rebuild_repair_and_compact(spark):
    source = sf("sf0.001")
    out, target, state = scratch_path(spark, "cli_out"), scratch_path(spark, "cli_t"), scratch_path(spark, "cli_s")
    main(["report", "sandwiches", "--source", source, "--out", out])
    assert spark.read.parquet(out).count() > 0
    args = ["cycle", "--source", source, "--target", target, "--state", state,
            "--start", "2025-02-16 00:00:00", "--end", "2025-02-17 00:00:00"]
    main(args)
    first = batch.read_enriched(spark, target).count()
    main(args)
    assert batch.read_enriched(spark, target).count() == first > 0
    main(["rebuild", "--source", source, "--target", target, "--dates", "2025-02-16"])
    assert batch.read_enriched(spark, target).count() == first
    main(["repair", "--source", source, "--target", target])
    assert batch.read_enriched(spark, target).count() > first
    main(["compact", "--target", target])
    assert all(r["count"] == 1 for r in tables.data_files(spark, target).groupBy("block_date_utc").count().collect())
