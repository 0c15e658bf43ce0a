"""Replay safety of the writes: cycles, overlapping appends, day rebuilds and the key audit."""

import datetime as dt

from pyspark.sql import functions as F

from dexlens.operators.quality import duplicate_keys
from dexlens.plans import batch, cycles, tables
from dexlens.session import scratch_path
from dexlens.sources import read_first_trades
from tests.conftest import sf


def _sorted(df):
    return sorted(df.collect())


def test_cycle_twice_appends_nothing(spark):
    source = sf("sf0.001")
    target, state = scratch_path(spark, "t"), scratch_path(spark, "s")
    tables.init_state(read_first_trades(spark, source), state)
    first = cycles.enrich_window(spark, source, target, state, "2025-02-15 00:00:00", "2025-02-16 00:00:00")
    n = first.count()
    assert n > 0
    again = cycles.enrich_window(spark, source, target, state, "2025-02-15 00:00:00", "2025-02-16 00:00:00")
    assert again.count() == 0
    assert batch.read_enriched(spark, target).count() == n


def test_adjacent_cycles_equal_whole_build(spark):
    source = sf("sf0.001")
    target, state = scratch_path(spark, "t"), scratch_path(spark, "s")
    tables.init_state(read_first_trades(spark, source), state)
    lo, hi = cycles.input_span(spark, source)
    got = cycles.backfill(spark, source, target, state, lo, hi, step=dt.timedelta(hours=12))
    whole = batch.build_enriched(batch.load_inputs(spark, source))
    assert _sorted(got) == _sorted(whole)


def test_rebuild_replaces_only_listed_days(spark):
    source = sf("sf0.001")
    target = scratch_path(spark, "t")
    whole = batch.enriched_trades(spark, source, target)
    before = _sorted(whole)
    other = _sorted(batch.read_enriched(spark, target).where(F.col("block_date_utc") != dt.date(2025, 2, 16)))
    rebuilt = _sorted(cycles.rebuild_days(spark, source, target, ["2025-02-16"]))
    again = _sorted(cycles.rebuild_days(spark, source, target, ["2025-02-16"]))
    assert rebuilt == again
    assert _sorted(batch.read_enriched(spark, target)) == before
    assert _sorted(batch.read_enriched(spark, target).where(F.col("block_date_utc") != dt.date(2025, 2, 16))) == other


def test_audit_finds_every_doubled_id(spark):
    source = sf("sf0.001")
    target = scratch_path(spark, "t")
    table = batch.enriched_trades(spark, source, target)
    assert duplicate_keys(table).count() == 0
    day = table.where(F.col("block_date_utc") == dt.date(2025, 2, 16))
    doubled = duplicate_keys(table.unionByName(day)).collect()
    ids = {r.transaction_id for r in day.select("transaction_id").collect()}
    assert ids and {r.transaction_id for r in doubled} == ids
    assert {r.copies for r in doubled} == {2}


def test_append_skips_repeated_ids_in_batch(spark):
    source = sf("sf0.001")
    rows = batch.build_enriched(batch.load_inputs(spark, source))
    target = scratch_path(spark, "t")
    written = tables.append_new(rows.unionByName(rows), target)
    assert written.count() == rows.count()
    assert tables.append_new(rows, target).count() == 0
