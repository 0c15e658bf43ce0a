"""Upkeep of the stored table: repairs, merged files, interrupted replacements, digests, late swaps."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dexlens.constants import SOL_MINT
from dexlens.operators.digests import differing_windows, window_digests
from dexlens.plans import batch, maintenance, tables
from dexlens.plans.cycles import enrich_window
from tests.test_repairs import write

DAY = dt.datetime(2025, 2, 15)


def at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def trade(minutes, signature, coin="coin"):
    return (at(minutes), signature, "wallet", coin, "B", minutes, 1, 10, -20, None, None, 1, 1)


def swap(minutes, signature, coin="coin"):
    return (at(minutes), signature, "pool", coin, SOL_MINT, "B", 100, 90, 50, 60)


def inputs(spark, folder, n=2000, step=3):
    trades = [trade(i * step, f"s{i}") for i in range(n)]
    write(spark, folder, trades, [swap(i * step, f"s{i}") for i in range(n)])
    return folder


def content(spark, target):
    return sorted(batch.read_enriched(spark, target).collect())


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Source folder, and the rows of the table built from it."""
    source = inputs(spark, str(tmp_path_factory.mktemp("inputs")))
    target = str(tmp_path_factory.mktemp("built") / "table")
    return source, batch.enriched_trades(spark, source, target)


def test_repair_restores_lost_changed_and_doubled_rows(spark, stored, tmp_path):
    source, whole = stored
    target = f"{tmp_path}/table"
    slot = F.col("slot")
    rows = whole.where(~slot.between(300, 314))
    rows = rows.withColumn("transaction_id", F.when(slot == 603, "old").otherwise(F.col("transaction_id")))
    rows = rows.withColumn("sol_price", F.when(slot == 900, 7.0).otherwise(F.col("sol_price")))
    batch.write_enriched(rows.union(whole.where(slot == 1500)), target)
    untouched = {r.path for r in tables.data_files(spark, target, [dt.date(2025, 2, 18)]).collect()}
    report = {r.window_start: tuple(r)[1:] for r in maintenance.repair_stored_windows(spark, source, target).collect()}
    assert report == {at(300): (2, 0, 2), at(305): (2, 0, 2), at(310): (1, 0, 1), at(600): (1, 1, 2), at(900): (0, 0, 2), at(1500): (0, 0, 2)}
    assert content(spark, target) == sorted(whole.collect())
    assert untouched == {r.path for r in tables.data_files(spark, target, [dt.date(2025, 2, 18)]).collect()}
    assert maintenance.repair_stored_windows(spark, source, target).collect() == []


def test_repair_builds_a_missing_table_and_empties_dates_without_trades(spark, stored, tmp_path):
    source, whole = stored
    target = f"{tmp_path}/table"
    maintenance.repair_stored_windows(spark, source, target)
    assert content(spark, target) == sorted(whole.collect())
    shorter = inputs(spark, f"{tmp_path}/less", n=400)
    report = maintenance.repair_stored_windows(spark, shorter, target)
    assert report.agg(F.sum("removed"), F.sum("added")).first()[:] == (1600, 0)
    assert batch.read_enriched(spark, target).count() == 400


def test_compaction_keeps_rows_and_rests(spark, stored, tmp_path):
    _, whole = stored
    target = f"{tmp_path}/table"
    for part in range(6):
        batch.write_enriched(whole.where(F.col("slot") % 6 == part), target, mode="append")
    first = maintenance.compact_stored_table(spark, target).collect()
    assert all(r.files_before >= 2 and r.files_after == 1 for r in first) and sum(r.rows for r in first) == 2000
    assert content(spark, target) == sorted(whole.collect())
    files = {r.path for r in tables.data_files(spark, target).collect()}
    assert all(r.files_before == r.files_after == 1 for r in maintenance.compact_stored_table(spark, target).collect())
    assert files == {r.path for r in tables.data_files(spark, target).collect()}


def test_large_dates_keep_several_files_cut_by_time(spark, stored, tmp_path):
    _, whole = stored
    target = f"{tmp_path}/table"
    for part in range(12):
        batch.write_enriched(whole.where(F.col("slot") % 12 == part), target, mode="append")
    maintenance.compact_stored_table(spark, target, file_bytes=20_000)
    sizes = tables.data_files(spark, target).groupBy("block_date_utc").count().collect()
    assert max(r["count"] for r in sizes) > 1
    assert content(spark, target) == sorted(whole.collect())
    files = {r.path for r in tables.data_files(spark, target).collect()}
    maintenance.compact_stored_table(spark, target, file_bytes=20_000)
    assert files == {r.path for r in tables.data_files(spark, target).collect()}


def test_no_task_reads_more_than_one_file_of_rows(spark, stored, monkeypatch):
    _, whole = stored
    tasks = []
    monkeypatch.setattr(tables, "replace_dates", lambda rows, _: tasks.extend(
        rows.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()))
    tables._write_files(whole, "unused", whole.select("block_date_utc").distinct().withColumn("n", F.lit(4)))
    assert sum(r["count"] for r in tasks) == 2000
    assert max(r["count"] for r in tasks) <= 480 / 4  # a trade every three minutes


def test_a_repaired_date_gets_the_files_its_new_rows_need(spark, stored, tmp_path):
    source, whole = stored
    target = f"{tmp_path}/table"
    batch.write_enriched(whole.where("slot % 300 = 0"), target)
    maintenance.repair_stored_windows(spark, source, target, file_bytes=20_000)
    files = {r.block_date_utc: r["count"] for r in tables.data_files(spark, target).groupBy("block_date_utc").count().collect()}
    assert files[dt.date(2025, 2, 16)] > 1
    assert content(spark, target) == sorted(whole.collect())


@pytest.mark.parametrize("stop_at", ["replace_dates", "clear_dates"])
def test_an_interrupted_replacement_is_completed(spark, stored, tmp_path, monkeypatch, stop_at):
    """The run stops before, or right after, the new rows move into the table; the next append completes it."""
    _, whole = stored
    target, calls = f"{tmp_path}/table", []
    batch.write_enriched(whole, target)
    original = getattr(tables, stop_at)

    def stop(*args):
        calls.append(args)
        if stop_at == "clear_dates" or len(calls) == 2:  # the first call stores the rows apart
            raise KeyboardInterrupt
        original(*args)

    day = dt.date(2025, 2, 16)
    late = whole.where("slot = 1500")
    with monkeypatch.context() as patched:
        patched.setattr(tables, stop_at, stop)
        with pytest.raises(KeyboardInterrupt):
            tables.replace_safely(whole.where((F.col("block_date_utc") == day) & (F.col("slot") != 1500)), target, [day])
    tables.append_new(late, target)
    assert content(spark, target) == sorted(whole.collect())


def test_digests_notice_every_change(spark, stored):
    _, whole = stored
    rows, rng = whole.where("slot < 60").collect(), random.Random(1)
    frame = lambda rows: spark.createDataFrame(rows, whole.schema)
    digests = window_digests(whole.where("slot < 60"))
    assert differing_windows(digests, window_digests(frame(rng.sample(rows, len(rows))).repartition(5))).collect() == []
    first, second = rows[0].asDict(), rows[1].asDict()
    a, b = (dict(first, sol_amount=second["sol_amount"] + 1, fee=None), dict(second, sol_amount=first["sol_amount"] - 1))
    for changed in (rows[1:], [*rows, rows[5]], [*rows[:-1], rows[0]], [tuple(a.values()), tuple(b.values()), *rows[2:]]):
        found = differing_windows(digests, window_digests(frame(changed)))
        back = differing_windows(window_digests(frame(changed)), digests)
        assert found.count() > 0
        assert sorted(tuple(r) for r in found.collect()) == sorted((r[0], r[2], r[1]) for r in back.collect())


def test_a_range_run_again_after_a_late_swap_keeps_each_trade_once(spark, tmp_path):
    target, state = f"{tmp_path}/table", f"{tmp_path}/state"
    both = [trade(1, "s1"), trade(2, "s2")]
    write(spark, f"{tmp_path}/early", both, [swap(1, "s1")])
    write(spark, f"{tmp_path}/late", both, [swap(1, "s1"), swap(2, "s2")])
    assert enrich_window(spark, f"{tmp_path}/early", target, state, at(0), at(5)).count() == 2
    assert enrich_window(spark, f"{tmp_path}/late", target, state, at(0), at(5)).count() == 0
    assert batch.read_enriched(spark, target).count() == 2
    repaired = maintenance.repair_stored_windows(spark, f"{tmp_path}/late", target).collect()
    assert [tuple(r)[1:] for r in repaired] == [(1, 1, 2)]
    assert {r.signature: r.raydium_market_id for r in content(spark, target)} == {"s1": "pool", "s2": "pool"}
