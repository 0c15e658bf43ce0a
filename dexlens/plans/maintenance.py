"""Upkeep of the stored enriched table: windows left incomplete are repaired, small files merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.functions.joins import bounded_broadcast
from dexlens.operators.digests import differing_windows, window_digests, window_start
from dexlens.plans.batch import Settings, build_enriched, load_inputs, write_enriched
from dexlens.plans.tables import (
    DATE,
    FILE_BYTES,
    KEY,
    data_files,
    finish_replacement,
    materialize,
    read_or_empty,
    replace_safely,
)
from dexlens.schemas import ENRICHED, ENRICHED_COLUMNS
from dexlens.session import scratch_path, use_utc

WINDOW_ROW_BYTES = 32


def repair_stored_windows(spark: SparkSession, source: str, target: str, settings: Settings = Settings(),
                          file_bytes: int = FILE_BYTES) -> DataFrame:
    """Replaces the five-minute windows of ``target`` that differ from the table built anew from ``source``.

    Cycles that were skipped, and trades or swaps that arrived after their cycle, leave
    such windows. Returns one row for each: ``window_start``, ``added`` (rows that were not
    stored), ``removed`` (stored rows that the new table lacks) and ``rows`` (stored
    afterwards). Dates without such a window are not touched; a second run finds none.
    """
    use_utc(spark)
    finish_replacement(spark, target)
    built = scratch_path(spark, "enriched")
    write_enriched(build_enriched(load_inputs(spark, source), settings=settings), built)
    fresh, stored = read_or_empty(spark, built, ENRICHED), read_or_empty(spark, target, ENRICHED)
    wrong = materialize(differing_windows(window_digests(fresh), window_digests(stored)).select("window_start"))
    dates = sorted(row[0] for row in wrong.select(F.to_date("window_start")).distinct().collect())
    windows = bounded_broadcast(wrong, WINDOW_ROW_BYTES)

    def on_dates(rows: DataFrame, how: str) -> DataFrame:
        """The rows of the dates to repair that lie in (or, by an anti join, outside) the wrong windows."""
        dated = rows.where(F.col(DATE).isin(dates)).withColumn("window_start", window_start())
        return dated.join(windows, "window_start", how)

    new, old = F.sum("new"), F.sum("old")
    ids = [on_dates(rows, "left_semi").select("window_start", KEY, F.lit(int(is_new)).alias("new"), F.lit(int(not is_new)).alias("old"))
           for rows, is_new in ((fresh, True), (stored, False))]
    by_id = ids[0].union(ids[1]).groupBy("window_start", KEY).agg(new.alias("new"), old.alias("old"))
    report = materialize(by_id.groupBy("window_start").agg(
        F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias("added"),
        F.sum(F.when(F.col("new") == 0, F.col("old")).otherwise(0)).alias("removed"),
        new.alias("rows"),
    ))
    if dates:
        kept = on_dates(stored, "left_anti").select(*ENRICHED_COLUMNS)
        repaired = kept.union(on_dates(fresh, "left_semi").select(*ENRICHED_COLUMNS))
        replace_safely(repaired, target, dates, file_bytes, sized_like=built)
    return report


def compact_stored_table(spark: SparkSession, target: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merges the small files of each date of ``target``; its rows stay the same.

    A date is rewritten while its files are on average less than half of ``file_bytes``
    and could be fewer, so a second run changes nothing. Returns one row per date:
    ``block_date_utc``, ``rows``, ``files_before`` and ``files_after``.
    """
    use_utc(spark)
    finish_replacement(spark, target)

    def files(name: str) -> DataFrame:
        return data_files(spark, target).groupBy(DATE).agg(F.count(F.lit(1)).alias(name), F.sum("length").alias("bytes"))

    before = materialize(files("files_before").drop("bytes"))
    small = (F.col("files") > 1) & (F.col("bytes") < F.col("files") * file_bytes / 2)
    while dates := sorted(row[0] for row in files("files").where(small).collect()):
        replace_safely(read_or_empty(spark, target, ENRICHED).where(F.col(DATE).isin(dates)), target, dates, file_bytes)
    rows = read_or_empty(spark, target, ENRICHED).groupBy(DATE).agg(F.count(F.lit(1)).alias("rows"))
    counted = before.join(files("files_after"), DATE).join(rows, DATE, "left")
    return materialize(counted.select(DATE, F.coalesce("rows", F.lit(0)).alias("rows"), "files_before", "files_after"))


def store_digests(spark: SparkSession, target: str, digests: str) -> DataFrame:
    """Writes the window digests of the enriched table ``target`` to the new folder ``digests`` and reads them back."""
    use_utc(spark)
    window_digests(read_or_empty(spark, target, ENRICHED)).write.parquet(digests)
    return spark.read.parquet(digests)


def verify_stored_copy(spark: SparkSession, target: str, copy: str, digests: str, copy_digests: str) -> DataFrame:
    """The windows in which ``copy`` differs from ``target``, found from digests stored beside each of them."""
    return differing_windows(store_digests(spark, target, digests), store_digests(spark, copy, copy_digests))
