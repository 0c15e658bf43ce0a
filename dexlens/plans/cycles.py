"""Scheduled cycles, backfills and whole-day rebuilds of the enriched table.

A cycle takes an explicit half-open range of whole minutes, so a stopped job
restarts by running the ranges it has not finished; a range run twice appends
nothing. Each cycle first adds the coins first seen on the range's UTC days to
the first-trade state table, then enriches the range's trades and appends them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.operators.enrich import enrich
from dexlens.operators.normalize import time_window
from dexlens.operators.tokens import first_trades_on, listed_first_trades, replay_first_trade_dict
from dexlens.plans.batch import Settings, first_trade_table, load_inputs, price_table
from dexlens.plans.tables import (
    DATE,
    TRADE_KEY,
    append_first_trades,
    append_new,
    clear_dates,
    finish_replacement,
    materialize,
    read_state,
    replace_dates,
)
from dexlens.schemas import ENRICHED, ENRICHED_COLUMNS
from dexlens.plans.tables import read_or_empty

FORMAT = "%Y-%m-%d %H:%M:%S"


def _parse(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return dt.datetime.fromisoformat(str(value))


def range_days(start: dt.datetime, end: dt.datetime, include_end: bool) -> list[dt.date]:
    """UTC dates a range touches, in order."""
    last = end if include_end else end - dt.timedelta(seconds=1)
    days, d = [], start.date()
    while d <= last.date():
        days.append(d)
        d += dt.timedelta(days=1)
    return days


def add_new_tokens(spark: SparkSession, source: str, state: str, days: list[dt.date],
                   settings: Settings = Settings()) -> DataFrame:
    """Adds the coins first swapped on ``days`` to the state table; returns the rows added.

    Applying the daily update to consecutive days at once gives the same rows as
    applying it day by day: a coin's earliest swap over those days lies on the
    first day it appears.
    """
    inputs = load_inputs(spark, source)
    traded = materialize(first_trades_on(inputs.swaps, days[0], days[-1], settings.native_mint))
    return append_first_trades(traded.join(read_state(spark, state, traded).select("coin"), "coin", "left_anti"), state)


def enrich_window(spark: SparkSession, source: str, target: str, state: str, start, end,
                  include_end: bool = False, settings: Settings = Settings(),
                  prices: DataFrame | None = None) -> DataFrame:
    """One cycle: update first trades, enrich ``[start, end)`` and append it; returns the rows appended.

    Only trades and swaps inside the range are read (the filter reaches the
    Parquet scan); prices come from all stored candle pages, or from ``prices``
    when a caller running many cycles has prepared them once. A trade that is stored
    already stays as it is, also when its swap has arrived since; see
    ``dexlens.plans.maintenance.repair_stored_windows`` for those.
    """
    s, e = _parse(start), _parse(end)
    days = range_days(s, e, include_end)
    if not days or e < s:
        return spark.createDataFrame([], ENRICHED)
    add_new_tokens(spark, source, state, days, settings)
    inputs = load_inputs(spark, source)
    trades = time_window(inputs.trades, s, e, include_end)
    swaps = time_window(inputs.swaps, s, e, include_end)
    stored = read_state(spark, state, trades)
    dictionary = first_trade_table(listed_first_trades(stored), settings, stored=stored)
    if prices is None:
        prices = price_table(inputs.pages, settings)
    rows = enrich(trades, swaps, prices, dictionary, settings.native_mint,
                  settings.token_decimals, settings.native_decimals, settings.local_zone)
    upper = e if include_end else e - dt.timedelta(seconds=1)
    return append_new(rows, target, dates=days, time_range=(s.strftime(FORMAT), upper.strftime(FORMAT)), keys=TRADE_KEY)


def cycle_ranges(start, end, step: dt.timedelta) -> list[tuple[dt.datetime, dt.datetime]]:
    """Consecutive half-open ranges of length ``step`` covering ``[start, end)``."""
    s, e = _parse(start), _parse(end)
    out = []
    while s < e:
        out.append((s, min(s + step, e)))
        s += step
    return out


def backfill(spark: SparkSession, source: str, target: str, state: str, start, end,
             step: dt.timedelta = dt.timedelta(days=1), settings: Settings = Settings()) -> DataFrame:
    """Runs consecutive cycles over ``[start, end)`` in order; returns the table's content for the range.

    The minute prices are decoded once, checkpointed, and shared by all cycles.
    """
    from dexlens.sources.candles import minute_prices

    pages = load_inputs(spark, source).pages
    prices = price_table(materialize(minute_prices(pages)), settings)
    for s, e in cycle_ranges(start, end, step):
        enrich_window(spark, source, target, state, s, e, settings=settings, prices=prices)
    lo, hi = _parse(start), _parse(end)
    return read_or_empty(spark, target, ENRICHED).where(
        (F.col("block_time_utc") >= lo.strftime(FORMAT)) & (F.col("block_time_utc") < hi.strftime(FORMAT))
    ).select(*ENRICHED_COLUMNS)


def input_span(spark: SparkSession, source: str) -> tuple[dt.datetime, dt.datetime]:
    """Whole UTC days covering every trade and swap of ``source`` (one aggregate over two columns)."""
    inputs = load_inputs(spark, source)
    times = inputs.trades.select("block_time").unionByName(inputs.swaps.select("block_time"))
    row = times.agg(F.min("block_time").alias("lo"), F.max("block_time").alias("hi")).first()
    lo = dt.datetime.combine(row["lo"].date(), dt.time())
    hi = dt.datetime.combine(row["hi"].date() + dt.timedelta(days=1), dt.time())
    return lo, hi


def rebuild_days(spark: SparkSession, source: str, target: str, dates: list[str | dt.date],
                 settings: Settings = Settings()) -> DataFrame:
    """Recomputes whole UTC days and replaces exactly those date partitions of ``target``.

    Trades are read for the listed days only, and matched with every swap that has
    one of their signatures, whatever its time. First-trade columns come from the
    stored table replayed over all swaps. A listed date without trades ends up
    empty. Rerunning gives the same content, which is returned.
    """
    finish_replacement(spark, target)
    days = sorted({dt.date.fromisoformat(str(d)) for d in dates})
    inputs = load_inputs(spark, source)

    def on_days(df: DataFrame) -> DataFrame:
        cond = F.lit(False)
        for d in days:
            lo = dt.datetime.combine(d, dt.time())
            hi = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
            cond = cond | ((F.col("block_time") >= F.lit(lo.strftime(FORMAT)).cast("timestamp"))
                           & (F.col("block_time") < F.lit(hi.strftime(FORMAT)).cast("timestamp")))
        return df.where(cond)

    dictionary = first_trade_table(replay_first_trade_dict(inputs.swaps, inputs.known, settings.native_mint), settings)
    trades = on_days(inputs.trades)
    swaps = inputs.swaps.join(trades.select("signature").distinct(), "signature", "left_semi")
    rows = enrich(trades, swaps, price_table(inputs.pages, settings), dictionary, settings.native_mint,
                  settings.token_decimals, settings.native_decimals, settings.local_zone)
    replace_dates(rows, target)
    filled = {r[0] for r in trades.select(F.to_date("block_time")).distinct().collect()}
    clear_dates(spark, target, [d for d in days if d not in filled])
    return read_or_empty(spark, target, ENRICHED).where(F.col(DATE).isin(days)).select(*ENRICHED_COLUMNS)
