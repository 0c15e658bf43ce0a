"""Decoding of stored minute-candle responses into candles and minute prices.

Each stored page holds the raw text the price service returned: a JSON array of
12-field candle arrays, or an error object. Decoding is ``from_json`` plus
``explode`` on the JVM, so pages of any number are parsed in parallel.

Candle fields, in service order: 0 open time (epoch ms), 1 open, 2 high, 3 low,
4 close, 5 volume, 6 close time (epoch ms), 7 quote volume, 8 trade count,
9 taker base volume, 10 taker quote volume, 11 unused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDLE_ARRAY = "array<array<string>>"


def _number(text: Column) -> Column:
    """A decimal string as double; empty, non-numeric, NaN or infinite text gives NULL."""
    value = text.try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def _millis(text: Column) -> Column:
    return F.timestamp_millis(text.try_cast("long"))


def _body() -> Column:
    """The page's array of candles, or NULL. Set in brackets, a body with stray text behind its array is no JSON."""
    whole = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<{CANDLE_ARRAY}>")
    return F.when(F.size(whole) == 1, F.get(whole, F.lit(0)))


def _candles(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_id",
        "fetched_at",
        F.explode(_body()).alias("c"),
    )


def decode_candles(pages: DataFrame) -> DataFrame:
    """One typed row per candle of every page whose body is an array of arrays.

    Repeated candles across overlapping pages are kept, one row per page.
    """
    c = F.col("c")
    return _candles(pages).select(
        "page_id",
        "fetched_at",
        _millis(F.get(c, 0)).alias("open_time"),
        _number(F.get(c, 1)).alias("open"),
        _number(F.get(c, 2)).alias("high"),
        _number(F.get(c, 3)).alias("low"),
        _number(F.get(c, 4)).alias("close"),
        _number(F.get(c, 5)).alias("volume"),
        _millis(F.get(c, 6)).alias("close_time"),
        _number(F.get(c, 7)).alias("quote_volume"),
        F.get(c, 8).try_cast("long").alias("trade_count"),
        _number(F.get(c, 9)).alias("taker_base_volume"),
        _number(F.get(c, 10)).alias("taker_quote_volume"),
    )


def candle_page_quarantine(pages: DataFrame) -> DataFrame:
    """Pages that carry no candles, with the reason, so they can be fetched again.

    ``error``: the body is a JSON object (a service error reply).
    ``malformed``: the body is not valid JSON, or JSON of another shape.
    An empty array is a valid, if empty, answer and is not set aside.
    """
    # In brackets, stray text behind an object is no JSON either.
    is_one_value = F.size(F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<string>")) == 1
    return pages.where(_body().isNull()).select(
        "page_id",
        "fetched_at",
        F.when(is_one_value & F.json_object_keys("body").isNotNull(), F.lit("error"))
        .otherwise(F.lit("malformed"))
        .alias("reason"),
    )


def minute_prices(pages: DataFrame) -> DataFrame:
    """One SOL/USDT price per minute: the close of that minute's best candle.

    Candles without a numeric close are ignored. Among the candles of one minute
    (overlapping pages, pages fetched while the minute was still open) the one
    with the most trades wins, then the one fetched last. The close is rounded to
    single precision, as the price table has always stored it, and published as
    double. Minutes without any candle are absent, never filled.

    The aggregation is partial per task, so only one small row per minute and
    task crosses the shuffle.
    """
    c = F.col("c")
    candles = _candles(pages).select(
        F.date_trunc("minute", _millis(F.get(c, 0))).alias("minute"),
        _number(F.get(c, 4)).alias("close"),
        F.get(c, 8).try_cast("long").alias("trade_count"),
        "fetched_at",
    )
    best = F.max_by("close", F.struct("trade_count", "fetched_at", "close"))
    return (
        candles.where(F.col("close").isNotNull() & F.col("minute").isNotNull())
        .groupBy("minute")
        .agg(best.alias("close"))
        .select("minute", F.col("close").cast("float").cast("double").alias("sol_price"))
    )
