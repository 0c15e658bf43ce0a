"""The enriched trade table over a batch of inputs.

Plan shape, per side: trades and swaps are each hash-partitioned once on
(signature, coin, direction), which serves both their deduplication and the join
between them. Minute prices and the first-trade dictionary are joined by
broadcast when their counted size allows, else by shuffle join. The sandwich
labels take one more shuffle, on (pool, slot). The write is partitioned by UTC
date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.constants import LOCAL_ZONE, NATIVE_DECIMALS, SOL_MINT, TIME_LABEL_FORMAT, TOKEN_DECIMALS
from dexlens.functions.joins import DEFAULT_MAX_BROADCAST_BYTES, bounded_broadcast
from dexlens.operators.enrich import enrich, enrich_before_mev
from dexlens.operators.tokens import replay_first_trade_dict
from dexlens.schemas import ENRICHED_COLUMNS
from dexlens.session import checkpoint_root, use_utc
from dexlens.sources import read_candle_pages, read_first_trades, read_swaps, read_trades
from dexlens.sources.candles import minute_prices

# Generous per-row byte estimates of the two dimension tables, for the broadcast check.
PRICE_ROW_BYTES = 48
FIRST_TRADE_ROW_BYTES = 160


@dataclass
class Inputs:
    trades: DataFrame
    swaps: DataFrame
    pages: DataFrame
    known: DataFrame


def load_inputs(spark: SparkSession, source: str) -> Inputs:
    """The four input tables of ``source`` with declared schemas."""
    return Inputs(
        read_trades(spark, source),
        read_swaps(spark, source),
        read_candle_pages(spark, source),
        read_first_trades(spark, source),
    )


@dataclass
class Settings:
    native_mint: str = SOL_MINT
    token_decimals: int = TOKEN_DECIMALS
    native_decimals: int = NATIVE_DECIMALS
    local_zone: str = LOCAL_ZONE
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES


def price_table(pages_or_prices: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Minute prices, broadcast when small enough.

    Takes stored candle pages (decoding them is cheap to repeat) or an already
    decoded price table with columns ``minute`` and ``sol_price``.
    """
    cols = set(pages_or_prices.columns)
    prices = pages_or_prices if {"minute", "sol_price"} <= cols else minute_prices(pages_or_prices)
    return bounded_broadcast(prices, PRICE_ROW_BYTES, settings.max_broadcast_bytes)


def first_trade_table(dictionary: DataFrame, settings: Settings = Settings(),
                      stored: DataFrame | None = None) -> DataFrame:
    """The first-trade dictionary, size-checked for a broadcast join.

    With ``stored`` (the state table the dictionary is read from, one or more rows
    per coin) its row count bounds the dictionary. Otherwise the dictionary is
    written to the shared checkpoint folder once, which completes it before
    enrichment and keeps its aggregation over all swaps from running twice.
    """
    if stored is not None:
        return bounded_broadcast(dictionary, FIRST_TRADE_ROW_BYTES, settings.max_broadcast_bytes, max_rows=stored)
    checkpoint_root(dictionary.sparkSession)
    done = dictionary.checkpoint()
    return bounded_broadcast(done, FIRST_TRADE_ROW_BYTES, settings.max_broadcast_bytes)


def enriched_base(inputs: Inputs, settings: Settings = Settings()) -> DataFrame:
    """Enriched rows without sandwich labels and first trades, with helper columns (lazy).

    Most reports use no first trades, and their table takes a scan of all swaps.
    """
    prices = price_table(inputs.pages, settings)
    return enrich_before_mev(
        inputs.trades, inputs.swaps, prices, None, settings.native_mint,
        settings.token_decimals, settings.native_decimals, settings.local_zone,
    )


def build_enriched(inputs: Inputs, dictionary: DataFrame | None = None, settings: Settings = Settings()) -> DataFrame:
    """The 33-column enriched table of ``inputs`` (lazy).

    ``dictionary`` is the first-trade table to use; by default the stored table
    replayed over all swaps of ``inputs``.
    """
    prices = price_table(inputs.pages, settings)
    if dictionary is None:
        dictionary = replay_first_trade_dict(inputs.swaps, inputs.known, settings.native_mint)
    return enrich(
        inputs.trades, inputs.swaps, prices, first_trade_table(dictionary, settings), settings.native_mint,
        settings.token_decimals, settings.native_decimals, settings.local_zone,
    )


def write_enriched(df: DataFrame, target: str, mode: str = "overwrite") -> None:
    """Writes enriched rows partitioned by UTC date, in chain order inside each file.

    The writer sorts each task's rows by date anyway; adding slot and index keeps
    row groups in time order, so later reads filtered on time skip most of them.
    """
    (
        df.select(*ENRICHED_COLUMNS)
        .sortWithinPartitions("block_date_utc", "slot", "tx_idx")
        .write.mode(mode)
        .partitionBy("block_date_utc")
        .parquet(target)
    )


def read_enriched(spark: SparkSession, target: str) -> DataFrame:
    """The enriched table with its columns in output order."""
    return spark.read.parquet(target).select(*ENRICHED_COLUMNS)


def read_stored_days(spark: SparkSession, target: str, first: str, last: str) -> DataFrame:
    """Stored rows of the UTC dates ``first`` to ``last``, with ``block_time``, as reports take them.

    Only the partitions of those dates are read.
    """
    use_utc(spark)
    days = read_enriched(spark, target).where(F.col("block_date_utc").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.withColumn("block_time", F.to_timestamp("block_time_utc", TIME_LABEL_FORMAT))


def enriched_trades(spark: SparkSession, source: str, target: str, settings: Settings = Settings()) -> DataFrame:
    """Builds the enriched table over the whole input, writes it to ``target`` and reads it back."""
    write_enriched(build_enriched(load_inputs(spark, source), settings=settings), target)
    return read_enriched(spark, target)
