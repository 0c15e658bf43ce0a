"""Trades matched with swaps that arrive up to an hour before or after them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dexlens.constants import SOL_MINT
from dexlens.functions.columns import coin_of, oriented_direction, oriented_reserves
from dexlens.operators.enrich import ATTACH_RESERVES_COLUMNS, RESERVES
from dexlens.operators.normalize import JOIN_KEY, NORMALIZED_SWAP_COLUMNS, as_timestamp
from dexlens.schemas import TRADE_COLUMNS
from dexlens.streaming.windows import parse_watermark

REACH = dt.timedelta(hours=1)
TRADE = ["signature", "signing_wallet", "coin", "direction", "slot", "tx_idx"]
#: The part of the output that holds the trades still waiting when the input was declared finished.
WAITING = -1


def matched_stream(trades: DataFrame, swaps: DataFrame, native_mint: str = SOL_MINT) -> DataFrame:
    """An outer join of the two streams; its state expires an hour behind the latest block time.

    Repeated deliveries are dropped first; copies of a swap may differ in their time.
    """
    delay = f"{int(REACH.total_seconds())} seconds"
    t = trades.withWatermark("block_time", delay).dropDuplicates(TRADE_COLUMNS).select("block_time", *TRADE).alias("t")
    oriented = swaps.select(
        F.col("block_time").alias("swap_time"), "signature", coin_of(native_mint=native_mint).alias("coin"),
        "raydium_market_id", oriented_direction(native_mint).alias("direction"), *oriented_reserves(native_mint),
    )
    s = oriented.withWatermark("swap_time", delay).dropDuplicatesWithinWatermark(NORMALIZED_SWAP_COLUMNS).alias("s")
    same = F.lit(True)
    for column in JOIN_KEY:
        same = same & (F.col(f"t.{column}") == F.col(f"s.{column}"))
    reach = F.expr(f"INTERVAL {delay}")
    near = (F.col("swap_time") >= F.col("block_time") - reach) & (F.col("swap_time") <= F.col("block_time") + reach)
    joined = t.join(s, same & near, "left")
    return joined.select(*[F.col(f"t.{c}") for c in TRADE], "raydium_market_id", *RESERVES)


def match_stream(trades: DataFrame, swaps: DataFrame, target: str, checkpoint: str, native_mint: str = SOL_MINT,
                 available_now: bool = True) -> StreamingQuery:
    """Writes each match once, and a trade without one when no swap can match it any more.

    A micro-batch has a folder of its own, so one that is run again after a stop replaces what it wrote.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    writer = matched_stream(trades, swaps, native_mint).writeStream.outputMode("append").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_matches(spark, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*ATTACH_RESERVES_COLUMNS)


def finish_matches(trades: DataFrame, query: StreamingQuery, target: str) -> None:
    """Once the input is finished, writes the trades that still wait for a swap, without one.

    ``trades`` is the whole input, read as a table. Waiting are those within an hour of the
    watermark that no run has written.
    """
    spark = trades.sparkSession
    mark = parse_watermark(query)
    waiting = trades.select(*TRADE_COLUMNS).distinct()
    if mark and mark - REACH > dt.datetime(1970, 1, 1):
        waiting = waiting.where(F.col("block_time") >= as_timestamp(mark - REACH))
    written = spark.read.parquet(target).where(F.col("batch") != WAITING).select(*TRADE).distinct().alias("w")
    same = F.lit(True)
    for column in TRADE:
        same = same & F.col(f"t.{column}").eqNullSafe(F.col(f"w.{column}"))
    left = waiting.alias("t").join(written, same, "left_anti").select(*TRADE)
    nothing = [F.lit(None).cast("string").alias("raydium_market_id"), *[F.lit(None).cast("long").alias(c) for c in RESERVES]]
    left.select(*TRADE, *nothing).write.mode("overwrite").parquet(f"{target}/batch={WAITING}")
