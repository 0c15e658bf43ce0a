"""Raw trades and swaps stored once, clean and grouped alike, for the builds that follow.

Both tables are partitioned by UTC date and bucketed by signature, with as many buckets
each. Spark then joins them bucket by bucket, without a shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.constants import SOL_MINT
from dexlens.functions.columns import coin_of, oriented_direction, oriented_reserves
from dexlens.operators.enrich import ATTACH_RESERVES_COLUMNS, RESERVES
from dexlens.operators.normalize import NORMALIZED_SWAP_COLUMNS
from dexlens.schemas import TRADE_COLUMNS
from dexlens.sources.tables import read_swaps, read_trades

DATE = "block_date_utc"


def table_names(location: str) -> tuple[str, str]:
    """Catalog names for the trades and swaps stored at ``location``."""
    name = os.path.basename(location).replace("-", "_")
    return f"{name}_trades", f"{name}_swaps"


def stage_raw_tables(spark: SparkSession, source: str, location: str, names: tuple[str, str], groups: int,
                     native_mint: str = SOL_MINT) -> DataFrame:
    """Stores the distinct trades and normalized swaps of ``source`` below ``location``, as catalog tables ``names``.

    ``groups`` is the number of buckets; aim at some 200 MB a bucket and date. A swap's
    date is that of its earliest copy. Running it again stores the same rows again. Returns
    ``table_name, block_date_utc, raw_rows, stored_rows``, one row per table and date.
    """
    trades, swaps = read_trades(spark, source), read_swaps(spark, source)
    oriented = swaps.select(
        "block_time", "signature", coin_of(native_mint=native_mint).alias("coin"), "raydium_market_id",
        oriented_direction(native_mint).alias("direction"), *oriented_reserves(native_mint),
    )
    # One shuffle a table serves its deduplication and its buckets.
    clean = (
        trades.select(*TRADE_COLUMNS).repartition(groups, "signature").dropDuplicates(),
        oriented.repartition(groups, "signature").groupBy(*NORMALIZED_SWAP_COLUMNS).agg(F.min("block_time").alias("block_time")),
    )
    counts = []
    for label, raw, rows, name in zip(("trades", "swaps"), (trades, swaps), clean, names):
        dated = rows.withColumn(DATE, F.to_date("block_time")).sortWithinPartitions(DATE, "signature")
        writer = dated.write.mode("overwrite").format("parquet").partitionBy(DATE).bucketBy(groups, "signature").sortBy("signature")
        writer.option("path", os.path.join(location, label)).saveAsTable(name)
        dates = raw.select(F.to_date("block_time").alias(DATE), F.lit(1).alias("raw"), F.lit(0).alias("stored"))
        dates = dates.union(spark.table(name).select(DATE, F.lit(0), F.lit(1)))
        sums = [F.sum(c).alias(f"{c}_rows") for c in ("raw", "stored")]
        counts.append(dates.groupBy(F.lit(label).alias("table_name"), DATE).agg(*sums))
    return counts[0].union(counts[1])


def attach_stored_reserves(spark: SparkSession, names: tuple[str, str]) -> DataFrame:
    """The rows of ``attach_reserves`` from the stored tables, bucket by bucket.

    Only the signature is a join key, since Spark would regroup both tables for any other.
    Coin and direction are compared as ranges of one value, which it does not take for keys.
    """
    trades, swaps = (spark.table(name) for name in names)
    t, s = trades.alias("t"), swaps.select("signature", "coin", "direction", "raydium_market_id", *RESERVES).alias("s")
    same = [F.col(f"t.{c}").between(F.col(f"s.{c}"), F.col(f"s.{c}")) for c in ("coin", "direction")]
    joined = t.join(s, (F.col("t.signature") == F.col("s.signature")) & same[0] & same[1], "left")
    taken = {"raydium_market_id", *RESERVES}
    return joined.select(*[F.col(c if c in taken else f"t.{c}") for c in ATTACH_RESERVES_COLUMNS])
