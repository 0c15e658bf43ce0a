"""Small daily summaries per coin that answer questions over any range of days without reading trades again.

A summary holds a row count and two mergeable sketches: one of distinct wallets, one of
the slippage distribution. Each UTC date is a partition of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.session import use_utc

DATE = "block_date_utc"
#: 2 ** 12 registers: a standard error of some 1.6% of the distinct wallets.
WALLET_BITS = 12
#: Ranks are off by about 0.3% of the rows.
QUANTILE_ITEMS = 1000


def store_summaries(enriched: DataFrame, path: str) -> None:
    """Writes the summaries of the dates in ``enriched``; stored summaries of other dates stay as they are."""
    daily = enriched.groupBy(DATE, "coin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("signing_wallet", WALLET_BITS).alias("wallets"),
        F.count("slippage_perc").alias("moves"),
        F.kll_sketch_agg_double("slippage_perc", QUANTILE_ITEMS).alias("slippage"),
    )
    # A date's summaries are small; together they make few files.
    daily = daily.repartition(DATE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    daily.partitionBy(DATE).parquet(path)


def coin_range_report(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """``coin, rows, wallets, p50, p99`` over the UTC dates ``first`` to ``last``, from their stored summaries alone.

    ``rows`` is exact; ``wallets`` (distinct over the whole range) and the slippage
    quantiles are estimates. The quantiles are NULL for a coin without slippages.
    """
    use_utc(spark)
    days = spark.read.parquet(path).where(F.col(DATE).between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    merged = days.groupBy("coin").agg(
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("wallets")).alias("wallets"),
        F.sum("moves").alias("moves"),
        F.kll_merge_agg_double(F.when(F.col("moves") > 0, F.col("slippage")), QUANTILE_ITEMS).alias("slippage"),
    )
    at = lambda rank: F.when(F.col("moves") > 0, F.kll_sketch_get_quantile_double("slippage", F.lit(rank)))
    return merged.select("coin", "rows", "wallets", at(0.5).alias("p50"), at(0.99).alias("p99"))
