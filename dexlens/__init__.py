"""dexlens: decentralized-exchange trade enrichment on Spark.

The package turns raw pool swaps, per-leg trade records and stored minute
candles into one deduplicated, date-partitioned table of enriched trades:
pool prices, slippage, USDT value, liquidity, each token's first trade time
and flags for sandwich attackers and their victims. Every step is a plain
``DataFrame -> DataFrame`` function, so the same code serves batch backfills,
scheduled five-minute cycles and Structured Streaming.
"""

from dexlens.constants import SOL_MINT, TOKEN_DECIMALS, NATIVE_DECIMALS, LOCAL_ZONE

__all__ = ["SOL_MINT", "TOKEN_DECIMALS", "NATIVE_DECIMALS", "LOCAL_ZONE"]
