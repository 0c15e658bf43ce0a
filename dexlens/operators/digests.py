"""Digests of five-minute windows, by which two copies of the enriched table are compared without joining their rows.

A row's digest is the SHA-256 of all its columns; a window's is the sum of its rows'
digests, piece by piece. Sums do not depend on order and combine before the shuffle, and
a row that is changed, lost, added or doubled changes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlens.constants import TIME_LABEL_FORMAT
from dexlens.functions.columns import exact_text
from dexlens.schemas import ENRICHED_COLUMNS

WINDOW_SECONDS = 300
#: The 256 bits in pieces of 32, whose sums fit into 64 bits for two billion rows a window.
PIECES = [f"digest_{i}" for i in range(8)]


def window_start(time_label: str = "block_time_utc") -> Column:
    """The start of the five-minute UTC window of a time label."""
    seconds = F.unix_seconds(F.to_timestamp(time_label, TIME_LABEL_FORMAT))
    return F.timestamp_seconds(seconds - seconds % WINDOW_SECONDS)


def window_digests(rows: DataFrame) -> DataFrame:
    """``window_start, rows`` and the digest of every window of enriched ``rows``."""
    whole = F.sha2(F.concat_ws("|", *[exact_text(c) for c in ENRICHED_COLUMNS]), 256)
    hashed = rows.select(window_start().alias("window_start"), whole.alias("whole"))
    pieces = [F.sum(F.conv(F.substring("whole", 8 * i + 1, 8), 16, 10).cast("long")).alias(name) for i, name in enumerate(PIECES)]
    return hashed.groupBy("window_start").agg(F.count(F.lit(1)).alias("rows"), *pieces)


def differing_windows(digests: DataFrame, other: DataFrame) -> DataFrame:
    """``window_start, rows, copy_rows`` of the windows whose digests differ; a missing window has 0 rows."""
    a, b = digests.alias("a"), other.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("rows", *PIECES)]
    both = a.join(b, F.col("a.window_start") == F.col("b.window_start"), "full_outer")
    rows = [F.coalesce(f"{side}.rows", F.lit(0)).alias(name) for side, name in (("a", "rows"), ("b", "copy_rows"))]
    start = F.coalesce("a.window_start", "b.window_start").alias("window_start")
    return both.where(~F.array_min(F.array(*same))).select(start, *rows)
