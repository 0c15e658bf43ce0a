"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on the estimated bytes of a table sent to every executor.
DEFAULT_MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def bounded_broadcast(df: DataFrame, row_bytes: int, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
                      max_rows: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when ``rows * row_bytes`` fits in ``max_bytes``, else ``df`` unchanged.

    ``rows`` is the count of ``max_rows`` when given (a stored table whose row count
    bounds ``df``'s, such as the table ``df`` aggregates), else the count of ``df``.
    Beyond the bound the join falls back to a shuffle join, where adaptive execution
    still splits skewed partitions. Callers pass tables that are cheap to count
    (decoded pages, stored tables, or a table already checkpointed).
    """
    if max_bytes <= 0:
        return df
    rows = (max_rows if max_rows is not None else df).count()
    return F.broadcast(df) if rows * row_bytes <= max_bytes else df
