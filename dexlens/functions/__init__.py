"""Column expressions shared by the operators: orientation, units, prices, time labels, row keys."""

from dexlens.functions.columns import (
    coin_of,
    local_time_label,
    oriented_direction,
    oriented_reserves,
    ratio,
    row_key,
    scale,
    scale_factor,
    time_label,
)

__all__ = [
    "coin_of",
    "oriented_direction",
    "oriented_reserves",
    "scale",
    "scale_factor",
    "ratio",
    "time_label",
    "local_time_label",
    "row_key",
]
