"""Column expressions shared by the operators."""

from zonal.functions.rounding import exact_mean, round_half_away, round_half_away_py
from zonal.functions.vectors import (
    all_finite,
    is_finite,
    nearest_index,
    squared_distance,
)

__all__ = [
    "exact_mean",
    "round_half_away",
    "round_half_away_py",
    "all_finite",
    "is_finite",
    "nearest_index",
    "squared_distance",
]
