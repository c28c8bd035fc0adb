"""Rounding half away from zero, in Spark and in Python.

Means are computed exactly: features are summed as integers, so the result
does not depend on how the rows are partitioned, and the decimal quotient is
rounded with HALF_UP (away from zero).  Other rounded values (squared shifts,
rates, scores) use ``sign(x) * floor(|x| * 10^p + 0.5) / 10^p`` on doubles,
which Python, the JVM and SQL engines evaluate identically.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used for exact feature sums: 26 integer and 12 fractional digits.
SUM_DECIMAL = "decimal(38,12)"

# Beyond 2^52 every double is already an integer at any positive precision.
_EXACT_LIMIT = float(2**52)


def round_half_away(col: Column, places: int) -> Column:
    """Round a double column half away from zero to ``places`` decimals."""
    scale = 10.0**places
    scaled = F.abs(col) * F.lit(scale)
    rounded = F.signum(col) * F.floor(scaled + F.lit(0.5)).cast("double") / F.lit(scale)
    return F.when(scaled >= F.lit(_EXACT_LIMIT), col).otherwise(rounded)


def round_half_away_py(x: float, places: int) -> float:
    """The driver-side twin of :func:`round_half_away`."""
    scale = 10.0**places
    scaled = abs(x) * scale
    if scaled >= _EXACT_LIMIT or math.isnan(x):
        return x
    return math.copysign(1.0, x) * float(math.floor(scaled + 0.5)) / scale if x != 0 else 0.0


def exact_parts(col: Column) -> list[Column]:
    """Whole part, first five and next five decimals of a double, as longs."""
    whole = F.floor(col)
    decimals = F.rint((col - whole) * F.lit(1e10)).cast("long")
    return [whole, F.floor(decimals / F.lit(1e5)).cast("long"), decimals % F.lit(100_000)]


def exact_sum_of_parts(parts: Sequence[Column]) -> Column:
    """Aggregate: the sum of doubles from their :func:`exact_parts`."""
    whole, high, low = (F.sum(part).cast("decimal(19,0)") for part in parts)
    return (whole + high * F.lit(Decimal("0.00001")) + low * F.lit(Decimal("1e-10"))).cast(SUM_DECIMAL)


def exact_sum(col: Column) -> Column:
    """Aggregate: sum of a double column, exact to ten decimals of each value.

    Its parts add up as separate longs, which is much faster than decimals.  Each has
    room for over 10^12 rows.
    """
    return exact_sum_of_parts(exact_parts(col))


# Narrower operand types make Spark keep 20 fractional digits in the quotient
# (sums must stay below 10^18 in magnitude).
_QUOTIENT_SUM = "decimal(30,12)"
_QUOTIENT_COUNT = "decimal(18,0)"


def exact_mean(sum_col: Column, count_col: Column, places: int) -> Column:
    """Round ``sum / count`` half away from zero; null when count is 0."""
    quotient = F.try_divide(sum_col.cast(_QUOTIENT_SUM), count_col.cast(_QUOTIENT_COUNT))
    return F.round(quotient, places).cast("double")


def twice_rounded_mean(sum_col: Column, count_col: Column, places: int) -> Column:
    """``round(round(sum, places) / count, places)``, half away from zero."""
    first = F.round(sum_col, places).cast(f"decimal(24,{places})")
    quotient = F.try_divide(first, count_col.cast(_QUOTIENT_COUNT))
    return F.round(quotient, places).cast("double")


def exact_rounded_sum(sum_col: Column, places: int) -> Column:
    """An exact decimal sum rounded half away from zero, as a double."""
    return F.round(sum_col, places).cast("double")
