"""The current version of every key of a table that also holds older ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_rows(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One whole row per distinct ``keys``: the one with the latest ``version`` timestamp.

    Ties go to the row whose columns come first, compared one by one in table order:
    smaller values first, NaN above infinity, nulls last, text by code point.  A null
    version is the oldest.  Values of different rows are never mixed, so the result does
    not depend on the order of rows, and applying it to parts of a table first, or twice,
    changes nothing.  Each task sends at most one row per key.
    """
    others = [F.col(c).asc_nulls_last() for c in rows.columns if c not in keys]
    latest_first = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last(), *others)
    return rows.withColumn("_place", F.row_number().over(latest_first)).filter("_place = 1").drop("_place")
