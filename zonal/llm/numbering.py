"""Gapless numbers within groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts to number them.
ROWS_PER_PART = 500_000


def numbered(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps within each value of ``group``."""
    return running_total(df.withColumn("_one", F.lit(1)), group, order, "_one", name).drop("_one")


def running_total(
    df: DataFrame, group: str, order: list[Column], amount: str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of ``group`` that stand before.

    A hash of ``order`` deals a group out to parts, and each part goes on from the
    total of those before it, so that one large group is spread over many tasks.
    ``df`` should be a stored table: it is read twice.
    """
    spark = df.sparkSession
    parts = max(
        math.ceil(df.count() / ROWS_PER_PART), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    rows = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = lambda window: F.coalesce(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    starts = (
        rows.groupBy(group, "_part")
        .agg(F.sum(amount).alias(amount))
        .select(
            F.col(group).alias("_group"),
            F.col("_part").alias("_start_part"),
            before(Window.partitionBy(group).orderBy("_part")).alias("_start"),
        )
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_start_part"))
    return (
        rows.withColumn("_within", before(Window.partitionBy(group, "_part").orderBy(*order)))
        .join(starts, same)
        .withColumn(name, (F.col("_start") + F.col("_within")).cast("long"))
        .drop("_part", "_within", "_group", "_start_part", "_start")
    )
