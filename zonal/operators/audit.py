"""Data-quality reports: feature validity, code completeness, raw spellings.

Each report is a single aggregation over the whole table followed by an
unpivot (``stack``) into one row per audited column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonal.functions.vectors import all_finite


def feature_audit(df: DataFrame, audited: Sequence[str], complete_features: Sequence[str]) -> DataFrame:
    """Per audited double column: rows, nulls, NaNs, infinities, negatives, complete."""
    complete = F.count_if(all_finite([F.col(f).cast("double") for f in complete_features]))
    aggs = [F.count(F.lit(1)).alias("rows"), complete.alias("complete")]
    for i, c in enumerate(audited):
        x = F.col(c).cast("double")
        aggs += [
            F.count_if(x.isNull()).alias(f"nulls_{i}"),
            F.count_if(F.isnan(x)).alias(f"nans_{i}"),
            F.count_if(F.abs(x) == F.lit(float("inf"))).alias(f"inf_{i}"),
            F.count_if((x < 0) & (x > F.lit(float("-inf")))).alias(f"neg_{i}"),
        ]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', nulls_{i}, nans_{i}, inf_{i}, neg_{i}" for i, c in enumerate(audited)
    )
    long = wide.selectExpr("rows", "complete", f"stack({len(audited)}, {parts}) as (feature, nulls, nans, infinities, negatives)")
    return long.select("feature", "rows", "nulls", "nans", "infinities", "negatives", "complete")


def code_audit(df: DataFrame, codes: Sequence[str], black: F.Column) -> DataFrame:
    """Per code column: rows, nulls, zeros, and the same among rows where ``black``."""
    is_black = F.coalesce(black, F.lit(False))
    all_present = F.lit(True)
    for c in codes:
        all_present = all_present & F.col(c).isNotNull()
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_black).alias("black_rows"),
        F.count_if(is_black & all_present).alias("black_complete"),
    ]
    for i, c in enumerate(codes):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"nulls_{i}"),
            F.count_if(F.col(c) == 0).alias(f"zeros_{i}"),
            F.count_if(is_black & F.col(c).isNull()).alias(f"bnulls_{i}"),
        ]
    parts = ", ".join(f"'{c}', nulls_{i}, zeros_{i}, bnulls_{i}" for i, c in enumerate(codes))
    long = df.agg(*aggs).selectExpr(
        "rows", "black_rows", "black_complete", f"stack({len(codes)}, {parts}) as (feature, nulls, zeros, black_nulls)"
    )
    return long.select("feature", "rows", "nulls", "zeros", "black_rows", "black_nulls", "black_complete")


def value_spellings(df: DataFrame, column: str, accepted: Sequence[str], complete_cols: Sequence[str]) -> DataFrame:
    """Per raw value (null its own row): rows, rows with complete codes, accepted flag."""
    complete = F.lit(True)
    for c in complete_cols:
        complete = complete & F.col(c).isNotNull()
    return df.groupBy(column).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(complete).alias("complete")
    ).withColumn("accepted", F.coalesce(F.col(column).isin(list(accepted)), F.lit(False)))


def name_key(col: F.Column) -> F.Column:
    """Name with surrounding Unicode white space removed, lower-cased."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def name_variants(df: DataFrame, column: str = "player_name") -> DataFrame:
    """Raw spellings whose normalised key is shared by at least two spellings.

    Works on the per-spelling counts (bounded by the number of names), and
    the window per key holds only the spellings of one name.
    """
    per_spelling = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("shots"))
        .withColumn("name_key", name_key(F.col(column)))
    )
    w = Window.partitionBy("name_key")
    return (
        per_spelling.withColumn("spellings", F.count(F.lit(1)).over(w))
        .filter(F.col("spellings") >= 2)
        .select(column, "name_key", "shots", F.col("spellings").cast("bigint").alias("spellings"))
    )
