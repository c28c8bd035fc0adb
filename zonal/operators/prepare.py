"""Cleaning steps that turn a raw table into fit points.

All of them are narrow transformations, so Catalyst pushes the filters and the
column pruning into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.functions.vectors import all_finite


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and spaces count)."""
    return df.filter(F.col(column) == F.lit(value))


def filter_in_list(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose ``column`` is one of ``values``, compared exactly."""
    return df.filter(F.col(column).isin(list(values)))


def project_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """The feature columns in their fixed order, values unchanged."""
    return df.select(*[F.col(c) for c in features])


def drop_incomplete(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN feature; infinities are kept."""
    return df.na.drop(subset=list(features))


def finite_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep rows whose features are all non-null and finite (fit points)."""
    return df.filter(all_finite([F.col(c).cast("double") for c in features]))


def feature_columns(features: Sequence[str]) -> list[Column]:
    return [F.col(c).cast("double").alias(c) for c in features]


def assemble_points(df: DataFrame, features: Sequence[str], output: str = "point") -> Column:
    """Column packing the features into an ``array<double>`` in order."""
    return F.array(*[F.col(c).cast("double") for c in features]).alias(output)


def expand_vector(df: DataFrame, column: str, dim: int, prefix: str = "e") -> tuple[DataFrame, list[str]]:
    """Split an array column into ``dim`` double columns named ``prefix0..``."""
    names = [f"{prefix}{i}" for i in range(dim)]
    cols = [F.get(F.col(column), i).cast("double").alias(n) for i, n in enumerate(names)]
    return df.select("*", *cols), names


def require_numeric(df: DataFrame, features: Sequence[str]) -> None:
    """Fail with the column name when a feature is missing or not numeric."""
    types = dict(df.dtypes)
    for c in features:
        if c not in types:
            raise ValueError(f"feature column {c!r} is missing")
        t = types[c]
        if not (t in ("double", "float", "int", "bigint", "smallint", "tinyint") or t.startswith("decimal")):
            raise ValueError(f"feature column {c!r} is not numeric (type {t})")
