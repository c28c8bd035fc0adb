"""Clusters of wide vectors (models with more than three features).

Valid vectors have the most common length and only finite elements; they are
split into one double column per element so that assignment stays a codegen
expression and means are exact decimal sums, as for the shot zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.functions.vectors import is_finite
from zonal.operators.kmeans import FitRule, KMeansModel, fit_vectors, nearest_array_centroid
from zonal.operators.seeding import TooFewPointsError


def common_length(df: DataFrame, column: str = "embedding") -> int:
    """Most common non-null vector length (the longer on ties)."""
    row = (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.size(column).alias("len"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("len").desc())
        .first()
    )
    if row is None:
        raise ValueError("no vectors")
    return int(row["len"])


def valid_flag(column: str, dim: int) -> F.Column:
    arr = F.col(column)
    return F.coalesce(
        arr.isNotNull() & (F.size(arr) == F.lit(dim)) & F.forall(arr, lambda x: is_finite(x.cast("double"))),
        F.lit(False),
    )


def reference_centroids(vectors: DataFrame, dim: int, k: int, column: str = "embedding") -> KMeansModel:
    """The valid vectors of the k smallest ids become clusters 0..k-1."""
    valid = vectors.filter(valid_flag(column, dim))
    rows = valid.orderBy("vec_id").select(column).limit(k).collect()
    if len(rows) < k:
        raise TooFewPointsError(f"need {k} valid vectors, found {len(rows)}")
    names = tuple(f"e{i}" for i in range(dim))
    return KMeansModel(names, tuple(tuple(float(v) for v in r[column]) for r in rows))


def assign_embeddings(vectors: DataFrame, k: int = 4, column: str = "embedding") -> DataFrame:
    """Every row with its nearest reference vector (null when invalid)."""
    dim = common_length(vectors, column)
    model = reference_centroids(vectors, dim, k, column)
    point = F.col(column).cast("array<double>")
    label = F.when(valid_flag(column, dim), nearest_array_centroid(point, model.centroids))
    return vectors.select("vec_id", label.cast("int").alias("cluster_id"))


def kmeans_fit_embeddings(vectors: DataFrame, k: int = 4, column: str = "embedding", rule: FitRule = FitRule()) -> DataFrame:
    """Fit k clusters of the valid vectors from the reference start."""
    dim = common_length(vectors, column)
    start = reference_centroids(vectors, dim, k, column)
    points = vectors.filter(valid_flag(column, dim)).select(F.col(column).cast("array<double>").alias("point"))
    model = fit_vectors(points, "point", start.centroids, rule)
    counts = (
        points.select(nearest_array_centroid(F.col("point"), model.centroids).alias("cluster_id"))
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = vectors.sparkSession
    cents = spark.createDataFrame(
        [(j, list(c)) for j, c in enumerate(model.centroids)], "cluster_id int, centroid array<double>"
    )
    return cents.join(counts, "cluster_id", "left").select(
        "cluster_id",
        "centroid",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.lit(model.passes).cast("int").alias("passes"),
        F.lit(model.converged).alias("converged"),
    )
