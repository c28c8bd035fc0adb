"""Cluster profiles over an assigned table (rows carrying ``cluster_id``).

Every profile is one partially aggregated ``groupBy``; nothing is collected.
Location profiles first count points per (cluster, triple) and derive the
distinct count, the peak and the density score from that table, whose size is
bounded by the number of distinct locations, not by the number of tickets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.functions.rounding import exact_rounded_sum, exact_sum, round_half_away, twice_rounded_mean
from zonal.functions.vectors import squared_distance


def cluster_ids(spark: SparkSession, k: int) -> DataFrame:
    return spark.createDataFrame([(j,) for j in range(k)], "cluster_id int")


def sizes(assigned: DataFrame, k: int) -> DataFrame:
    """(cluster_id, n) for clusters 0..k-1, zero for empty ones."""
    counts = assigned.filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))
    return cluster_ids(assigned.sparkSession, k).join(counts, "cluster_id", "left").select(
        "cluster_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def feature_sums(assigned: DataFrame, k: int, features: Sequence[str], places: int = 2) -> DataFrame:
    """Per cluster each feature's exact sum rounded to ``places``; null when empty."""
    agg = assigned.filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(
        *[exact_rounded_sum(exact_sum(F.col(f)), places).alias(f) for f in features]
    )
    return cluster_ids(assigned.sparkSession, k).join(agg, "cluster_id", "left").select("cluster_id", *features)


def twice_rounded_means(assigned: DataFrame, keys: Sequence[str], features: Sequence[str], places: int = 2, prefix: str = "") -> DataFrame:
    """Per key: n and round(round(sum, p) / n, p) for every feature."""
    n = F.count(F.lit(1))
    return assigned.groupBy(*keys).agg(
        n.alias("n"), *[twice_rounded_mean(exact_sum(F.col(f)), n, places).alias(f"{prefix}{f}") for f in features]
    )


def means_2dp(assigned: DataFrame, k: int, features: Sequence[str]) -> DataFrame:
    agg = twice_rounded_means(assigned.filter(F.col("cluster_id").isNotNull()), ["cluster_id"], features)
    return cluster_ids(assigned.sparkSession, k).join(agg, "cluster_id", "left").select(
        "cluster_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), *features
    )


def inertia(assigned: DataFrame, centroids: Sequence[Sequence[float]], features: Sequence[str]) -> DataFrame:
    """Per cluster: n, summed squared distance to its centroid, and their ratio."""
    point = [F.col(f).cast("double") for f in features]
    sq = None
    for j, c in enumerate(centroids):
        d = squared_distance(point, c)
        sq = F.when(F.col("cluster_id") == j, d) if sq is None else sq.when(F.col("cluster_id") == j, d)
    agg = assigned.filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(sq).alias("sse")
    )
    return cluster_ids(assigned.sparkSession, len(centroids)).join(agg, "cluster_id", "left").select(
        "cluster_id",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("sse"), F.lit(0.0)).alias("sse"),
        F.try_divide(F.col("sse"), F.col("n").cast("double")).alias("mean_sq"),
    )


def location_frequency(assigned: DataFrame, features: Sequence[str]) -> DataFrame:
    """(cluster_id, triple..., n): points per distinct location within each cluster."""
    return assigned.filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id", *features).agg(
        F.count(F.lit(1)).alias("n")
    )


def density(frequency: DataFrame) -> DataFrame:
    """Per cluster: tickets, distinct locations, peak frequency and the density score.

    score = tickets / (peak * locations), rounded to 6 places: the mean
    frequency of a location over the peak frequency, in (0, 1].
    """
    agg = frequency.groupBy("cluster_id").agg(
        F.sum("n").cast("bigint").alias("tickets"),
        F.count(F.lit(1)).cast("bigint").alias("locations"),
        F.max("n").cast("bigint").alias("peak"),
    )
    return agg.withColumn("score", density_score(F.col("tickets"), F.col("peak"), F.col("locations")))


def density_score(tickets, peak, locations) -> F.Column:
    return round_half_away(F.try_divide(tickets.cast("double"), peak.cast("double") * locations.cast("double")), 6)


def top_locations(frequency: DataFrame, features: Sequence[str], top: int = 10) -> DataFrame:
    """Per cluster the ``top`` busiest locations with rank and share.

    The ranked window is limited per cluster before its shuffle
    (``WindowGroupLimit``), so a cluster with many locations never moves more
    than ``top`` rows per task.
    """
    w = Window.partitionBy("cluster_id").orderBy(F.col("n").desc(), *[F.col(f).asc() for f in features])
    totals = frequency.groupBy("cluster_id").agg(F.sum("n").alias("_total"))
    ranked = frequency.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.join(totals, "cluster_id").select(
        "cluster_id",
        F.col("rank").cast("int").alias("rank"),
        *features,
        "n",
        (F.col("n") / F.col("_total")).alias("share"),
    )
