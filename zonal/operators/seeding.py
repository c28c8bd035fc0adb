"""Starting centroids.

Two reproducible rules replace unseeded row sampling:

* ``first`` - the first k distinct feature tuples in a given row order; the
  rule the zone fits use.
* ``hashed`` - the k distinct tuples with the smallest seeded hash, so every
  distinct point is equally likely whatever its multiplicity, and the answer
  does not depend on partitioning.

Both have a per-group form that seeds every group in one job: distinct tuples
are found with a partially aggregated ``groupBy`` and the k best per group by
a ranked window whose limit Spark applies before the shuffle
(``WindowGroupLimit``), so a hot group never moves more than k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on rows fetched by the ordered fast path before falling back to
# an aggregate; keeps what reaches the driver bounded.
_FAST_PATH_ROWS = 65536


class TooFewPointsError(ValueError):
    """Raised when a fit has fewer distinct points than clusters."""


def _key(row, features) -> tuple:
    return tuple(float(row[f]) for f in features)


def first_distinct_seeds(
    df: DataFrame, features: Sequence[str], order: Sequence[str], k: int
) -> list[tuple[float, ...]]:
    """First ``k`` distinct feature tuples by ``order``, then the features.

    Reads the top rows with a ``TakeOrderedAndProject`` (no shuffle) and widens
    the window while repeats hide distinct tuples; after a bounded number of
    rows it switches to a distinct-tuple aggregate.
    """
    sort_cols = [F.col(c).asc() for c in order] + [F.col(f).asc() for f in features]
    cols = [*order, *features]
    want = max(16 * k, 256)
    while want <= _FAST_PATH_ROWS:
        rows = df.select(*cols).orderBy(*sort_cols).limit(want).collect()
        seeds: list[tuple[float, ...]] = []
        for r in rows:
            t = _key(r, features)
            if t not in seeds:
                seeds.append(t)
                if len(seeds) == k:
                    return seeds
        if len(rows) < want:
            return seeds
        want *= 8
    firsts = df.groupBy(*features).agg(F.min(F.struct(*order)).alias("_first"))
    rows = firsts.orderBy(F.col("_first").asc(), *[F.col(f).asc() for f in features]).limit(k).collect()
    return [_key(r, features) for r in rows]


def hashed_distinct_seeds(
    df: DataFrame, features: Sequence[str], k: int, seed: int
) -> DataFrame:
    """``k`` distinct points with the smallest seeded hash: (cluster_id, features)."""
    distinct = df.select(*[F.col(f).cast("double").alias(f) for f in features]).distinct()
    ranked = distinct.withColumn("_h", F.xxhash64(F.lit(int(seed)), *features))
    top = ranked.orderBy("_h", *features).limit(k)
    w = Window.orderBy("_h", *features)
    return top.select(
        (F.row_number().over(w) - 1).cast("int").alias("cluster_id"), *features
    )


def hashed_distinct_seeds_by_group(
    df: DataFrame, group: str, features: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Per group, up to ``k`` distinct points by seeded hash."""
    distinct = df.select(group, *[F.col(f).cast("double").alias(f) for f in features]).distinct()
    ranked = distinct.withColumn("_h", F.xxhash64(F.lit(int(seed)), *features))
    w = Window.partitionBy(group).orderBy("_h", *features)
    return (
        ranked.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= k)
        .select(group, (F.col("_rn") - 1).cast("int").alias("cluster_id"), *features)
    )


def first_distinct_seeds_by_group(
    df: DataFrame, group: str, features: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    """Per group, the first ``k`` distinct tuples by ``order``: (group, cluster_id, features)."""
    firsts = df.groupBy(group, *features).agg(F.min(F.struct(*order)).alias("_first"))
    w = Window.partitionBy(group).orderBy(F.col("_first").asc(), *[F.col(f).asc() for f in features])
    return (
        firsts.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= k)
        .select(group, (F.col("_rn") - 1).cast("int").alias("cluster_id"), *features)
    )
