"""Distance and nearest-centroid expressions.

Assignment compares squared Euclidean distances (square roots would only
merge neighbouring values into ties) and the lowest cluster id wins a tie.
The expressions are plain arithmetic, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def is_finite(col: Column) -> Column:
    """True for a non-null, non-NaN, finite double; never null."""
    # Spark orders NaN above +Infinity, so this rejects NaN and both infinities.
    return F.coalesce(F.abs(col) < F.lit(_INF), F.lit(False))


def all_finite(cols: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def squared_distance(point: Sequence[Column], centroid: Sequence) -> Column:
    """Sum of squared coordinate differences, accumulated left to right.

    ``centroid`` holds numbers (a fixed model) or columns (per-group models).
    Doubles do not overflow where integer codes would.
    """
    total = None
    for p, c in zip(point, centroid, strict=True):
        diff = p.cast("double") - _as_col(c)
        term = diff * diff
        total = term if total is None else total + term
    return total


def nearest_index(distances: Sequence[Column]) -> Column:
    """Index of the smallest distance; the first one wins ties.

    Null distances (absent centroids) are skipped; all-null gives null.
    """
    if len(distances) == 1:
        return F.when(distances[0].isNotNull(), F.lit(0)).cast("int")
    best = F.least(*distances)
    expr = None
    for j, d in enumerate(distances):
        expr = F.when(d == best, F.lit(j)) if expr is None else expr.when(d == best, F.lit(j))
    return expr.cast("int")


def nearest_centroid(point: Sequence[Column], centroids: Sequence[Sequence]) -> Column:
    """Cluster id of the nearest of ``centroids`` for every row."""
    return nearest_index([squared_distance(point, c) for c in centroids])


def centroid_distances(point: Sequence[Column], centroids: Sequence[Sequence]) -> Column:
    """Array of (squared distance, cluster_id); its least element is the nearest centroid.

    Absent centroids are infinitely far away.  Each distance is written into the plan once,
    which keeps expressions over many centroids small enough to compile.
    """
    distance = lambda c: F.coalesce(squared_distance(point, c), F.lit(_INF))
    return F.array(
        *(F.struct(distance(c).alias("distance"), F.lit(j).alias("cluster_id")) for j, c in enumerate(centroids))
    )
