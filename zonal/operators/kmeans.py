"""Lloyd's k-means over a DataFrame of points, one Spark job per pass.

The fit rule:

* assign every point to the nearest centroid by squared Euclidean distance,
  the lowest cluster id winning ties;
* move each centroid to the mean of its members, summed exactly as decimals
  and rounded half away from zero to ``mean_places``; an empty cluster keeps
  its centroid;
* a centroid has settled when every coordinate's squared change, rounded to
  ``shift_places``, is at most ``tolerance``; the fit stops after the first
  pass in which all centroids settle, or after ``max_passes`` passes.

Each pass is a single ``groupBy(<nearest>).agg(...)`` over persisted points:
assignment and the partial aggregate run in one codegen stage and every task
shuffles at most k rows, so only k rows reach the driver per pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.constants import MAX_PASSES, MEAN_PLACES, SHIFT_PLACES, SHIFT_TOLERANCE
from zonal.functions.rounding import exact_mean, exact_parts, exact_sum, exact_sum_of_parts, round_half_away_py
from zonal.functions.vectors import all_finite, centroid_distances, is_finite, nearest_centroid, squared_distance
from zonal.operators.seeding import TooFewPointsError


@dataclass(frozen=True)
class FitRule:
    """Stopping and rounding parameters of a fit."""

    max_passes: int = MAX_PASSES
    mean_places: int = MEAN_PLACES
    shift_places: int = SHIFT_PLACES
    tolerance: float = SHIFT_TOLERANCE

    def settled(self, new: Sequence[float], old: Sequence[float]) -> bool:
        return all(
            round_half_away_py((a - b) * (a - b), self.shift_places) <= self.tolerance
            for a, b in zip(new, old, strict=True)
        )

    def squared_shift(self, new: Sequence[float], old: Sequence[float]) -> list[float]:
        return [round_half_away_py((a - b) * (a - b), self.shift_places) for a, b in zip(new, old, strict=True)]


@dataclass(frozen=True)
class PassRecord:
    """Centroids after one pass; pass 0 holds the starting centroids."""

    pass_no: int
    centroids: tuple[tuple[float, ...], ...]
    sizes: tuple[int, ...] | None = None
    settled: tuple[bool, ...] | None = None


@dataclass(frozen=True)
class KMeansModel:
    """An immutable fitted model: centroids in cluster-id order plus fit facts."""

    features: tuple[str, ...]
    centroids: tuple[tuple[float, ...], ...]
    passes: int = 0
    converged: bool = False
    trace: tuple[PassRecord, ...] = field(default=(), repr=False)

    @property
    def k(self) -> int:
        return len(self.centroids)

    def nearest(self, point: Sequence[float]) -> int:
        """Nearest centroid of one point, with the same arithmetic as :meth:`label`."""
        best, best_d = 0, None
        for j, c in enumerate(self.centroids):
            d = None
            for a, b in zip((float(v) for v in point), c, strict=True):
                t = (a - b) * (a - b)
                d = t if d is None else d + t
            if best_d is None or d < best_d:
                best, best_d = j, d
        return best

    def label(self, cols: Sequence[Column] | None = None) -> Column:
        """Nearest-centroid id for each row; null when a feature is not finite."""
        point = list(cols) if cols is not None else [F.col(f).cast("double") for f in self.features]
        return F.when(all_finite(point), nearest_centroid(point, self.centroids)).cast("int")

    def transform(self, df: DataFrame, output: str = "cluster_id") -> DataFrame:
        return df.withColumn(output, self.label())

    def distances(self, cols: Sequence[Column] | None = None) -> list[Column]:
        point = list(cols) if cols is not None else [F.col(f).cast("double") for f in self.features]
        return [F.sqrt(squared_distance(point, c)) for c in self.centroids]

    def centroid_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [T.StructField("cluster_id", T.IntegerType(), False)]
            + [T.StructField(f, T.DoubleType(), False) for f in self.features]
        )
        rows = [(j, *c) for j, c in enumerate(self.centroids)]
        return spark.createDataFrame(rows, schema)

    def sizes(self, points: DataFrame) -> DataFrame:
        """(cluster_id, n) for every cluster, counting points nearest each final centroid."""
        spark = points.sparkSession
        counts = (
            points.select(self.label().alias("cluster_id"))
            .filter(F.col("cluster_id").isNotNull())
            .groupBy("cluster_id")
            .agg(F.count("*").alias("n"))
        )
        ids = spark.createDataFrame([(j,) for j in range(self.k)], "cluster_id int")
        return ids.join(counts, "cluster_id", "left").select(
            "cluster_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
        )

    def summary(self, points: DataFrame) -> DataFrame:
        """One row per cluster: centroid, n against the final centroids, passes, converged."""
        spark = points.sparkSession
        return (
            self.centroid_frame(spark)
            .join(self.sizes(points), "cluster_id")
            .select(
                "cluster_id",
                *self.features,
                "n",
                F.lit(self.passes).cast("int").alias("passes"),
                F.lit(self.converged).alias("converged"),
            )
            .orderBy("cluster_id")
        )

    def trace_frame(self, spark: SparkSession) -> DataFrame:
        """(pass_no, cluster_id, features..., n, settled) for every recorded pass."""
        schema = T.StructType(
            [T.StructField("pass_no", T.IntegerType(), False), T.StructField("cluster_id", T.IntegerType(), False)]
            + [T.StructField(f, T.DoubleType(), False) for f in self.features]
            + [T.StructField("n", T.LongType(), True), T.StructField("settled", T.BooleanType(), True)]
        )
        rows = []
        for rec in self.trace:
            for j, c in enumerate(rec.centroids):
                n = rec.sizes[j] if rec.sizes is not None else None
                s = rec.settled[j] if rec.settled is not None else None
                rows.append((rec.pass_no, j, *c, n, s))
        return spark.createDataFrame(rows, schema)


def update_aggregates(features: Sequence[str], mean_places: int) -> list[Column]:
    """Aggregates of one update step: member count and rounded exact means."""
    n = F.count(F.lit(1))
    return [n.alias("n")] + [
        exact_mean(exact_sum(F.col(f)), n, mean_places).alias(f) for f in features
    ]


def _moved(before: PassRecord, rows: Sequence, features: Sequence[str], rule: FitRule) -> PassRecord:
    """The record of a pass from the means of each cluster with members."""
    by_id = {r["cluster_id"]: r for r in rows}
    new, sizes = [], []
    for j, c in enumerate(before.centroids):
        r = by_id.get(j)
        new.append(c if r is None else tuple(float(r[f]) for f in features))
        sizes.append(0 if r is None else int(r["n"]))
    settled = tuple(rule.settled(a, b) for a, b in zip(new, before.centroids, strict=True))
    return PassRecord(before.pass_no + 1, tuple(new), tuple(sizes), settled)


def fit(
    points: DataFrame,
    features: Sequence[str],
    init: Sequence[Sequence[float]],
    rule: FitRule = FitRule(),
    num_partitions: int | None = None,
) -> KMeansModel:
    """Fit k = len(init) clusters to ``points`` (finite feature columns).

    ``num_partitions`` spreads the points over that many partitions before
    they are persisted; the answer does not depend on it.
    """
    if len(init) == 0:
        raise TooFewPointsError("a fit needs at least one starting centroid")
    pts = points.select(*[F.col(f).cast("double").alias(f) for f in features])
    if num_partitions:
        pts = pts.repartition(int(num_partitions))
    return fit_side_by_side(pts, features, [init], rule)[0]


#: Coordinates of a centroid that a model does not have: infinitely far from every point.
_ABSENT = "1e308D * 10D"


def beside_models(points: DataFrame, features: Sequence[str], models: Mapping[int, Sequence[Sequence[float]]]) -> DataFrame:
    """Every point once for each of some models: adds ``model``, ``distance`` and ``cluster_id``.

    ``distance`` is the squared one to the nearest centroid.  Columns ``d0``, ``d1`` and so
    on hold those to every centroid; absent ones are infinitely far away.

    The centroids travel as data, not as constants in the code, so that Spark compiles the
    passes of a fit only once.  They and the distances are plain columns, as building an array
    of structures for every point takes longer than the distances themselves.
    """
    k = max(map(len, models.values()))
    place = lambda j, i: f"_c{j}_{i}"

    def row(model: int, centroids: Sequence[Sequence[float]]) -> str:
        fields = [f"'model', {model}"]
        for j in range(k):
            for i in range(len(features)):
                fields.append(f"'{place(j, i)}', {f'{centroids[j][i]!r}D' if j < len(centroids) else _ABSENT}")
        return f"named_struct({', '.join(fields)})"

    def square(j: int) -> str:
        return " + ".join(f"(`{f}` - {place(j, i)}) * (`{f}` - {place(j, i)})" for i, f in enumerate(features))

    # SQL strings are much faster to build than columns.
    rows = points.selectExpr("*", f"inline(array({', '.join(row(*m) for m in models.items())}))")
    names = [f"d{j}" for j in range(k)]
    rows = rows.selectExpr(*(f"`{c}`" for c in points.columns), "model", *(f"{square(j)} AS d{j}" for j in range(k)))
    rows = rows.selectExpr("*", f"{f'least({", ".join(names)})' if k > 1 else 'd0'} AS distance")
    nearest = " ".join(f"WHEN {name} = distance THEN {j}" for j, name in enumerate(names))
    return rows.selectExpr("*", f"CASE {nearest} ELSE 0 END AS cluster_id")


def model_distances(features: Sequence[str], k: int) -> Column:
    """Distances to the up to ``k`` centroids in a row's ``centroids``, as an array."""
    centroid = lambda j: [F.get(F.get("centroids", F.lit(j)), F.lit(i)) for i in range(len(features))]
    return centroid_distances([F.col(f) for f in features], [centroid(j) for j in range(k)])


def fit_side_by_side(
    points: DataFrame, features: Sequence[str], inits: Sequence[Sequence[Sequence[float]]], rule: FitRule = FitRule()
) -> list[KMeansModel]:
    """One model for each start of ``inits``, equal to its own :func:`fit`.

    All models that still move share each pass over the points, which are persisted
    together with the parts of their exact sums.
    """
    features = tuple(features)
    traces = [[PassRecord(0, tuple(tuple(float(v) for v in c) for c in init))] for init in inits]
    moving = list(range(len(traces)))
    # Spark may work this out for rows that a limit drops later, whatever they hold.  Columns
    # without nulls make the code of a pass shorter.
    finite = lambda value: F.when(is_finite(value), value).otherwise(0.0)
    values = points.select(*(finite(F.col(f).cast("double")).alias(f) for f in features))
    parts = {f: [f"_{f}_{i}" for i in range(3)] for f in features}
    split = [part.alias(name) for f in features for part, name in zip(exact_parts(F.col(f)), parts[f])]
    n = F.count(F.lit(1))
    means = [exact_mean(exact_sum_of_parts([F.col(p) for p in parts[f]]), n, rule.mean_places).alias(f) for f in features]
    values = values.select("*", *split).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(rule.max_passes):
            if not moving:
                break
            rows = (
                beside_models(values, features, {i: traces[i][-1].centroids for i in moving})
                .groupBy("model", "cluster_id")
                .agg(n.alias("n"), *means)
                .collect()
            )
            for i in moving:
                traces[i].append(_moved(traces[i][-1], [r for r in rows if r["model"] == i], features, rule))
            moving = [i for i in moving if not all(traces[i][-1].settled)]
    finally:
        values.unpersist()
    return [
        KMeansModel(features, trace[-1].centroids, len(trace) - 1, i not in moving, tuple(trace))
        for i, trace in enumerate(traces)
    ]


def _array_sq_distance(point: Column, centroid: Sequence[float]) -> Column:
    lit = F.array(*[F.lit(float(v)) for v in centroid])
    sq = F.zip_with(point, lit, lambda a, b: (a - b) * (a - b))
    return F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x)


def nearest_array_centroid(point: Column, centroids: Sequence[Sequence[float]]) -> Column:
    """Nearest centroid for an ``array<double>`` point of any length."""
    from zonal.functions.vectors import nearest_index

    return nearest_index([_array_sq_distance(point, c) for c in centroids])


def fit_vectors(
    points: DataFrame,
    column: str,
    init: Sequence[Sequence[float]],
    rule: FitRule = FitRule(),
    names: Sequence[str] | None = None,
) -> KMeansModel:
    """The same fit for wide ``array<double>`` points (any dimension).

    Distances are array expressions, and the update explodes each member into
    (cluster, position, value) so one aggregate handles every coordinate; each
    task shuffles at most k x d partial rows.
    """
    old = tuple(tuple(float(v) for v in c) for c in init)
    d = len(old[0])
    features = tuple(names or (f"e{i}" for i in range(d)))
    pts = points.select(F.col(column).cast("array<double>").alias("_p")).persist(StorageLevel.MEMORY_AND_DISK)
    trace = [PassRecord(0, old)]
    converged = False
    new = old
    try:
        for pass_no in range(1, rule.max_passes + 1):
            labeled = pts.select(nearest_array_centroid(F.col("_p"), old).alias("cluster_id"), F.posexplode("_p").alias("pos", "v"))
            n = F.count(F.lit(1))
            rows = (
                labeled.groupBy("cluster_id", "pos")
                .agg(n.alias("n"), exact_mean(exact_sum(F.col("v")), n, rule.mean_places).alias("m"))
                .collect()
            )
            coords: dict[int, list] = {}
            sizes_by: dict[int, int] = {}
            for r in rows:
                coords.setdefault(r["cluster_id"], [None] * d)[r["pos"]] = float(r["m"])
                sizes_by[r["cluster_id"]] = int(r["n"])
            new = tuple(tuple(coords[j]) if j in coords else c for j, c in enumerate(old))
            sizes = tuple(sizes_by.get(j, 0) for j in range(len(old)))
            settled = tuple(rule.settled(a, b) for a, b in zip(new, old, strict=True))
            trace.append(PassRecord(pass_no, new, sizes, settled))
            if all(settled):
                converged = True
                break
            old = new
    finally:
        pts.unpersist()
    return KMeansModel(features, new, len(trace) - 1, converged, tuple(trace))


def update_step(points: DataFrame, features: Sequence[str], centroids: DataFrame, rule: FitRule = FitRule()) -> DataFrame:
    """One update against a centroid table (cluster_id, features...).

    Returns (cluster_id, features..., n) for every cluster of the table; a
    cluster without points keeps its coordinates and has n = 0.  The centroid
    table is collected (it has k rows) so that assignment is a literal,
    codegen-friendly expression.
    """
    rows = centroids.orderBy("cluster_id").collect()
    ids = [int(r["cluster_id"]) for r in rows]
    cents = [tuple(float(r[f]) for f in features) for r in rows]
    point = [F.col(f).cast("double") for f in features]
    label = F.when(all_finite(point), F.element_at(F.array(*[F.lit(i) for i in ids]), nearest_centroid(point, cents) + 1))
    agg = (
        points.select(label.alias("cluster_id"), *[F.col(f).cast("double").alias(f) for f in features])
        .filter(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id")
        .agg(*update_aggregates(features, rule.mean_places))
    )
    old = centroids.select("cluster_id", *[F.col(f).cast("double").alias(f"_old_{f}") for f in features])
    return old.join(agg, "cluster_id", "left").select(
        "cluster_id",
        *[F.coalesce(F.col(f), F.col(f"_old_{f}")).alias(f) for f in features],
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
