"""k-means for every group of a table in one loop of Spark jobs.

Each group (a player, a county) gets its own model with exactly the rule of
:func:`zonal.operators.kmeans.fit`, so a group's result equals its solo fit.
The state is a table with one row per group: its centroids as
``array<array<double>>``, the number of zones, passes run and whether it has
converged or stopped.  A pass joins the points to the state of the groups that
are still active, labels every point with its nearest own centroid and takes the
means per group and zone, which each task adds up first; groups that settle (or
reach the pass cap) are frozen and their points drop out of later passes.

The plan is the same for every number and size of groups.  Spark sends a small
state to all tasks, so that points stay where they are.  For a large one it sorts
and merges both sides, and splits the partitions of groups that hold very many
points.

After every pass the new state is written as Parquet into ``state_dir`` and
read back, which cuts the lineage and lets a stopped run resume from the last
committed pass.  The state is partitioned by ``done``, so a pass reads only
the groups still active and the loop's stop test is a folder listing.  Nothing is ever deleted: each pass writes a fresh folder and
readers take the highest committed one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.functions.rounding import round_half_away
from zonal.functions.vectors import all_finite, nearest_index, squared_distance
from zonal.operators.kmeans import FitRule, model_distances, update_aggregates
from zonal.session import exists, is_complete, list_dirs, scratch_path

_PASS_DIR = re.compile(r"^pass=(\d{5})-[0-9a-f]+$")
_FINAL_PREFIX = "final-"


def _centroid_cols(k: int, d: int, source: str = "centroids") -> list[list[Column]]:
    arr = F.col(source)
    return [[F.get(F.get(arr, j), i) for i in range(d)] for j in range(k)]


def nearest_own_centroid(point: Sequence[Column], k: int, source: str = "centroids") -> Column:
    """Nearest of the (up to k) centroids held in the row's ``source`` array."""
    d = len(point)
    dists = [squared_distance(point, c) for c in _centroid_cols(k, d, source)]
    return nearest_index(dists)


def initial_state(seeds: DataFrame, group: str, features: Sequence[str]) -> DataFrame:
    """State of pass 0 from a (group, cluster_id, features...) seed table."""
    packed = seeds.groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct(F.col("cluster_id"), F.array(*[F.col(f).cast("double") for f in features]).alias("c")))).alias("_s")
    )
    return packed.select(
        group,
        F.transform(F.col("_s"), lambda x: x["c"]).alias("centroids"),
        F.size("_s").cast("int").alias("m"),
        F.lit(0).cast("int").alias("passes"),
        F.lit(False).alias("converged"),
        F.lit(False).alias("done"),
    )


class _PassPlan:
    """Column expressions of one pass, built once per fit and reused."""

    def __init__(self, group: str, features: Sequence[str], k: int, rule: FitRule):
        self.group = group
        self.label = F.array_min(model_distances(features, k))["cluster_id"]
        self.means = update_aggregates(features, rule.mean_places)
        self.moved = F.map_from_entries(F.collect_list(F.struct("_cid", F.array(*features)))).alias("_moved")
        # A zone without points keeps its centroid.
        self.centroids = F.transform("centroids", lambda c, j: F.coalesce(F.try_element_at("_moved", j), c)).alias("_new")
        shift = lambda a, b: round_half_away((a - b) * (a - b), rule.shift_places) <= F.lit(rule.tolerance)
        near = lambda new, old: F.forall(F.zip_with(new, old, shift), lambda x: x)
        settled = F.forall(F.zip_with("_new", "centroids", near), lambda x: x)
        passes = (F.col("passes") + 1).cast("int")
        self.next = [
            F.col(group),
            F.col("_new").alias("centroids"),
            F.col("m"),
            passes.alias("passes"),
            settled.alias("converged"),
            (settled | (passes >= F.lit(rule.max_passes))).alias("done"),
        ]

    def run(self, points: DataFrame, state: DataFrame) -> DataFrame:
        """The next state of every group: active ones advance, frozen ones stay.

        Every active group has points, as it was seeded from them.
        """
        active = state.filter(~F.col("done")).select(self.group, "centroids", "m", "passes")
        labeled = points.join(active.select(self.group, "centroids"), self.group).withColumn("_cid", self.label)
        moved = labeled.groupBy(self.group, "_cid").agg(*self.means).groupBy(self.group).agg(self.moved)
        advanced = active.join(moved, self.group).select("*", self.centroids).select(*self.next)
        return advanced.unionByName(state.filter("done"))


@dataclass
class GroupFit:
    """The final state of a grouped fit plus helpers to use it."""

    state: DataFrame
    group: str
    features: tuple[str, ...]
    k: int

    def label(self, df: DataFrame, output: str = "cluster_id") -> DataFrame:
        """Add each row's nearest own-group centroid (null if not finite or no model)."""
        point = [F.col(f).cast("double") for f in self.features]
        joined = df.join(self.state.select(self.group, "centroids"), self.group, "left")
        cid = F.when(all_finite(point) & F.col("centroids").isNotNull(), nearest_own_centroid(point, self.k)).cast("int")
        return joined.withColumn(output, cid).drop("centroids")

    def centroid_rows(self) -> DataFrame:
        """(group, cluster_id, features..., passes, converged)."""
        ex = self.state.select(self.group, F.posexplode("centroids").alias("cluster_id", "_c"), "passes", "converged")
        return ex.select(
            self.group,
            F.col("cluster_id").cast("int").alias("cluster_id"),
            *[F.get(F.col("_c"), i).alias(f) for i, f in enumerate(self.features)],
            "passes",
            "converged",
        )

    def zones(self, points: DataFrame) -> DataFrame:
        """One row per (group, cluster_id): centroid, n against final centroids, passes, converged."""
        labeled = self.label(points, "_cid")
        counts = labeled.filter(F.col("_cid").isNotNull()).groupBy(self.group, F.col("_cid").alias("cluster_id")).agg(
            F.count(F.lit(1)).alias("n")
        )
        return self.centroid_rows().join(counts, [self.group, "cluster_id"], "left").select(
            self.group,
            "cluster_id",
            *self.features,
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            "passes",
            "converged",
        )


def _committed_passes(spark: SparkSession, state_dir: str) -> list[tuple[int, str]]:
    found = []
    for name in list_dirs(spark, state_dir):
        m = _PASS_DIR.match(name)
        if m and is_complete(spark, f"{state_dir}/{name}"):
            found.append((int(m.group(1)), f"{state_dir}/{name}"))
    return sorted(found)


def final_output(spark: SparkSession, state_dir: str) -> str | None:
    """Path of a committed final zone table in ``state_dir``, if any."""
    for name in sorted(list_dirs(spark, state_dir)):
        if name.startswith(_FINAL_PREFIX) and is_complete(spark, f"{state_dir}/{name}"):
            return f"{state_dir}/{name}"
    return None


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def state_schema(group_field: T.StructField) -> T.StructType:
    """Schema of a state table whose groups are keyed by ``group_field``."""
    return T.StructType(
        [
            T.StructField(group_field.name, group_field.dataType, True),
            T.StructField("centroids", T.ArrayType(T.ArrayType(T.DoubleType()))),
            T.StructField("m", T.IntegerType()),
            T.StructField("passes", T.IntegerType()),
            T.StructField("converged", T.BooleanType()),
            T.StructField("done", T.BooleanType()),
        ]
    )


def _write_state(state: DataFrame, path: str, schema: T.StructType) -> tuple[DataFrame, bool]:
    """Write a state table partitioned by ``done`` and read it back.

    Frozen and active groups land in separate folders: the next pass reads
    only ``done=false`` (partition pruning), and whether any group is still
    active is a folder listing rather than a Spark job.  Returns the table and
    whether any group is active.
    """
    spark = state.sparkSession
    state.write.mode("errorifexists").partitionBy("done").parquet(path)
    return spark.read.schema(schema).parquet(path), exists(spark, f"{path}/done=false")


def fit_by_group(
    points: DataFrame,
    group: str,
    features: Sequence[str],
    seeds: DataFrame,
    k: int,
    rule: FitRule = FitRule(),
    state_dir: str | None = None,
    stop_after: int | None = None,
) -> GroupFit:
    """Fit every group of ``points`` from its rows of ``seeds``.

    ``points`` holds the group column and finite feature columns.  With a
    ``state_dir`` that already holds committed passes the fit resumes from the
    last one.  ``stop_after`` ends the call after that many passes of this run
    (the state stays resumable); it exists to exercise restarts.
    """
    spark = points.sparkSession
    features = tuple(features)
    state_dir = (state_dir or scratch_path(spark, "group-fit")).rstrip("/")
    pts = points.select(group, *[F.col(f).cast("double").alias(f) for f in features])

    schema = state_schema(pts.schema[group])
    committed = _committed_passes(spark, state_dir)
    if committed:
        pass_no, path = committed[-1]
        state, active = spark.read.schema(schema).parquet(path), exists(spark, f"{path}/done=false")
    else:
        pass_no = 0
        path = f"{state_dir}/pass={0:05d}-{uuid.uuid4().hex}"
        state, active = _write_state(initial_state(seeds, group, features), path, schema)

    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    plan = _PassPlan(group, features, k, rule)
    last = None if stop_after is None else pass_no + stop_after
    try:
        while active and pass_no != last:
            pass_no += 1
            path = f"{state_dir}/pass={pass_no:05d}-{uuid.uuid4().hex}"
            state, active = _write_state(plan.run(pts, state), path, schema)
    finally:
        pts.unpersist()
    return GroupFit(state, group, features, k)


def write_final(fit: GroupFit, zones: DataFrame, state_dir: str) -> DataFrame:
    """Commit the final zone table into ``state_dir`` and read it back."""
    spark = zones.sparkSession
    path = f"{state_dir.rstrip('/')}/{_FINAL_PREFIX}{uuid.uuid4().hex}"
    _write(zones, path)
    return spark.read.parquet(path)
