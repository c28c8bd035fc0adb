"""The zone model table: saved centroids in ``zone_centroid`` layout.

Layout: model_name, cluster_id, centroid array<double>, feature_names
array<string>, plus optional fit facts (passes, converged).  A save replaces the
model without deleting anything: the new version gets a folder of its own, and the
folders before it get a name that Spark's readers skip.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.operators.kmeans import KMeansModel
from zonal.session import is_complete, list_dirs, rename

_VERSION_PREFIX = "version="


def load_model(centroids: DataFrame, model_name: str) -> KMeansModel:
    """Read one model from a zone-centroid table (its k rows reach the driver)."""
    rows = (
        centroids.filter(F.col("model_name") == F.lit(model_name))
        .dropDuplicates(["model_name", "cluster_id"])
        .orderBy("cluster_id")
        .collect()
    )
    if not rows:
        raise ValueError(f"model {model_name!r} not found")
    features = tuple(rows[0]["feature_names"])
    cents = tuple(tuple(float(v) for v in r["centroid"]) for r in rows)
    ids = [int(r["cluster_id"]) for r in rows]
    if ids != list(range(len(ids))):
        raise ValueError(f"model {model_name!r} has cluster ids {ids}, expected 0..{len(ids) - 1}")
    passes = rows[0]["passes"] if "passes" in rows[0].asDict() else 0
    converged = rows[0]["converged"] if "converged" in rows[0].asDict() else False
    return KMeansModel(features, cents, int(passes or 0), bool(converged))


def model_table(spark: SparkSession, model: KMeansModel, model_name: str) -> DataFrame:
    """The model as a zone-centroid table with fit facts."""
    rows = [
        (model_name, j, [float(v) for v in c], list(model.features), model.passes, model.converged)
        for j, c in enumerate(model.centroids)
    ]
    schema = (
        "model_name string, cluster_id int, centroid array<double>, "
        "feature_names array<string>, passes int, converged boolean"
    )
    return spark.createDataFrame(rows, schema)


def save_model(spark: SparkSession, model: KMeansModel, model_name: str, folder: str) -> str:
    """Replace the model under ``folder``; returns the path of the new version.

    Any reader of ``folder`` finds this model alone.  If the job stops halfway, the
    older version stays, or both do until the next save.
    """
    folder = folder.rstrip("/")
    hidden = lambda version: f"{folder}/_{version.removeprefix(_VERSION_PREFIX)}"
    name = f"{_VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    model_table(spark, model, model_name).coalesce(1).write.mode("errorifexists").parquet(hidden(name))
    older = [d for d in list_dirs(spark, folder) if d.startswith(_VERSION_PREFIX)]
    rename(spark, hidden(name), f"{folder}/{name}")
    for version in older:
        rename(spark, f"{folder}/{version}", hidden(version))
    return f"{folder}/{name}"


def latest_version(spark: SparkSession, folder: str) -> str | None:
    versions = [d for d in list_dirs(spark, folder) if d.startswith(_VERSION_PREFIX)]
    for v in sorted(versions, reverse=True):
        path = f"{folder.rstrip('/')}/{v}"
        if is_complete(spark, path):
            return path
    return None


def read_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """The newest committed model table saved under ``folder``."""
    path = latest_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no saved model under {folder}")
    return spark.read.parquet(path)
