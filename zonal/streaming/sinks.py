"""Versioned result tables written from ``foreachBatch``.

Version ``b`` of a table is written by micro-batch ``b`` into its own folder
``v=<b>-<attempt>``; a version folder is complete once Spark committed it
(``_SUCCESS``).  A batch re-run after a restart writes a new attempt of the same
version from the same inputs, so any complete attempt is correct and nothing
has to be deleted.

A table of counts has one version per batch with the counts of that batch alone,
and readers add them up.  A table of current rows has the changes of every batch and,
now and then, a whole table that takes them in.  Other tables are written whole, and
readers take the highest complete version.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.session import is_complete, list_dirs

_VERSION = re.compile(r"^v=(\d{10})-[0-9a-f]+$")


def versions(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """(version, path) of every complete version, ascending; one attempt each."""
    chosen: dict[int, str] = {}
    for name in list_dirs(spark, folder):
        m = _VERSION.match(name)
        path = f"{folder.rstrip('/')}/{name}"
        if m and int(m.group(1)) not in chosen and is_complete(spark, path):
            chosen[int(m.group(1))] = path
    return sorted(chosen.items())


def read_latest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The newest complete version (an empty table of ``schema`` if none)."""
    found = versions(spark, folder)
    return spark.read.parquet(found[-1][1]) if found else spark.createDataFrame([], schema)


def read_totals(spark: SparkSession, folder: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Counts of all batches, added up per ``keys``; every other column is a count."""
    found = versions(spark, folder)
    if not found:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[path for _, path in found])
    counts = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


def write_version(df: DataFrame, folder: str, version: int) -> str:
    path = f"{folder.rstrip('/')}/v={version:010d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def count_sink(
    count: Callable[[DataFrame], DataFrame], folder: str, then: Callable[[int], None] | None = None
):
    """A ``foreachBatch`` function that stores each batch's ``count`` (and runs ``then``)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_version(count(batch), folder, batch_id)
        if then is not None:
            then(batch_id)

    return run


def _current_parts(spark: SparkSession, folder: str) -> tuple[list[str], list[str]]:
    """Paths of the newest whole table (at most one) and of the changes after it."""
    whole = versions(spark, f"{folder}/whole")[-1:]
    after = whole[0][0] if whole else -1
    return [path for _, path in whole], [path for v, path in versions(spark, f"{folder}/changes") if v > after]


def read_current(spark: SparkSession, folder: str, newest: Callable[[DataFrame], DataFrame], schema: T.StructType) -> DataFrame:
    """The current rows of a table that :func:`current_sink` keeps."""
    whole, changes = _current_parts(spark, folder)
    rows = spark.read.schema(schema).parquet(*whole, *changes) if whole or changes else spark.createDataFrame([], schema)
    return newest(rows) if changes else rows


def current_sink(newest: Callable[[DataFrame], DataFrame], folder: str, schema: T.StructType):
    """A ``foreachBatch`` function that keeps one row per key of all that has arrived.

    ``newest`` picks the current rows of a table, whatever their order.  A batch is stored as
    it came; once the changes since the last whole table have as many rows as that table,
    they are merged into the next one.  Only merging, and reading changes that await it, looks
    for older versions.  So each row is shuffled a few times in all, not in every batch.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_version(batch, f"{folder}/changes", batch_id)
        whole, changes = _current_parts(spark, folder)
        size = lambda paths: spark.read.schema(schema).parquet(*paths).count() if paths else 0
        if size(changes) >= max(size(whole), 1):
            write_version(read_current(spark, folder, newest, schema), f"{folder}/whole", batch_id)

    return run


def run_available(query_writer) -> None:
    """Start a stream writer with an available-now trigger and wait for it."""
    q = query_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
