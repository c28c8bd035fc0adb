"""Session helpers: shared scratch folders for checkpoints and outputs.

Iterative jobs cut their lineage by writing tables into the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage; only a local session without the setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one if unset.

    A cluster session without ``spark.checkpoint.dir`` is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative fits need a shared folder"
        )
    local = tempfile.mkdtemp(prefix="zonal-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/zonal/{name}-{uuid.uuid4().hex}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.rename(jpath, _hadoop_fs(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` committed (``_SUCCESS`` marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def first_lines(spark: SparkSession, path: str) -> dict[str, str]:
    """The first line of every text file at ``path``, a file or folder, by file; empty files have none."""
    fs, jpath = _hadoop_fs(spark, path)
    io = spark.sparkContext._jvm.java.io
    files, lines = fs.listFiles(jpath, False), {}
    while files.hasNext():
        file = files.next().getPath()
        if file.getName()[0] in "._":
            continue
        reader = io.BufferedReader(io.InputStreamReader(fs.open(file), "UTF-8"))
        try:
            line = reader.readLine()
        finally:
            reader.close()
        if line is not None:
            lines[file.toString()] = line
    return lines


def starts_with(spark: SparkSession, path: str, magic: bytes) -> bool:
    """True when the first data file at ``path``, a file or folder, begins with ``magic``."""
    fs, jpath = _hadoop_fs(spark, path)
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        if status.getLen() < len(magic) or status.getPath().getName()[0] in "._":
            continue
        stream = fs.open(status.getPath())
        try:
            return bytes(stream.read() for _ in magic) == magic
        finally:
            stream.close()
    return False
