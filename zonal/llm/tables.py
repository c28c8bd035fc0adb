"""Tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonal.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and return the stored table.

    Later steps then start from files that outlive any executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
