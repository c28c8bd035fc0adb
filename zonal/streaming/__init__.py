"""Structured Streaming versions of the running analyses.

Sources are folders of Parquet files that arrive over time (read with
``readStream`` in arrival order, a bounded number of files per micro-batch).
Stateless jobs write through the exactly-once file sink; keyed running
aggregates use Spark's state store in update mode and publish every
micro-batch as a new committed version of the result table (see
:mod:`zonal.streaming.sinks`), so a restart neither loses nor repeats rows.
"""
