"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.storage import job_dir


# Folders written since each open call of ``settled``.
_written: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    Later steps then read files instead of computing ``df`` again, and the loss
    of an executor costs only the tasks it was running.
    """
    path = f"{job_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    if _written:
        _written[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``build`` returns, then remove the tables that it stored on the way there."""
    _written.append([])
    try:
        result = build()
        path = f"{job_dir(result.sparkSession, name)}/{name}"
        result.write.parquet(path)
    finally:
        passed = _written.pop()
    spark = result.sparkSession
    for folder in passed:
        own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(own, True)
    return spark.read.schema(result.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = 500_000) -> DataFrame:
    """Mark a stored table of a few numbers a row for broadcast when it has at most ``rows`` rows.

    A larger table is joined by shuffling both sides.
    """
    return F.broadcast(table) if table.count() <= rows else table
