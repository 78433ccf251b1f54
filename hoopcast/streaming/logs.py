"""Batch-keyed logs written by ``foreachBatch`` sinks.

Each micro-batch writes its rows to ``<log>/batch_id=<id>`` in overwrite
mode.  A batch replayed after a failure (Spark re-runs the last uncommitted
batch with the same id) replaces its own earlier attempt, so the log holds
every batch exactly once.  Readers derive the current state from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_batch(df: DataFrame, log: str, batch_id: int) -> None:
    """Store one micro-batch's rows under its batch id, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(f"{log}/batch_id={int(batch_id)}")


def read_log(spark: SparkSession, log: str, schema: str | None = None) -> DataFrame:
    """Every stored batch, with its ``batch_id`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema + ", batch_id bigint")
    return reader.parquet(log)


def table_files(folder: str, name: str) -> str:
    """Where a stream finds the files of a stored table, be it one file or a folder of part files.

    A file source takes a single file only where the path is a pattern.
    """
    return f"{folder.rstrip('/')}/{name}.[p]arquet"
