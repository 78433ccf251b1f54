"""Box documents read as a stream: each school's game totals kept current.

Documents arrive as files in a folder.  Every micro-batch parses its
documents (the same column expressions as the batch job) and appends them to
a batch-keyed log; a path that arrives again is superseded by its latest
``stored_at``.  The checkpoint records which files were read, so a restarted
query resumes where it stopped and neither loses nor repeats documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.operators.box import box_totals_from_parsed, parse_box_documents
from hoopcast.streaming.logs import read_log, write_batch


def _latest_per_path(df: DataFrame, order) -> DataFrame:
    w = Window.partitionBy("path").orderBy(*order)
    return df.withColumn("_rk", F.row_number().over(w)).filter("_rk = 1").drop("_rk")


def run_box_stream(spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None) -> None:
    """Process every document file in ``source`` (a folder or pattern) not yet seen, then stop.

    Spark orders new files by modification time and the log orders versions by
    ``stored_at``.

    ``state`` holds the checkpoint and the parsed-document log.  Runs with an
    available-now trigger: call it again later (or after a failure) and it
    continues from the checkpoint.
    """
    reader = spark.readStream.schema(schemas.BOX_DOCUMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    docs = reader.parquet(source)

    def sink(batch: DataFrame, batch_id: int) -> None:
        latest = _latest_per_path(batch, [F.col("stored_at").desc(), F.col("text").desc()])
        parsed = parse_box_documents(latest).join(latest.select("path", "stored_at"), "path")
        write_batch(parsed, f"{state}/log", batch_id)

    query = (
        docs.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_documents(spark: SparkSession, state: str) -> DataFrame:
    """The latest parsed version of every document path seen so far."""
    log = read_log(spark, f"{state}/log")
    return _latest_per_path(log, [F.col("stored_at").desc(), F.col("batch_id").desc()])


def stream_box_totals(spark: SparkSession, state: str) -> DataFrame:
    """Current game totals: box_totals over the latest version of every path."""
    return box_totals_from_parsed(current_documents(spark, state))


def stream_box_rejects(spark: SparkSession, state: str) -> DataFrame:
    """(path, reason) of current documents that are rejected."""
    cur = current_documents(spark, state)
    return cur.filter(F.col("reason").isNotNull()).select("path", "reason")
