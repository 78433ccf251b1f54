"""Schedule pages read as a stream: games upserted by page URL.

A schedule page may be fetched early in the season with few results and
again later with all of them.  Each micro-batch logs, for every URL it
holds, the fetch it saw (URL and time) and the game rows of that fetch.  The
current games are the rows of each URL's latest logged fetch, so a later
fetch replaces everything an earlier one contributed - including with
nothing, when the later fetch lacks the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.operators import pages as PG
from hoopcast.streaming.logs import read_log, write_batch


ROWS_SCHEMA = (
    "url string, fetched_at timestamp, r_ord int, season int, date date, id1 string, id2 string, "
    "score1 int, score2 int, type string, field string, reason string"
)


def run_schedule_stream(spark: SparkSession, source: str, state: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Process every page file in ``source`` (a folder or pattern) not yet seen, then stop."""
    reader = spark.readStream.schema(schemas.WEB_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    pages = reader.parquet(source)

    def sink(batch: DataFrame, batch_id: int) -> None:
        sched = batch.filter(PG.page_kind("url") == "schedule")
        latest = PG.latest_pages(sched).select("url", "fetched_at", "html").persist()
        try:
            write_batch(latest.select("url", "fetched_at", "html"), f"{state}/fetches", batch_id)
            write_batch(PG._schedule_rows(latest), f"{state}/rows", batch_id)
        finally:
            latest.unpersist()

    query = (
        pages.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _current(spark: SparkSession, state: str) -> DataFrame:
    fetches = read_log(spark, f"{state}/fetches")
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("html").desc(), F.col("batch_id").desc())
    latest = fetches.withColumn("_rk", F.row_number().over(w)).filter("_rk = 1").select(
        "url", "fetched_at", "batch_id")
    rows = read_log(spark, f"{state}/rows", ROWS_SCHEMA)
    return rows.join(latest, ["url", "fetched_at", "batch_id"])


def stream_schedule_games(spark: SparkSession, state: str) -> DataFrame:
    """Current game rows: those of each schedule URL's latest fetch."""
    cur = _current(spark, state)
    return cur.filter(F.col("reason").isNull()).select(*schemas.GAME_COLUMNS)


def stream_schedule_rejects(spark: SparkSession, state: str) -> DataFrame:
    """(url, r_ord, reason) of unreadable rows in each URL's latest fetch."""
    cur = _current(spark, state)
    return cur.filter(F.col("reason").isNotNull()).select("url", "r_ord", "reason")
