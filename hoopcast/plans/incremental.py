"""Per-game statistics kept current by merging newly stored box documents.

The store holds ``rows`` (per-game statistics with their document path,
partitioned by season) and ``documents`` (path and stored_at of every
document merged, rejected ones included).  A merge

1. skips documents already merged with the same stored_at;
2. parses the rest, lists rejects, and joins the schedule for game types;
3. rewrites only the seasons it touches - existing rows of those seasons less
   the re-seen paths, plus the new rows - staged first, then swapped in with
   dynamic partition overwrite.  Where a season is left without rows, which
   that leaves in place, the whole table is rewritten.

The result equals a full rebuild over all documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hoopcast.operators.box import GAME_STATS_COLUMNS, attach_game_type, box_rejects, box_totals_from_parsed, parse_box_documents
from hoopcast.sources.tables import replace_partitions
from hoopcast.storage import path_exists

ROW_COLUMNS = ["path"] + GAME_STATS_COLUMNS
REJECT_SCHEMA = "path string, reason string"


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this merge created."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _overwrite(rows: DataFrame, path: str) -> None:
    """Write the whole table in place, where later merges replace single seasons."""
    rows.write.mode("overwrite").partitionBy("season").parquet(path)


def _staged(table: DataFrame, path: str) -> DataFrame:
    """``table`` computed once into a staging folder and read back from there."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def build_game_stats(spark: SparkSession, docs: DataFrame, games: DataFrame, store: str) -> None:
    """Create the store from scratch from ``docs``."""
    staging = f"{store}/_staging/{uuid.uuid4().hex}"
    try:
        parsed = _staged(parse_box_documents(docs), f"{staging}/parsed")
        rows = attach_game_type(box_totals_from_parsed(parsed), games, keep_path=True)
        _overwrite(rows.select(*ROW_COLUMNS), f"{store}/rows")
        docs.select("path", "stored_at").write.mode("overwrite").parquet(f"{store}/documents")
        box_rejects(parsed).write.mode("overwrite").parquet(f"{store}/rejects")
    finally:
        if path_exists(spark, staging):
            _remove_own(spark, staging)


def merge_game_stats(spark: SparkSession, docs: DataFrame, games: DataFrame, store: str) -> int:
    """Merge ``docs`` into the store by path; returns the number of documents merged.

    New documents are parsed, and joined to the schedule, once; every later step
    reads the staged result.
    """
    if not path_exists(spark, f"{store}/rows"):
        build_game_stats(spark, docs, games, store)
        return docs.count()
    known = spark.read.parquet(f"{store}/documents")
    fresh = docs.join(known, ["path", "stored_at"], "left_anti").persist()
    staging = f"{store}/_staging/{uuid.uuid4().hex}"
    try:
        added = _staged(fresh.select("path", "stored_at"), f"{staging}/added")
        n = added.count()
        if n == 0:
            return 0
        parsed = _staged(parse_box_documents(fresh), f"{staging}/parsed")
        fresh.unpersist()
        new_rows = _staged(
            attach_game_type(box_totals_from_parsed(parsed), games, keep_path=True).select(*ROW_COLUMNS), f"{staging}/new_rows")
        rejects = spark.read.schema(REJECT_SCHEMA).parquet(f"{store}/rejects")
        current = spark.read.schema(new_rows.schema).parquet(f"{store}/rows").select(*ROW_COLUMNS)
        seen = added.select("path").distinct()
        touched = _staged(current.join(seen, "path", "left_semi").select("season").unionByName(
            new_rows.select("season")).distinct(), f"{staging}/touched")
        kept = _staged(current.join(touched, "season", "left_semi").join(seen, "path", "left_anti"), f"{staging}/kept")
        rows = kept.unionByName(new_rows)
        stored = {
            "documents": _staged(known.join(seen, "path", "left_anti").unionByName(added), f"{staging}/documents"),
            "rejects": _staged(rejects.join(seen, "path", "left_anti").unionByName(box_rejects(parsed)), f"{staging}/rejects"),
        }
        if touched.join(rows, "season", "left_anti").isEmpty():
            replace_partitions(rows, f"{store}/rows")
        else:
            untouched = current.join(touched, "season", "left_anti")
            _overwrite(_staged(untouched.unionByName(rows), f"{staging}/all"), f"{store}/rows")
        for name, table in stored.items():
            table.write.mode("overwrite").parquet(f"{store}/{name}")
        return n
    finally:
        fresh.unpersist()
        if path_exists(spark, staging):
            _remove_own(spark, staging)


def read_game_stats(spark: SparkSession, store: str) -> DataFrame:
    """The stored per-game statistics in the game_stats layout."""
    return spark.read.parquet(f"{store}/rows").select(*GAME_STATS_COLUMNS)
