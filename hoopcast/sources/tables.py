"""Typed loads and partitioned stores of the extract tables.

Extracts are positional: headerless CSV files whose column order is declared,
never inferred.  ``conform`` casts any input to a declared schema, dropping
rows whose values do not fit their type and counting those values, so a bad
cell can never slip in as a silently different type.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopcast import schemas
from hoopcast.functions.columns import number
from hoopcast.storage import path_exists


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _cast(source: T.StructField, field: T.StructField) -> Column:
    """Column ``source`` as the type of ``field``, NULL where it does not fit."""
    raw = F.col(f"`{source.name}`")
    if isinstance(source.dataType, T.StringType) and isinstance(field.dataType, T.DoubleType):
        return number(raw)
    return raw.try_cast(field.dataType)


def _unfit(source: T.StructField, field: T.StructField) -> Column:
    """1 where the value of ``source`` is lost or changed by a cast to the field's type, else 0."""
    raw, cast = F.col(f"`{source.name}`"), _cast(source, field)
    lost = raw.isNotNull() & cast.isNull()
    if isinstance(field.dataType, T.IntegralType):
        lost = lost | F.coalesce(raw.try_cast("double") != cast.cast("double"), F.lit(False))
    return lost.cast("int")


def fitted(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` cast column by column to ``schema`` (matched by position), with ``bad_values``.

    ``bad_values`` counts the values of a row that do not fit their declared type.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"expected {len(schema.fields)} columns, found {len(df.columns)}: {df.columns}"
        )
    cast = [_cast(source, field).alias(field.name) for source, field in zip(df.schema.fields, schema.fields)]
    return df.select(*cast, reduce(lambda a, b: a + b, map(_unfit, df.schema.fields, schema.fields)).alias("bad_values"))


def conform(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The rows of ``fitted`` whose every value fits, in declared order, and the others with ``bad_values``."""
    checked = fitted(df, schema)
    return checked.filter("bad_values = 0").drop("bad_values"), checked.filter("bad_values > 0")


# Text survives a round trip: a null is an empty cell, an empty text a quoted one,
# and quotes, line breaks and outer white space are kept.
CSV_OPTIONS = {
    "header": "false", "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

# What the reader takes an empty, unquoted cell for; it stands in no file.
NO_TEXT = "\x00"


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Load headerless CSV extracts with a declared schema.

    Every column is first read as text so that a value of the wrong type is
    counted as a reject rather than turned into a NULL by the reader.
    """
    text_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(schema.fields))])
    raw = spark.read.schema(text_schema).options(**CSV_OPTIONS, mode="PERMISSIVE", nullValue=NO_TEXT).csv(path)
    return conform(raw, schema)


def load_games(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Headerless game-results CSV, eight columns."""
    return load_csv(spark, path, schemas.GAMES)


def load_team_totals(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Headerless conference team-totals CSV, fifty columns."""
    return load_csv(spark, path, schemas.TEAM_TOTALS)


def load_player_averages(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Headerless per-game player-averages CSV, twenty-four columns."""
    return load_csv(spark, path, schemas.PLAYER_AVERAGES)


FINISHED = "_FINISHED"


def _hadoop_path(spark: SparkSession, path: str):
    """(file system, path) objects of the store that ``path`` names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _finished_versions(spark: SparkSession, path: str) -> list[str]:
    system, root = _hadoop_path(spark, path)
    names = [entry.getPath().getName() for entry in system.listStatus(root)] if system.exists(root) else []
    return sorted(n for n in names if n.startswith("v") and path_exists(spark, f"{path}/{n}/{FINISHED}"))


def new_version(spark: SparkSession, path: str) -> str:
    """A folder for the next version of what is stored at ``path``."""
    last = _finished_versions(spark, path)
    number = int(last[-1][1:].split("-")[0]) + 1 if last else 0
    return f"{path}/v{number:010d}-{uuid.uuid4().hex}"


def finish_version(spark: SparkSession, version: str) -> None:
    """Let readers take ``version`` from now on: one small file, written last."""
    system, mark = _hadoop_path(spark, f"{version}/{FINISHED}")
    system.create(mark).close()


def latest_version(spark: SparkSession, path: str) -> str:
    """The folder of the last version of ``path`` that was finished."""
    found = _finished_versions(spark, path)
    if not found:
        raise FileNotFoundError(f"no finished version of a table at {path}")
    return f"{path}/{found[-1]}"


def replace_table(df: DataFrame, path: str, partition_by: str | None = "season") -> DataFrame:
    """Replace the table at ``path`` whole, partitioned by ``partition_by``, and read it back.

    The table is written to a folder of its own and counts once it is complete,
    so a job that fails halfway leaves the earlier table readable, and so does
    one that reads the table it replaces.  Earlier versions stay until someone
    removes them.
    """
    spark = df.sparkSession
    target = new_version(spark, path)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(target)
    finish_version(spark, target)
    return spark.read.schema(df.schema).parquet(target)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The table last stored at ``path`` by ``replace_table``."""
    return spark.read.parquet(latest_version(spark, path))


def replace_partitions(df: DataFrame, path: str, partition_by: str = "season") -> None:
    """Replace only the partitions present in ``df``; others stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def write_extract_csv(df: DataFrame, path: str) -> None:
    """Write extracted rows as headerless CSV, replacing any earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def scan_box_files(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder tree of box-score text files as ``(path, text)``.

    The path is relative to ``root`` (``<season-1>_<season>/<date>-<home>``),
    as stored box documents carry it.  Hidden files are skipped by the reader.
    """
    root = root.rstrip("/")
    docs = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text"))
    )
    rel = F.regexp_extract("file_path", r"([^/]+/[^/]+)$", 1)
    return docs.select(rel.alias("path"), "text")


def append_documents(spark: SparkSession, docs: DataFrame, store: str) -> int:
    """Append documents whose path the store lacks; existing paths stay untouched.

    Returns the number of documents appended.  The new rows are persisted and
    counted before the write, so the anti-join is evaluated against the store
    as it was, not as it is being appended to.
    """
    existing = spark.read.parquet(store).select("path") if path_exists(spark, store) else None
    new = docs if existing is None else docs.join(existing, "path", "left_anti")
    new = new.select("path", "text", "stored_at").persist()
    try:
        n = new.count()
        if n:
            new.write.mode("append").parquet(store)
    finally:
        new.unpersist()
    return n
