"""The forecast exports read by the heat map: a ranking line and a matrix file.

The ranking file is one line of team ids joined by ``,`` in rank order.  The
matrix file is tab-separated with header ``row_index, col_index, val``, rows
in row-major rank order.  Both are read back as numbers by ``read_exports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MATRIX_SCHEMA = T.StructType([
    T.StructField("row_index", T.IntegerType()),
    T.StructField("col_index", T.IntegerType()),
    T.StructField("val", T.DoubleType()),
])


def write_ranking(ranking: DataFrame, path: str) -> None:
    """One comma-joined line of ids, strongest first.

    The line gathers one id per field team; a field is bounded, so the single
    row it makes is small.
    """
    line = ranking.agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank_index", "id"))), lambda s: s["id"]),
            ",",
        ).alias("value")
    )
    line.write.mode("overwrite").text(path)


def write_matrix(cells: DataFrame, path: str) -> None:
    """Tab-separated matrix with header, rows in (row_index, col_index) order."""
    (
        cells.select("row_index", "col_index", "val")
        .orderBy("row_index", "col_index")
        .write.mode("overwrite")
        .option("sep", "\t")
        .option("header", "true")
        .csv(path)
    )


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """(rank_index, id) from the ranking line: each id's place in the line."""
    return spark.read.text(path).select(F.posexplode(F.split("value", ",")).alias("rank_index", "id")).select(
        F.col("rank_index").cast("int"), "id")


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Matrix cells read back with their declared numeric types."""
    return spark.read.schema(MATRIX_SCHEMA).option("sep", "\t").option("header", "true").csv(path)


def read_exports(spark: SparkSession, ranking_path: str, matrix_path: str) -> DataFrame:
    """Matrix cells with row and column ids resolved through the ranking line."""
    ranking = read_ranking(spark, ranking_path)
    rows = ranking.select(F.col("rank_index").alias("row_index"), F.col("id").alias("row_id"))
    cols = ranking.select(F.col("rank_index").alias("col_index"), F.col("id").alias("col_id"))
    return read_matrix(spark, matrix_path).join(rows, "row_index").join(cols, "col_index").select(
        "row_index", "col_index", "row_id", "col_id", "val")
