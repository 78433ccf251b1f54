"""Equi-joins that stay balanced when one key holds a large share of the rows.

Game rows name their opponent, and one shared placeholder opponent stands for
every school outside the division; such a key can hold a large share of all
rows.  A shuffle join sends every row of a key to one task, so a hot key
becomes one task that does most of the work.

``salted_join`` joins a large, possibly skewed table to a dimension that has
few rows per key.  It counts the rows of each key first.  Only a key with more
than ``PART_ROWS`` rows is cut into parts: its rows take the number of a part by
their hash, and the dimension's rows of that key are copied once for each part.
All copies together are at most two for every ``PART_ROWS`` rows of the large
table, so the dimension keeps its size however many tasks there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of one key that a single task joins.
PART_ROWS = 100_000


def crowded_keys(rows: DataFrame, columns: Sequence[str], salts: int, part_rows: int = PART_ROWS) -> DataFrame:
    """The keys with more than ``part_rows`` rows, as ``_key0``…, and the number of ``_parts`` each is cut into."""
    keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(columns)]
    parts = F.least(F.ceil(F.col("_rows") / part_rows), F.lit(salts)).cast("int")
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > part_rows).withColumn("_parts", parts).drop("_rows")


def _with_parts(side: DataFrame, columns: Sequence[str], parts: DataFrame) -> DataFrame:
    same = reduce(and_, [side[c].eqNullSafe(parts[f"_key{i}"]) for i, c in enumerate(columns)])
    return side.join(F.broadcast(parts), same, "left").select(*[side[f"`{c}`"] for c in side.columns], F.coalesce("_parts", F.lit(1)).alias("_parts"))


def copied_for_parts(small: DataFrame, columns: Sequence[str], parts: DataFrame) -> DataFrame:
    """``small`` with a ``_copy`` of each row for every part of its key."""
    return _with_parts(small, columns, parts).withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")


def salted_join(big: DataFrame, small: DataFrame, on: Sequence[tuple[str, str]], how: str = "inner",
                salts: int | None = None, counted: DataFrame | None = None, part_rows: int = PART_ROWS) -> DataFrame:
    """``big`` joined to ``small`` on pairs (big column, small column).

    ``how`` is ``inner`` or ``left`` (every ``big`` row kept).  The result has
    the columns of both sides, as a plain join would; ``small`` should be a
    dimension, since its rows of a crowded key are copied for each part of it.
    A key has at most ``salts`` parts, by default as many as the session has
    shuffle partitions.  ``counted`` is a table with about as many rows of each
    key as ``big`` that is cheaper to read, where there is one.

    Both sides are shuffled.  Sizes that Spark estimates for packed arrays are
    far too low, and would have it gather a large dimension to broadcast it.
    """
    salts = salts or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    parts = crowded_keys(big if counted is None else counted, [b for b, _ in on], salts, part_rows)
    hashable = [F.col(f"`{f.name}`") for f in big.schema.fields if not isinstance(f.dataType, T.MapType)]
    left = _with_parts(big, [b for b, _ in on], parts).withColumn("_salt", F.pmod(F.xxhash64(*hashable), F.col("_parts")).cast("int")).drop("_parts")
    right = copied_for_parts(small, [s for _, s in on], parts)
    joined = left.join(right.hint("merge"), [left[b] == right[s] for b, s in on] + [left["_salt"] == right["_copy"]], how)
    return joined.drop("_salt", "_copy")
