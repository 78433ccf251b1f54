"""Deal rows into shards of bounded size by extendible hashing.

A shard is named by the leading bits of a row's hash.  The directory starts
with one bucket for all rows; a bucket that holds more bytes than the limit is
split on the next bit, and only that one, until every bucket fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.llm.stored import broadcast_if_small, stored

LEVELS = 8
BITS = 64


def _prefix(bits: int | Column) -> Column:
    """The leading ``bits`` of the hash; none of them: 0."""
    depth = F.lit(bits) if isinstance(bits, int) else bits
    return F.when(depth == 0, F.lit(0).cast("bigint")).otherwise(F.call_function("shiftrightunsigned", F.col("hash"), F.lit(BITS) - depth))


def shard_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """Buckets (depth, prefix, bytes) that cover every ``hash`` of ``sizes`` (hash, bytes).

    Each pass sums the buckets of ``LEVELS`` further depths at once, over the
    rows whose bucket is still too large; a bucket is final at the first depth
    where it fits.  Rows that share all bits stay together at the last depth.
    """
    left, depth, final = sizes, 0, []
    while True:
        last = min(depth + LEVELS, BITS)
        leaves = stored(left.groupBy(_prefix(last).alias("leaf")).agg(F.sum("bytes").alias("bytes")), "leaves")
        levels = leaves.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(last))))
        prefix = F.when(F.col("depth") == 0, F.lit(0).cast("bigint")).otherwise(F.call_function("shiftrightunsigned", F.col("leaf"), F.lit(last) - F.col("depth")))
        buckets = levels.groupBy("depth", prefix.alias("prefix")).agg(F.sum("bytes").alias("bytes"))
        parent = buckets.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"), F.col("bytes").alias("above"))
        joined = buckets.withColumn("parent", F.shiftrightunsigned("prefix", 1)).join(parent, ["depth", "parent"], "left")
        split = joined.where((F.col("depth") == depth) | (F.col("above") > limit))
        split = stored(split.select("depth", "prefix", "bytes"), "buckets")
        final.append(split.where((F.col("bytes") <= limit) | (F.col("depth") == BITS)))
        large = split.where((F.col("bytes") > limit) & (F.col("depth") == last) & (F.col("depth") < BITS))
        if large.isEmpty():
            break
        left = left.join(broadcast_if_small(large.select(F.col("prefix").alias("at"))), _prefix(last) == F.col("at"), "left_semi")
        depth = last
    directory = final[0]
    for more in final[1:]:
        directory = directory.unionByName(more)
    return stored(directory, "directory")


def _pages(rows: DataFrame, limit: int) -> DataFrame:
    """Page of every row of a bucket that no bit can split, each page within the limit."""
    rows = stored(rows.withColumn("part", F.spark_partition_id()), "overfull")
    parts = rows.groupBy("hash", "part").agg(F.sum("bytes").alias("total"))
    earlier = Window.partitionBy("hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("hash", "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    largest = rows.groupBy("hash").agg(F.max("bytes").alias("largest"))
    own = Window.partitionBy("hash", "part").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("bytes").over(own), F.lit(0))
    return rows.join(before, ["hash", "part"]).join(largest, "hash").select(
        "id", "hash", "bytes", "shard", F.floor(start / F.greatest(limit - F.col("largest") + 1, F.lit(1))).alias("page")
    )


def assign_shards(docs: DataFrame, limit: int) -> DataFrame:
    """Shard of every row of ``docs`` (id, text) so that no shard has more than ``limit`` bytes of text.

    Returns id, bytes and shard, a name made of the bucket's depth and bits:
    one row per input row, repeated rows included.  The hash covers id and text,
    so neither a common id nor a common text gathers rows.  Rows alike in both
    cannot be told apart by any bit; where they exceed the limit they are dealt
    into numbered pages of their bucket.  Only a text longer than the limit
    makes a larger shard, which then holds nothing else of its size.  A null
    text has 0 bytes.
    """
    rows = stored(
        docs.select("id", F.xxhash64("id", "text").alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes")),
        "row_sizes",
    )
    directory = shard_directory(rows.select("hash", "bytes"), limit)
    name = F.format_string("%02d-%x", "depth", "prefix")
    found = rows.withColumn("shard", F.lit(None).cast("string"))
    for depth in sorted(r.depth for r in directory.select("depth").distinct().collect()):
        level = directory.where(F.col("depth") == depth).select(F.col("prefix").alias("at"), name.alias("named"))
        found = found.join(broadcast_if_small(level), _prefix(depth) == F.col("at"), "left").select(
            "id", "hash", "bytes", F.coalesce("shard", "named").alias("shard")
        )
    overfull = directory.where((F.col("depth") == BITS) & (F.col("bytes") > limit)).select(F.col("prefix").alias("hash"))
    if overfull.isEmpty():
        return found.select("id", "bytes", "shard")
    pages = _pages(found.join(overfull, "hash", "left_semi"), limit)
    return found.join(overfull, "hash", "left_anti").select("id", "bytes", "shard").unionByName(
        pages.select("id", "bytes", F.format_string("%s-%d", "shard", "page").alias("shard"))
    )


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write ``docs`` (id, ...) to a new folder ``path``, one subfolder for each shard of ``assign_shards``.

    Ids must be unique; a column ``shard`` of the input is replaced.
    """
    named = docs.drop("shard").join(shards.select("id", "shard"), "id")
    named.repartition("shard").write.partitionBy("shard").parquet(path)
