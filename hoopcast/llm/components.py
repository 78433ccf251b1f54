"""Connected groups of linked ids, without gathering the links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.stored import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """Give every id of ``links`` (a, b) the smallest id that it is connected to.

    Returns id, group for every id that has a link and is not the smallest of
    its group.  Alternately every id links its larger, then its smaller
    neighbours to the smallest id near it, until every id has one link, to an id
    that has none of its own.  Links
    stay in tables of the shared folder; the busiest id only costs a row per
    link in a join.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        ends = edges.select(F.explode(F.array(F.struct("a", F.lit(1).alias("up")), F.struct(F.col("b").alias("a"), F.lit(0).alias("up")))).alias("end"))
        ups = ends.groupBy("end.a").agg(F.sum("end.up").alias("up"), F.min("end.up").alias("none_down"))
        if ups.where("up > 1 OR (up = 1 AND none_down = 0)").isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("group"))
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = near.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        upper = near.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(lower.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
