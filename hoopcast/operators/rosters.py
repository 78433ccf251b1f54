"""Player clusters and roster profiles.

Players are clustered by their 20 unscaled per-game averages; a school's
season roster is then described by the share of its players nearest to each
centroid.  Assignment is a JVM expression over literal centroids (squared
distances, then ``array_min`` of (distance, index) structs, which breaks ties
toward the lower index), and profiles are one hash aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopcast import schemas
from hoopcast.models.means import fit_means

Centroids = Sequence[Sequence[float]]


def player_stats(players: DataFrame) -> DataFrame:
    """Distinct player rows with their 20 averages as ``stats`` (NULL read as 0)."""
    return players.distinct().withColumn(
        "stats", F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in schemas.PLAYER_STATS]))


def fit_player_clusters(players: DataFrame, k: int = 4, seed: int = 32, max_iter: int = 100, starts: int = 10) -> list[list[float]]:
    """k-means centroids of all players of all seasons, the best of ``starts``, in sorted order.

    Sorting numbers the clusters independently of how the fit was partitioned.
    """
    stats = player_stats(players).select(F.col("stats").alias("x"))
    return sorted(fit_means(stats, k, starts=starts, seed=seed, max_iter=max_iter).tolist())


def nearest_centroid(stats: F.Column, centroids: Centroids) -> F.Column:
    """Index of the centroid of least Euclidean distance; lowest index on ties."""
    cands = []
    for i, cen in enumerate(centroids):
        cen_arr = F.array(*[F.lit(float(v)) for v in cen])
        dist = F.aggregate(F.zip_with(stats, cen_arr, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, v: a + v)
        cands.append(F.struct(dist.alias("d"), F.lit(i).alias("i")))
    return F.array_min(F.array(*cands))["i"]


def assign_player_clusters(players: DataFrame, centroids: Centroids) -> DataFrame:
    """Distinct player rows with ``cluster``, the nearest centroid's index."""
    return player_stats(players).withColumn("cluster", nearest_centroid(F.col("stats"), centroids))


def roster_profiles(players: DataFrame, centroids: Centroids) -> DataFrame:
    """Share of each school's season players nearest to each centroid.

    Identical repeated rows count once; minutes do not weight the shares,
    zeros are kept and the entries sum to 1.
    """
    k = len(centroids)
    assigned = assign_player_clusters(players, centroids)
    counts = [F.count_if(F.col("cluster") == i) for i in range(k)]
    agg = assigned.groupBy("season", "schoolid").agg(
        F.count(F.lit(1)).alias("_n"), F.array(*counts).alias("_c"))
    return agg.select("season", "schoolid", F.transform("_c", lambda c: c / F.col("_n")).alias("profile"))


def player_clusters(spark: SparkSession, players: DataFrame, centroids: Centroids) -> DataFrame:
    """(cluster, size, centroid) for fitted centroids."""
    sizes = assign_player_clusters(players, centroids).groupBy("cluster").count()
    cen = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centroids)],
        T.StructType([T.StructField("cluster", T.IntegerType()),
                      T.StructField("centroid", T.ArrayType(T.DoubleType()))]))
    return cen.join(sizes, "cluster", "left").select(
        "cluster", F.coalesce("count", F.lit(0)).cast("bigint").alias("size"), "centroid")


def roster_misses(games: DataFrame, players: DataFrame) -> DataFrame:
    """Game sides whose school has no roster in that season, with row counts.

    Sides are counted per (season, school, side) before the anti-join, so the
    placeholder opponent's many rows collapse map-side into a few counts.
    """
    sides = games.select("season", F.col("id1").alias("schoolid"), F.lit(1).alias("side")).unionByName(
        games.select("season", F.col("id2").alias("schoolid"), F.lit(2).alias("side")))
    counted = sides.groupBy("season", "schoolid", "side").agg(F.count(F.lit(1)).alias("n"))
    rostered = players.select("season", "schoolid").distinct()
    return counted.join(rostered, ["season", "schoolid"], "left_anti").select(
        "season", "schoolid", F.col("side").cast("int"), "n")


def player_school_conflicts(players: DataFrame) -> DataFrame:
    """Player ids listed at two or more schools in one season."""
    schools = players.groupBy("season", "playerid").agg(F.array_sort(F.collect_set("schoolid")).alias("schools"))
    return schools.filter(F.size("schools") >= 2).select(
        "season", "playerid", F.size("schools").cast("int").alias("n_schools"), "schools")


# Reference SQL (DuckDB) for the roster checks.
ROSTER_MISSES_SQL = """
WITH sides AS (
  SELECT season, id1 AS schoolid, 1 AS side FROM games
  UNION ALL SELECT season, id2, 2 FROM games)
SELECT season, schoolid, side, count(*) AS n
FROM sides s
WHERE NOT EXISTS (SELECT 1 FROM player_averages p WHERE p.season = s.season AND p.schoolid = s.schoolid)
GROUP BY season, schoolid, side
"""

PLAYER_TRANSFERS_SQL = """
SELECT season, playerid, CAST(count(DISTINCT schoolid) AS INTEGER) AS n_schools,
       list_sort(list(DISTINCT schoolid)) AS schools
FROM player_averages GROUP BY season, playerid HAVING count(DISTINCT schoolid) >= 2
"""
