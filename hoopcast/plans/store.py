"""Store the three extracts with their declared schemas, partitioned by season."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.sources.tables import fitted, replace_table

EXTRACTS = {
    "games": schemas.GAMES,
    "team_totals": schemas.TEAM_TOTALS,
    "player_averages": schemas.PLAYER_AVERAGES,
}


def store_extract_tables(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Conform each extract to its declared schema and replace its stored table.

    Every fitting row is stored unchanged, repeats included; rows holding a
    value that does not fit its type are left out and counted in
    ``<out_dir>/rejects`` while the table is written, so each source is read
    once.  Each table is replaced whole, so a rerun leaves the same data.
    Returns (table_name, season, n) of rows written.
    """
    counts, rejects = [], []
    for name, schema in EXTRACTS.items():
        seen = Observation(f"{name}_rejects")
        checked = fitted(sources[name], schema).observe(
            seen, F.coalesce(F.sum("bad_values"), F.lit(0)).alias("bad_values"), F.count_if(F.col("bad_values") > 0).alias("rows"))
        stored = replace_table(checked.filter("bad_values = 0").drop("bad_values"), f"{out_dir}/{name}")
        counts.append(stored.groupBy(F.col("season").cast("int").alias("season")).agg(
            F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "season", "n"))
        rejects.append((name, seen.get["bad_values"], seen.get["rows"]))
    spark.createDataFrame(rejects, "table_name string, bad_values bigint, rows bigint").write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return reduce(DataFrame.unionByName, counts)


def school_report(games: DataFrame, team_totals: DataFrame, player_averages: DataFrame) -> DataFrame:
    """What each school has in the three extracts of a season; counts of 0 and nulls where it has nothing."""
    parts = [
        games.groupBy("season", F.col("id1").alias("schoolid")).agg(
            F.count("*").alias("games"), F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("score1").alias("points")),
        team_totals.groupBy("season", F.col("id").alias("schoolid")).agg(F.count("*").alias("totals"), F.sum("pts").alias("total_points")),
        player_averages.groupBy("season", "schoolid").agg(F.count("*").alias("players"), F.sum("mp").alias("minutes")),
    ]
    joined = parts[0].join(parts[1], ["season", "schoolid"], "full").join(parts[2], ["season", "schoolid"], "full")
    return joined.fillna(0, ["games", "totals", "players"])


# Reference SQL (DuckDB): rows stored per table and season.
STORED_ROWS_SQL = """
SELECT 'games' AS table_name, season, count(*) AS n FROM games GROUP BY season
UNION ALL SELECT 'team_totals', season, count(*) FROM team_totals GROUP BY season
UNION ALL SELECT 'player_averages', season, count(*) FROM player_averages GROUP BY season
"""
