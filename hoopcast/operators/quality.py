"""Data-quality checks over the stored extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def classify_team_totals(team_totals: DataFrame) -> DataFrame:
    """Distinct team-totals rows with ``copies`` and a quarantine ``reason``.

    Reasons, first match wins: ``no_games`` (g is 0 or NULL), ``null_value``
    (a NULL among the other values), ``conflict`` (several distinct rows for
    one season and school).  Clean rows have a NULL reason.
    """
    cols = team_totals.columns
    values = [c for c in cols if c not in ("season", "id", "g")]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in values])
    w = Window.partitionBy("season", "id")
    counted = team_totals.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    reason = (
        F.when(F.col("g").isNull() | (F.col("g") == 0), "no_games")
        .when(any_null, "null_value")
        .when(F.count(F.lit(1)).over(w) > 1, "conflict")
    )
    return counted.withColumn("reason", reason)


def team_totals_quarantine(classified: DataFrame) -> DataFrame:
    """(season, id, reason, n): further copies count as ``repeat``."""
    repeats = classified.filter(F.col("copies") > 1).groupBy("season", "id").agg(
        F.sum(F.col("copies") - 1).alias("n")).withColumn("reason", F.lit("repeat"))
    flagged = classified.filter(F.col("reason").isNotNull()).groupBy("season", "id", "reason").agg(
        F.count(F.lit(1)).alias("n"))
    return flagged.unionByName(repeats.select("season", "id", "reason", "n")).select(
        "season", "id", "reason", F.col("n").cast("bigint"))


def clean_team_totals(classified: DataFrame) -> DataFrame:
    """One row per clean (season, id)."""
    return classified.filter(F.col("reason").isNull()).drop("copies", "reason")


def field_coverage(field: DataFrame, team_totals: DataFrame, players: DataFrame, season: int) -> DataFrame:
    """Whether each field team has one season totals row and a roster.

    Both tables are reduced to counts per (season, school) before the join, so
    only one small row per school meets the field.
    """
    teams = field.filter(F.col("season") == season).select("position", "season", "id")
    totals = team_totals.filter(F.col("season") == season).distinct().groupBy("season", "id").agg(
        F.count(F.lit(1)).alias("totals_rows"))
    roster = players.filter(F.col("season") == season).groupBy("season", F.col("schoolid").alias("id")).agg(
        F.count(F.lit(1)).alias("roster_rows"))
    j = teams.join(totals, ["season", "id"], "left").join(roster, ["season", "id"], "left")
    t = F.coalesce("totals_rows", F.lit(0)).cast("bigint")
    r = F.coalesce("roster_rows", F.lit(0)).cast("bigint")
    return j.select("position", "id", t.alias("totals_rows"), r.alias("roster_rows"),
                    ((t == 1) & (r > 0)).alias("ready"))


def score_correlations(games: DataFrame, features: DataFrame, seasons) -> DataFrame:
    """Pearson's r of each team feature with the listing school's points.

    Distinct game rows of ``seasons`` are joined to side 1's features; each r
    uses the rows where both the feature and ``score1`` are present and is
    NULL with fewer than two such rows or a constant side.  The features are
    unpivoted to (feature, x, y) and aggregated per feature; the unpivot and
    the partial aggregation run in one stage, so only a few rows per feature
    and task are shuffled.
    """
    names = [c for c in features.columns if c not in ("season", "id")]
    rows = games.filter(F.col("season").isin([int(s) for s in seasons])).distinct().join(
        features.withColumnRenamed("id", "id1"), ["season", "id1"])
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in names])
    long = rows.select(F.col("score1").cast("double").alias("y"), F.inline(pairs)).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("c"),
        F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"))
    r = F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0), F.col("c") / (F.col("sx") * F.col("sy")))
    found = stats.select("feature", r.alias("r"), F.col("n").cast("bigint").alias("n"))
    order = features.sparkSession.createDataFrame([(c,) for c in names], "feature string")
    return order.join(found, "feature", "left").select(
        "feature", "r", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def screen_features(correlations: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Features with |r| above ``threshold``, strongest first (rank 0…)."""
    kept = correlations.filter(F.col("r").isNotNull() & (F.abs("r") > threshold))
    w = Window.orderBy(F.abs("r").desc(), F.col("feature").asc())
    return kept.select((F.row_number().over(w) - 1).cast("int").alias("rank"), "feature", "r")


def _team_value_nulls() -> str:
    from hoopcast import schemas
    return " OR ".join(f"{c} IS NULL" for c in schemas.TEAM_VALUE_COLUMNS if c != "g")


# Reference SQL (DuckDB) for the quality checks and correlations.
TEAM_TOTALS_QUARANTINE_SQL = f"""
WITH c AS (SELECT *, count(*) AS copies FROM team_totals GROUP BY ALL),
r AS (
  SELECT season, id, copies,
         CASE WHEN g IS NULL OR g = 0 THEN 'no_games'
              WHEN {_team_value_nulls()} THEN 'null_value'
              WHEN count(*) OVER (PARTITION BY season, id) > 1 THEN 'conflict' END AS reason
  FROM c)
SELECT season, id, reason, count(*) AS n FROM r WHERE reason IS NOT NULL GROUP BY season, id, reason
UNION ALL
SELECT season, id, 'repeat', CAST(sum(copies - 1) AS BIGINT) FROM r WHERE copies > 1 GROUP BY season, id
"""

FIELD_READINESS_2016_SQL = """
WITH f AS (SELECT position, id FROM tournament_field WHERE season = 2016),
t AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT * FROM team_totals WHERE season = 2016) GROUP BY id),
p AS (SELECT schoolid, count(*) AS n FROM player_averages WHERE season = 2016 GROUP BY schoolid)
SELECT f.position, f.id, coalesce(t.n, 0) AS totals_rows, coalesce(p.n, 0) AS roster_rows,
       coalesce(t.n, 0) = 1 AND coalesce(p.n, 0) > 0 AS ready
FROM f LEFT JOIN t ON t.id = f.id LEFT JOIN p ON p.schoolid = f.id
"""


def _correlation_sql() -> str:
    from hoopcast.operators.features import PER_GAME_RATES_SQL, feature_columns_of
    parts = []
    for c in feature_columns_of():
        parts.append(f"""
SELECT '{c}' AS feature,
       CASE WHEN count(*) >= 2 AND stddev_pop({c}) > 0 AND stddev_pop(score1) > 0
            THEN covar_pop({c}, score1) / (stddev_pop({c}) * stddev_pop(score1)) END AS r,
       count(*) AS n
FROM joined WHERE {c} IS NOT NULL AND score1 IS NOT NULL""")
    return f"""
WITH f AS ({PER_GAME_RATES_SQL}),
joined AS (
  SELECT g.score1, f.* FROM (SELECT DISTINCT * FROM games WHERE season BETWEEN 2011 AND 2016) g
  JOIN f ON f.season = g.season AND f.id = g.id1)
""" + " UNION ALL ".join(parts)


SCORE_CORRELATIONS_SQL = _correlation_sql()

STRONG_FEATURES_SQL = f"""
WITH c AS ({SCORE_CORRELATIONS_SQL})
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, feature) - 1 AS INTEGER) AS rank, feature, r
FROM c WHERE r IS NOT NULL AND abs(r) > 0.2
"""
