"""Season totals built up from single box scores.

The stored season tables hold conference games only and are taken at the end of
a season.  These are computed from every stored game: a player's averages over
the season, and a school's totals as they stood before each game, which is all
that a model may learn from when it predicts that game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.operators.box import _BOX_TOTALS_CTE, both_sides, parse_box_documents

# Each fraction and the totals it is made from.
FRACTIONS = {"fgp": ("fg", "fga"), "twpp": ("twp", "twpa"), "thpp": ("thp", "thpa"), "ftp": ("ft", "fta"), "ptsg": ("pts", "g")}


def _counts(columns: list[str]) -> list[str]:
    return [c for c in columns if c != "g" and c not in FRACTIONS]


def _ratio(made: str, tried: str) -> F.Column:
    """``made / tried``, null where nothing was tried."""
    return F.try_divide(F.col(made).cast("double"), F.col(tried))


def player_season_averages(log: DataFrame) -> DataFrame:
    """Every player's averages per season and school, from the rows of ``player_game_log``.

    ``g`` counts the games (documents) with a line of the player and ``starts``
    those with a line among the starters.  Counts are means per game, fractions
    are made from the season's sums and are 0 without attempts.  Players are
    told apart by their names as written, so two of one name at a school are
    one row.
    """
    who, counts = ["season", "schoolid", "player"], _counts(schemas.PLAYER_STATS)
    sums = [F.sum(c).alias(c) for c in counts]
    # Spread by player once; both sums then run where the rows lie.
    games = log.repartition(*who).groupBy(*who, "path").agg(F.max("started").alias("started"), *sums)
    totals = games.groupBy(*who).agg(F.count("*").alias("g"), F.count_if("started").alias("starts"), *sums)
    return totals.select(*who, "g", "starts", *[
        (F.coalesce(_ratio(*FRACTIONS[c]), F.lit(0.0)) if c in FRACTIONS else _ratio(c, "g")).alias(c) for c in schemas.PLAYER_STATS])


def team_totals_to_date(docs: DataFrame) -> DataFrame:
    """Each school's totals, its own and its opponents', over its games of the season before each game day.

    One row per season, date and school (``id``) with a game, whatever its type;
    games of the same day do not count.  Sums start at 0 and fractions are made
    from them, null where the divisor is 0.  A season has fewer days than games,
    so the games of a day are added up before the window runs over the days.
    """
    counts = _counts(schemas.TEAM_STATS)
    at = {c: schemas.BOX_STATS.index(c) for c in counts}
    names = counts + ["opp_" + c for c in counts]
    sums = [F.sum(F.col(side)[at[c]]).alias(prefix + c) for prefix, side in (("", "own"), ("opp_", "other")) for c in counts]
    games = both_sides(parse_box_documents(docs)).where("date IS NOT NULL")
    days = games.groupBy("season", "date", F.col("schoolid").alias("id")).agg(F.count("*").alias("g"), *sums)
    before = Window.partitionBy("season", "id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    totals = days.select(
        "season", "date", "id", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("g", *names)]
    ).withColumn("opp_g", F.col("g"))
    return totals.select("season", "date", "id", *[
        (_ratio(prefix + FRACTIONS[c][0], prefix + FRACTIONS[c][1]) if c in FRACTIONS else F.col(prefix + c)).alias(prefix + c)
        for prefix in ("", "opp_") for c in schemas.TEAM_STATS])


def _totals_to_date_sql() -> str:
    counts = _counts(schemas.TEAM_STATS)
    sums = ", ".join(f"coalesce(sum({side}.{c}), 0) AS {prefix}{c}" for prefix, side in (("", "o"), ("opp_", "v")) for c in counts)
    columns = ", ".join(
        f"{prefix}{FRACTIONS[c][0]} / nullif({prefix}{FRACTIONS[c][1]}, 0) AS {prefix}{c}" if c in FRACTIONS else prefix + c
        for prefix in ("", "opp_") for c in schemas.TEAM_STATS)
    return f"""WITH {_BOX_TOTALS_CTE},
days AS (SELECT DISTINCT season, date, schoolid AS id FROM box_totals WHERE date IS NOT NULL),
totals AS (
  SELECT d.season, d.date, d.id, count(o.path) AS g, count(o.path) AS opp_g, {sums}
  FROM days d LEFT JOIN box_totals o ON o.season = d.season AND o.schoolid = d.id AND o.date < d.date
              LEFT JOIN box_totals v ON v.path = o.path AND v.side <> o.side
  GROUP BY d.season, d.date, d.id)
SELECT season, date, id, {columns} FROM totals
"""


# Reference SQL (DuckDB): all earlier games of the season joined to each game day.
TOTALS_TO_DATE_SQL = _totals_to_date_sql()
