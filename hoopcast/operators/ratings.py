"""Team ratings from scoring margins, adjusted for the opponents met.

The rating of every school and season is one weight of a ridge regression: a
game adds the first school's rating and takes the second one's, and should give
the margin.  The normal equations have one row per school and season, with one
entry for each opponent met.  They are solved by conjugate gradients: each step
joins those entries with the current direction and adds them up by school, so
only single numbers reach the program that runs the job.  Seasons share no weight,
so one solution rates them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.operators.games import dedupe_mirrored_games
from hoopcast.storage import written

STEPS = 1000
PRECISE = 1e-9


def _with_product(schools: DataFrame, met: DataFrame) -> DataFrame:
    """Add ``image``, the normal equations applied to ``way``, to the state of each school.

    Both joins shuffle: broadcasts would bring every school to the program that
    runs the job once more in each step.
    """
    ways = schools.select("season", F.col("schoolid").alias("opponent"), F.col("way").alias("against"))
    pulls = met.join(ways.hint("merge"), ["season", "opponent"]).groupBy("season", "schoolid").agg(F.sum(F.col("n") * F.col("against")).alias("pull"))
    return written(schools.join(pulls.hint("merge"), ["season", "schoolid"]).withColumn("image", F.expr("size * way - pull")).drop("pull"), "ratings_step")


def solve_ratings(sides: DataFrame, precise: float = PRECISE) -> DataFrame:
    """(season, schoolid, rating) that fit the margins of ``sides`` (season, schoolid, opponent, margin) best.

    ``sides`` has each game from both sides.  Steps are scaled by the number of
    games of a school.  An error is raised where the ratings do not settle.
    """
    met = written(sides.groupBy("season", "schoolid", "opponent").agg(F.count("*").alias("n"), F.sum("margin").alias("won")), "ratings_met")
    start = met.groupBy("season", "schoolid").agg((F.sum("n") + 1.0).alias("size"), F.sum("won").alias("rest"))
    state = _with_product(start.select("season", "schoolid", "size", F.lit(0.0).alias("rating"), "rest", F.expr("rest / size AS way")), met)
    sums = [F.sum(F.expr(e)) for e in ("rest * rest / size", "way * image", "rest * image / size", "image * image / size")]
    first = None
    for _ in range(STEPS):
        left, along, cross, square = (x or 0.0 for x in state.agg(*sums).first())
        first = left if first is None else first
        if left <= precise**2 * first:
            return state.select("season", "schoolid", "rating")
        step = left / along
        after = max(left - 2 * step * cross + step**2 * square, 0.0)
        moved = state.select("season", "schoolid", "size", "way", (F.col("rating") + step * F.col("way")).alias("rating"), (F.col("rest") - step * F.col("image")).alias("rest"))
        state = _with_product(moved.withColumn("way", F.expr("rest / size") + after / left * F.col("way")), met)
    raise RuntimeError(f"team ratings have not converged after {STEPS} steps")


def team_ratings(games: DataFrame) -> DataFrame:
    """Rating of every school in each season: (season, schoolid, games, margin, schedule, rating).

    Ratings r minimise the sum of (score1 - score2 - r1 + r2)² over the season's
    games, each counted once, plus the sum of r² over its schools.  ``margin``
    and ``schedule`` are the means of the school's margins and of its
    opponents' ratings.  Games without a score, or of a school with itself, are
    left out.
    """
    played = dedupe_mirrored_games(games.dropna(subset=["score1", "score2"]).filter("id1 <> id2"))
    played = played.select("season", "id1", "id2", (F.col("score1") - F.col("score2")).cast("double").alias("margin"))
    sides = written(played.select("season", F.inline(F.array(
        F.struct(F.col("id1").alias("schoolid"), F.col("id2").alias("opponent"), F.col("margin").alias("margin")),
        F.struct(F.col("id2").alias("schoolid"), F.col("id1").alias("opponent"), (-F.col("margin")).alias("margin"))))), "ratings_sides")
    ratings = solve_ratings(sides)
    opponents = ratings.toDF("season", "opponent", "against")
    return sides.join(opponents.hint("merge"), ["season", "opponent"]).groupBy("season", "schoolid").agg(
        F.count("*").alias("games"), F.avg("margin").alias("margin"), F.avg("against").alias("schedule")
    ).join(ratings.hint("merge"), ["season", "schoolid"])
