"""Recent form: each team's mean statistics over its last N earlier games.

For every (season, date, school) with a game, form is the mean of each box
statistic over the N latest same-season non-tournament games strictly before
that date; with fewer than N such games there is no row.  Tournament games get
form but never feed it.

One shuffle on (season, schoolid) serves both windows:

1. over the regular games, ordered by date and then by the statistics (the
   tie order among same-day games), a bounded ``rowsBetween(1-N, 0)`` frame
   gives the mean of the N games ending at each row; it is kept only on a
   day's last game and only when the frame is full;
2. over all games, ordered by day number, the last kept mean strictly before
   the current day (``rangeBetween(unboundedPreceding, -1)``) is the form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.operators.features import finish_vectors, per_game_features, team_vectors
from hoopcast.operators.games import label_games
from hoopcast.operators.skew import salted_join

FORM_COLUMNS = ["season", "date", "schoolid"] + schemas.BOX_STATS


def recent_form(game_stats: DataFrame, n: int = 5) -> DataFrame:
    """Form of every team game from per-game statistics (see module doc)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    stats = schemas.BOX_STATS
    reg = (F.col("type").isNull() | (F.col("type") != schemas.TOURNAMENT)).alias("_reg")
    rows = game_stats.select("season", "date", "schoolid", reg, *stats).repartition("season", "schoolid")
    order = [F.col("date")] + [F.col(c).asc() for c in stats]
    by_reg = Window.partitionBy("season", "schoolid", "_reg").orderBy(*order)
    frame = by_reg.rowsBetween(1 - n, 0)
    means = F.struct(*[F.avg(c).over(frame).alias(c) for c in stats])
    day_last = F.coalesce(F.lead("date").over(by_reg) != F.col("date"), F.lit(True))
    full = F.count(F.lit(1)).over(frame) == n
    rows = rows.withColumn("_m", F.when(F.col("_reg") & full & day_last, means))
    day = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("season", "schoolid").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_f", F.last("_m", ignorenulls=True).over(before))
    keyed = rows.select("season", "date", "schoolid", "_f").dropDuplicates(["season", "date", "schoolid"])
    return keyed.filter(F.col("_f").isNotNull()).select(
        "season", "date", "schoolid", *[F.col("_f." + c).alias(c) for c in stats])


def matchup_recent_form(games: DataFrame, form: DataFrame) -> DataFrame:
    """Labelled game rows with both teams' form on the game date (r1_, r2_).

    The opponent's form is attached by a salted join, so a hot opponent key
    spreads over several tasks; it comes first, while the rows are narrow.
    """
    rows = label_games(games)
    f1 = form.select(F.col("schoolid").alias("_k1"), F.col("date").alias("_d1"),
                     *[F.col(c).alias("r1_" + c) for c in schemas.BOX_STATS])
    f2 = form.select(F.col("schoolid").alias("_k2"), F.col("date").alias("_d2"),
                     *[F.col(c).alias("r2_" + c) for c in schemas.BOX_STATS])
    j = salted_join(rows, f2, [("id2", "_k2"), ("date", "_d2")])
    j = j.join(f1, (F.col("id1") == F.col("_k1")) & (F.col("date") == F.col("_d1")))
    return j.select("season", "date", "id1", "id2", "type", "field", "label",
                    *["r1_" + c for c in schemas.BOX_STATS], *["r2_" + c for c in schemas.BOX_STATS])


def form_vectors(form: DataFrame) -> DataFrame:
    """Form packed as ``vec: array<double>`` keyed by (date, schoolid)."""
    return form.select("date", "schoolid", F.array(*[F.col(c).cast("double") for c in schemas.BOX_STATS]).alias("vec"))


def vectors_with_form(rows: DataFrame, team_totals: DataFrame, form: DataFrame) -> DataFrame:
    """Features = side-1 totals, side-1 form, side-2 totals, side-2 form (132 values).

    Rows where either team lacks form on the game date drop.  The opponent's
    joins are salted, so a hot opponent key spreads over several tasks, and come
    first.  All joins shuffle, as both tables of vectors grow with the schools.
    """
    teams = team_vectors(per_game_features(team_totals))
    fv = form_vectors(form)
    j = rows
    for side, key in ((2, "id2"), (1, "id1")):
        t = teams.select(F.col("season").alias(f"_s{side}"), F.col("id").alias(f"_i{side}"),
                         F.col("vec").alias(f"_t{side}"))
        f = fv.select(F.col("date").alias(f"_d{side}"), F.col("schoolid").alias(f"_k{side}"),
                      F.col("vec").alias(f"_f{side}"))
        if side == 1:
            j = j.join(t.hint("merge"), (F.col("season") == F.col("_s1")) & (F.col(key) == F.col("_i1")))
            j = j.join(f.hint("merge"), (F.col("date") == F.col("_d1")) & (F.col(key) == F.col("_k1")))
        else:
            j = salted_join(j, t, [("season", "_s2"), (key, "_i2")])
            j = salted_join(j, f, [("date", "_d2"), (key, "_k2")], counted=rows)
    j = j.withColumn("_v1", F.concat("_t1", "_f1")).withColumn("_v2", F.concat("_t2", "_f2"))
    return finish_vectors(j, rows.columns)


def _recent_form_cte(n: int) -> str:
    """CTE list ending in ``form``: brute-force recent form over the last ``n`` games."""
    from hoopcast.operators.box import _GAME_STATS_CTE
    stats = schemas.BOX_STATS
    order = ", ".join(f"g.{c} DESC" for c in stats)
    means = ", ".join(f"avg({c}) AS {c}" for c in stats)
    return _GAME_STATS_CTE + f""",
keys AS (SELECT DISTINCT season, date, schoolid FROM game_stats),
prior AS (
  SELECT k.season AS k_season, k.date AS k_date, k.schoolid AS k_school, g.*,
         row_number() OVER (PARTITION BY k.season, k.date, k.schoolid ORDER BY g.date DESC, {order}) AS rn,
         count(*) OVER (PARTITION BY k.season, k.date, k.schoolid) AS cnt
  FROM keys k JOIN game_stats g
    ON g.season = k.season AND g.schoolid = k.schoolid AND g.type <> 'NCAA' AND g.date < k.date),
form AS (
  SELECT k_season AS season, k_date AS date, k_school AS schoolid, {means}
  FROM prior WHERE rn <= {n} AND cnt >= {n}
  GROUP BY k_season, k_date, k_school)
"""


# Reference SQL (DuckDB): brute-force recent form over the last five games,
# and games with both teams' form attached.
RECENT_FORM_5_SQL = "WITH " + _recent_form_cte(5) + " SELECT * FROM form"

_R1 = ", ".join(f"f1.{c} AS r1_{c}" for c in schemas.BOX_STATS)
_R2 = ", ".join(f"f2.{c} AS r2_{c}" for c in schemas.BOX_STATS)
MATCHUP_FORM_5_SQL = "WITH " + _recent_form_cte(5) + f"""
SELECT g.season, g.date, g.id1, g.id2, g.type, g.field, CASE WHEN g.score1 > g.score2 THEN 1 ELSE 0 END AS label,
       {_R1}, {_R2}
FROM games g JOIN form f1 ON f1.schoolid = g.id1 AND f1.date = g.date
             JOIN form f2 ON f2.schoolid = g.id2 AND f2.date = g.date
"""
