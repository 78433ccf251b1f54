"""Operators over the game-results table.

Each game between two listed schools appears twice, once from each school's
schedule (a *mirror* pair).  These operators label rows, select training and
tournament rows, collapse mirror pairs and summarise results.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.functions.columns import label_column


def label_games(games: DataFrame) -> DataFrame:
    """Add ``label``: 1 when the listing school won the row's game, else 0."""
    return games.select(*schemas.GAME_COLUMNS, label_column().alias("label"))


def training_games(games: DataFrame, test_season: int,
                   seasons: Iterable[int] = schemas.DEFAULT_SEASONS) -> DataFrame:
    """Labelled rows a model trains on when ``test_season``'s tournament is held out.

    All games of the other ``seasons`` plus the non-tournament games of the test
    season, with a known venue.  Both mirror rows and repeated rows stay.
    """
    others = [int(s) for s in seasons if int(s) != int(test_season)]
    keep = F.col("field").isin("H", "A", "N") & (
        F.col("season").isin(others)
        | ((F.col("season") == int(test_season))
           & (F.col("type").isNull() | (F.col("type") != schemas.TOURNAMENT)))
    )
    return label_games(games.filter(keep))


def tournament_games(games: DataFrame, seasons: Iterable[int] | None = schemas.DEFAULT_SEASONS) -> DataFrame:
    """Labelled national-tournament rows of ``seasons`` (all seasons when None)."""
    cond = F.col("type") == schemas.TOURNAMENT
    if seasons is not None:
        cond = cond & F.col("season").isin([int(s) for s in seasons])
    return label_games(games.filter(cond))


def dedupe_mirrored_games(games: DataFrame, within_season: bool = False) -> DataFrame:
    """Keep one row of each mirrored pair, and unpaired rows as they are.

    Identical rows count once.  Rows sharing a date and an unordered pair of
    schools form a group; the group keeps its rows listed by the smaller id, or
    all its rows when none is.  Season is not compared unless
    ``within_season``, which equals deduplicating each season on its own.
    Groups are single games, so the window never gathers more than a handful
    of rows whatever the key distribution.
    """
    lo = F.least("id1", "id2")
    hi = F.greatest("id1", "id2")
    w = Window.partitionBy(*(["season"] if within_season else []), "date", "_lo", "_hi")
    return (
        games.distinct()
        .withColumn("_lo", lo)
        .withColumn("_hi", hi)
        .withColumn("_has_low", F.max((F.col("id1") == F.col("_lo")).cast("int")).over(w))
        .filter((F.col("id1") == F.col("_lo")) | (F.col("_has_low") == 0))
        .select(*games.columns)
    )


def _swapped_field() -> F.Column:
    """The venue seen from the other school: H and A swap, N stays."""
    f = F.col("a.field")
    return F.when(f == "H", "A").when(f == "A", "H").when(f == "N", "N")


def mirror_check(games: DataFrame, placeholder: str = schemas.PLACEHOLDER_OPPONENT) -> DataFrame:
    """Rows whose mirror row is missing or disagrees on scores or venue.

    ``status`` is ``missing`` when no row of the same season and date lists the
    two schools the other way round, ``mismatch`` when such rows exist but none
    has both scores and the venue swapped (NULLs equal).  Rows against the
    placeholder opponent have no mirror by design and are skipped.
    """
    rows = games.filter(F.col("id2").isNull() | (F.col("id2") != placeholder)).distinct()
    a, b = rows.alias("a"), games.distinct().alias("b")
    cond = (
        (F.col("a.season") == F.col("b.season"))
        & (F.col("a.date") == F.col("b.date"))
        & (F.col("a.id1") == F.col("b.id2"))
        & (F.col("a.id2") == F.col("b.id1"))
    )
    swapped = _swapped_field()
    agrees = (
        F.col("b.score1").eqNullSafe(F.col("a.score2"))
        & F.col("b.score2").eqNullSafe(F.col("a.score1"))
        & F.col("b.field").eqNullSafe(swapped)
        & ~(F.col("a.field").isNotNull() & swapped.isNull())
    )
    joined = a.join(b, cond, "left").select(
        *[F.col("a." + c).alias(c) for c in schemas.GAME_COLUMNS],
        F.col("b.id1").isNotNull().alias("_has"),
        F.coalesce(agrees, F.lit(False)).alias("_ok"),
    )
    flagged = joined.groupBy(*schemas.GAME_COLUMNS).agg(
        F.max(F.col("_has").cast("int")).alias("_has"),
        F.max(F.col("_ok").cast("int")).alias("_ok"),
    )
    status = F.when(F.col("_has") == 0, "missing").when(F.col("_ok") == 0, "mismatch")
    return flagged.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        *schemas.GAME_COLUMNS, "status")


def team_season_records(games: DataFrame) -> DataFrame:
    """Won-lost record and points per (season, school, game type) from own rows."""
    scored = games.distinct().filter(F.col("score1").isNotNull() & F.col("score2").isNotNull())
    return scored.groupBy("season", F.col("id1").alias("schoolid"), "type").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("score1") > F.col("score2")).alias("wins"),
        F.count_if(F.col("score1") < F.col("score2")).alias("losses"),
        F.sum(F.col("score1").cast("bigint")).alias("points_for"),
        F.sum(F.col("score2").cast("bigint")).alias("points_against"),
    )


def head_to_head(games: DataFrame) -> DataFrame:
    """Results for every pair of schools that met, each game counted once."""
    met = dedupe_mirrored_games(games).filter(F.col("score1").isNotNull() & F.col("score2").isNotNull())
    a = F.least("id1", "id2")
    winner = F.when(F.col("score1") > F.col("score2"), F.col("id1")).when(
        F.col("score1") < F.col("score2"), F.col("id2"))
    return (
        met.select(a.alias("school_a"), F.greatest("id1", "id2").alias("school_b"), "date",
                   winner.alias("_w"))
        .groupBy("school_a", "school_b")
        .agg(
            F.count(F.lit(1)).alias("meetings"),
            F.count_if(F.col("_w") == F.col("school_a")).alias("wins_a"),
            F.count_if(F.col("_w") == F.col("school_b")).alias("wins_b"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def tournament_outcomes(games: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Each national tournament game once, with its winner and margin."""
    rows = dedupe_mirrored_games(tournament_games(games, seasons).drop("label"))
    rows = rows.filter(F.col("score1").isNotNull() & F.col("score2").isNotNull())
    winner = F.when(F.col("score1") > F.col("score2"), F.col("id1")).when(
        F.col("score1") < F.col("score2"), F.col("id2"))
    return rows.select(
        "season", "date", "id1", "id2", "score1", "score2",
        winner.alias("winner"), F.abs(F.col("score1") - F.col("score2")).cast("int").alias("margin"),
    )


# Reference SQL (DuckDB) stating what the game-table jobs return, over views
# named after the tables.  Tests compare the jobs with these statements.
_DEDUPED_GAMES_CTE = """
d AS (SELECT DISTINCT * FROM games),
g AS (SELECT *, least(id1, id2) AS lo, greatest(id1, id2) AS hi FROM d),
h AS (SELECT date, lo, hi, bool_or(id1 = lo) AS has_low FROM g GROUP BY date, lo, hi),
deduped AS (
  SELECT g.season, g.date, g.id1, g.id2, g.score1, g.score2, g.type, g.field
  FROM g JOIN h USING (date, lo, hi) WHERE g.id1 = g.lo OR NOT h.has_low)
"""

LABELED_GAMES_SQL = """
SELECT season, date, id1, id2, score1, score2, type, field,
       CASE WHEN score1 > score2 THEN 1 ELSE 0 END AS label
FROM games
"""

TRAINING_GAMES_2016_SQL = """
SELECT season, date, id1, id2, score1, score2, type, field,
       CASE WHEN score1 > score2 THEN 1 ELSE 0 END AS label
FROM games
WHERE field IN ('H', 'A', 'N')
  AND (season IN (2011, 2012, 2013, 2014, 2015)
       OR (season = 2016 AND (type IS NULL OR type <> 'NCAA')))
"""

TOURNAMENT_GAMES_SQL = """
SELECT season, date, id1, id2, score1, score2, type, field,
       CASE WHEN score1 > score2 THEN 1 ELSE 0 END AS label
FROM games WHERE type = 'NCAA' AND season BETWEEN 2011 AND 2016
"""

DEDUPED_GAMES_SQL = "WITH " + _DEDUPED_GAMES_CTE + " SELECT * FROM deduped"

MIRROR_PROBLEMS_SQL = """
WITH d AS (SELECT DISTINCT * FROM games),
a AS (SELECT * FROM d WHERE id2 <> 'non-division-one'),
j AS (
  SELECT a.*, b.id1 IS NOT NULL AS has_m,
         coalesce(b.score1 IS NOT DISTINCT FROM a.score2
                  AND b.score2 IS NOT DISTINCT FROM a.score1
                  AND b.field IS NOT DISTINCT FROM
                      (CASE a.field WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' WHEN 'N' THEN 'N' END)
                  AND NOT (a.field IS NOT NULL AND a.field NOT IN ('H', 'A', 'N')), false) AS ok
  FROM a LEFT JOIN d b
    ON a.season = b.season AND a.date = b.date AND a.id1 = b.id2 AND a.id2 = b.id1)
SELECT season, date, id1, id2, score1, score2, type, field,
       CASE WHEN NOT bool_or(has_m) THEN 'missing' ELSE 'mismatch' END AS status
FROM j
GROUP BY season, date, id1, id2, score1, score2, type, field
HAVING NOT bool_or(has_m) OR NOT bool_or(ok)
"""

SEASON_RECORDS_SQL = """
SELECT season, id1 AS schoolid, type, count(*) AS games,
       count(*) FILTER (WHERE score1 > score2) AS wins,
       count(*) FILTER (WHERE score1 < score2) AS losses,
       CAST(sum(score1) AS BIGINT) AS points_for, CAST(sum(score2) AS BIGINT) AS points_against
FROM (SELECT DISTINCT * FROM games)
WHERE score1 IS NOT NULL AND score2 IS NOT NULL
GROUP BY season, id1, type
"""

HEAD_TO_HEAD_SQL = "WITH " + _DEDUPED_GAMES_CTE + """
, met AS (
  SELECT least(id1, id2) AS a, greatest(id1, id2) AS b, date,
         CASE WHEN score1 > score2 THEN id1 WHEN score1 < score2 THEN id2 END AS w
  FROM deduped WHERE score1 IS NOT NULL AND score2 IS NOT NULL)
SELECT a AS school_a, b AS school_b, count(*) AS meetings,
       count(*) FILTER (WHERE w = a) AS wins_a, count(*) FILTER (WHERE w = b) AS wins_b,
       min(date) AS first_date, max(date) AS last_date
FROM met GROUP BY a, b
"""

TOURNAMENT_RESULTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM games WHERE type = 'NCAA'),
g AS (SELECT *, least(id1, id2) AS lo, greatest(id1, id2) AS hi FROM d),
h AS (SELECT date, lo, hi, bool_or(id1 = lo) AS has_low FROM g GROUP BY date, lo, hi)
SELECT season, date, id1, id2, score1, score2,
       CASE WHEN score1 > score2 THEN id1 WHEN score1 < score2 THEN id2 END AS winner,
       CAST(abs(score1 - score2) AS INTEGER) AS margin
FROM g JOIN h USING (date, lo, hi)
WHERE (g.id1 = g.lo OR NOT h.has_low) AND score1 IS NOT NULL AND score2 IS NOT NULL
"""
