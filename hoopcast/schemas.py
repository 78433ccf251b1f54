"""Column lists and declared schemas of the stored tables.

Column order matters: extracts are positional, and model features follow the
order of the team totals table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Per-season team statistics, in stored order (the `opp_` block repeats them).
TEAM_STATS = [
    "g", "mp", "fg", "fga", "fgp", "twp", "twpa", "twpp", "thp", "thpa", "thpp",
    "ft", "fta", "ftp", "orb", "drb", "trb", "ast", "stl", "blk", "tov", "pf",
    "pts", "ptsg",
]
# The team statistics held as fractions or per-game means; the rest are counts.
TEAM_FRACTIONS = {"fgp", "twpp", "thpp", "ftp", "ptsg"}

# Per-game player averages, in stored order after (season, schoolid, playerid, g).
PLAYER_STATS = [
    "mp", "fg", "fga", "fgp", "twp", "twpa", "twpp", "thp", "thpa", "thpp",
    "ft", "fta", "ftp", "trb", "ast", "stl", "blk", "tov", "pf", "pts",
]

# The 22 statistics of a box-score totals line, in header order.
BOX_STATS = [
    "mp", "fg", "fga", "fgp", "twp", "twpa", "twpp", "thp", "thpa", "thpp",
    "ft", "fta", "ftp", "orb", "drb", "trb", "ast", "stl", "blk", "tov", "pf",
    "pts",
]

GAMES = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("id1", T.StringType()),
    T.StructField("id2", T.StringType()),
    T.StructField("score1", T.IntegerType()),
    T.StructField("score2", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("field", T.StringType()),
])
GAME_COLUMNS = [f.name for f in GAMES.fields]


def _team_type(name: str) -> T.DataType:
    return T.DoubleType() if name in TEAM_FRACTIONS else T.IntegerType()


TEAM_TOTALS = T.StructType(
    [T.StructField("season", T.IntegerType()), T.StructField("id", T.StringType())]
    + [T.StructField(c, _team_type(c)) for c in TEAM_STATS]
    + [T.StructField("opp_" + c, _team_type(c)) for c in TEAM_STATS]
)
TEAM_VALUE_COLUMNS = TEAM_STATS + ["opp_" + c for c in TEAM_STATS]

PLAYER_AVERAGES = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("schoolid", T.StringType()),
        T.StructField("playerid", T.StringType()),
        T.StructField("g", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in PLAYER_STATS]
)

BOX_DOCUMENTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("stored_at", T.TimestampType()),
])

WEB_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TOURNAMENT_FIELD = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("id", T.StringType()),
])

TABLES = {
    "games": GAMES,
    "team_totals": TEAM_TOTALS,
    "player_averages": PLAYER_AVERAGES,
    "box_documents": BOX_DOCUMENTS,
    "web_pages": WEB_PAGES,
    "tournament_field": TOURNAMENT_FIELD,
}

# Seasons held in the stored extracts; the default backtest range.
DEFAULT_SEASONS = tuple(range(2011, 2017))
# The tournament type tag; tournament games never feed recent form.
TOURNAMENT = "NCAA"
# Opponent id shared by every game against a school outside the division.
PLACEHOLDER_OPPONENT = "non-division-one"
