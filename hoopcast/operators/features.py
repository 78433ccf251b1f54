"""Team features and matchup vectors.

Season totals become per-game rates (``per_game_features``).  Each team's
rates are packed into one ``array<double>`` per (season, id) before any join,
so a matchup row carries two arrays instead of ~90 columns; the joins move
less data and the plans stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopcast import schemas
from hoopcast.operators.games import label_games
from hoopcast.operators.skew import salted_join

# Statistics that per-game features leave out: games and minutes on both sides.
DROPPED_TOTALS = ("g", "mp", "opp_g", "opp_mp")


def feature_columns(totals: DataFrame) -> list[str]:
    """Names of the per-game feature columns, in table order."""
    return [c for c in totals.columns if c not in ("season", "id") and c not in DROPPED_TOTALS]


def per_game_features(team_totals: DataFrame, truncate: bool = True) -> DataFrame:
    """Per-game team rates from conference season totals.

    Identical repeated rows count once.  Count statistics are divided by ``g``
    (``opp_`` ones by ``opp_g``); with ``truncate`` the quotient drops its
    fraction (467 over 18 is 25), otherwise it is a true rate.  A zero or NULL
    divisor gives NULL.  Fractions and points per game pass through.  The
    column list is built from the table's own schema, in its order.
    """
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    out = [F.col("season"), F.col("id")]
    for f in team_totals.schema.fields:
        name = f.name
        if name in ("season", "id") or name in DROPPED_TOTALS:
            continue
        base = name[4:] if name.startswith("opp_") else name
        if base in schemas.TEAM_FRACTIONS or not isinstance(f.dataType, integral):
            out.append(F.col(name))
            continue
        games = "opp_g" if name.startswith("opp_") else "g"
        if truncate:
            out.append(F.expr(f"`{name}` div nullif(`{games}`, 0)").cast("int").alias(name))
        else:
            out.append(F.try_divide(F.col(name).cast("double"), F.nullif(F.col(games), F.lit(0))).alias(name))
    return team_totals.distinct().select(*out)


def team_vectors(features: DataFrame) -> DataFrame:
    """Pack each team's features into ``vec: array<double>`` keyed by (season, id)."""
    cols = [c for c in features.columns if c not in ("season", "id")]
    return features.select("season", "id", F.array(*[F.col(c).cast("double") for c in cols]).alias("vec"))


def _side(vectors: DataFrame, side: int) -> DataFrame:
    return vectors.select(
        F.col("season").alias(f"_s{side}"),
        F.col("id").alias(f"_id{side}"),
        F.col("vec").alias(f"_v{side}"),
    )


def join_team_vectors(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """Attach both teams' vectors (``_v1``, ``_v2``) to game rows.

    Two inner joins on (season, id1) and (season, id2): a row whose either team
    lacks features drops.  Both joins shuffle on their keys, as the vector table
    grows with the schools.  The opponent side is a salted join, as one key there
    is the shared placeholder for schools outside the division; it comes first,
    while the rows are narrow.
    """
    j = salted_join(rows, _side(vectors, 2), [("season", "_s2"), ("id2", "_id2")])
    j = j.join(_side(vectors, 1).hint("merge"), (F.col("season") == F.col("_s1")) & (F.col("id1") == F.col("_id1")))
    return j.drop("_s1", "_id1", "_s2", "_id2")


def roster_vectors(profiles: DataFrame) -> DataFrame:
    """Roster profiles keyed as team vectors: (season, id, vec)."""
    return profiles.select("season", F.col("schoolid").alias("id"), F.col("profile").alias("vec"))


def matchup_vectors(games: DataFrame, team_totals: DataFrame,
                    profiles: DataFrame | None = None) -> DataFrame:
    """Labelled game rows with both teams' feature vectors.

    ``features`` is side-1 per-game features, side-1 roster profile, side-2
    features, side-2 profile (88 values without rosters, 96 with k = 4);
    ``swapped`` exchanges the two halves.  Label and features share one row, so
    a missing roster drops both together.  NULL features stay NULL.
    """
    rows = label_games(games)
    return vectors_for_rows(rows, team_totals, profiles)


def vectors_for_rows(rows: DataFrame, team_totals: DataFrame,
                     profiles: DataFrame | None = None,
                     extra: DataFrame | None = None) -> DataFrame:
    """Assemble ``features``/``swapped`` for already selected labelled rows.

    ``extra`` optionally supplies per-(season, id) vectors appended to each
    side's team features before the roster profile (used for recent form,
    which is keyed by date and joined by the caller).
    """
    vectors = team_vectors(per_game_features(team_totals))
    if profiles is not None:
        # Shuffled like the joins below: by their files' size, Spark would take either table for small.
        vectors = vectors.join(roster_vectors(profiles).withColumnRenamed("vec", "_r").hint("merge"), ["season", "id"]).select(
            "season", "id", F.concat("vec", "_r").alias("vec"))
    j = join_team_vectors(rows, vectors)
    return finish_vectors(j, [c for c in rows.columns])


def finish_vectors(joined: DataFrame, keep: Sequence[str], half1: str = "_v1", half2: str = "_v2") -> DataFrame:
    """Concatenate the two halves into ``features`` and ``swapped``."""
    return joined.select(
        *keep,
        F.concat(half1, half2).alias("features"),
        F.concat(half2, half1).alias("swapped"),
    )


def has_null(arr) -> F.Column:
    """True when any element of the array is NULL."""
    return F.exists(arr if not isinstance(arr, str) else F.col(arr), lambda x: x.isNull())


MATCHUP_COLUMNS = ["season", "date", "id1", "id2", "type", "field", "label"]


def _per_game_select() -> str:
    cols = ["season", "id"]
    for name in schemas.TEAM_VALUE_COLUMNS:
        if name in DROPPED_TOTALS:
            continue
        base = name[4:] if name.startswith("opp_") else name
        if base in schemas.TEAM_FRACTIONS:
            cols.append(name)
        else:
            g = "opp_g" if name.startswith("opp_") else "g"
            cols.append(f"CAST({name} // nullif({g}, 0) AS INTEGER) AS {name}")
    return ", ".join(cols)


# Reference SQL (DuckDB): per-game rates with truncating integer division.
PER_GAME_RATES_SQL = f"SELECT {_per_game_select()} FROM (SELECT DISTINCT * FROM team_totals)"


def feature_columns_of() -> list[str]:
    """Per-game feature names of the stored team-totals layout, in order."""
    return [c for c in schemas.TEAM_VALUE_COLUMNS if c not in DROPPED_TOTALS]
