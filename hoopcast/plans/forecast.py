"""Forecast a tournament field: every pairing scored, made consistent, ranked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.models.logistic import LinearWeights
from hoopcast.operators.features import per_game_features, roster_vectors, team_vectors
from hoopcast.operators.matrix import all_pairs, rank_teams, reorder_matrix, symmetrize_matrix
from hoopcast.sources.exports import write_matrix, write_ranking


# Teams that an error message names.
NAMED = 20


class MissingFieldTeams(ValueError):
    """Raised when field teams lack the features a forecast needs."""


def field_features(tournament_field: DataFrame, team_totals: DataFrame, season: int,
                   profiles: DataFrame | None = None) -> DataFrame:
    """(position, id, vec) for the field of ``season``, roster profile appended.

    Each team needs exactly one distinct per-game feature row and, with
    profiles, a roster; otherwise the job fails naming the teams.
    """
    field = tournament_field.filter(F.col("season") == season).select("position", "id")
    vectors = team_vectors(per_game_features(team_totals.filter(F.col("season") == season)).distinct())
    if profiles is not None:
        rv = roster_vectors(profiles.filter(F.col("season") == season)).withColumnRenamed("vec", "_r")
        vectors = vectors.join(rv, ["season", "id"], "left").select(
            "season", "id", F.when(F.col("_r").isNotNull(), F.concat("vec", "_r")).alias("vec"))
    counts = vectors.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.count("vec").alias("_nv"))
    checked = field.join(counts, "id", "left")
    bad = checked.filter(F.coalesce(F.col("_n"), F.lit(0)) != 1).select("id").union(
        checked.filter(F.coalesce(F.col("_nv"), F.lit(0)) != 1).select("id")).distinct()
    missing = [r.id for r in bad.orderBy("id").limit(NAMED).collect()]
    if missing:
        raise MissingFieldTeams(f"field teams without exactly one feature row for {season}, the first {NAMED} at most: {missing}")
    return field.join(vectors.drop("season"), "id").select("position", "id", "vec")


def field_pairs(field: DataFrame) -> DataFrame:
    """Every ordered pairing (i, j), i as side 1: n² rows with ``features``."""
    return all_pairs(field).select("pos1", "pos2", "id1", "id2", F.concat("vec1", "vec2").alias("features"))


def forecast_matrix(pairs: DataFrame, weights: LinearWeights) -> DataFrame:
    """Score every pairing and make the matrix consistent."""
    raw = pairs.select("pos1", "pos2", "id1", "id2", weights.probability("features").alias("raw"))
    return symmetrize_matrix(raw)


def matchup_reasons(field: DataFrame, weights: LinearWeights, names: Sequence[str]) -> DataFrame:
    """How much each feature speaks for either team of every ordered pairing of ``field`` (position, id, vec).

    ``names`` are the features in the order of ``vec``.  ``push`` is the part of
    the log-odds, averaged over both orders of the two teams, that comes from
    their difference in one feature; above 0 it speaks for ``id1``.
    """
    width = len(names)
    halves = [(a - b) / 2 for a, b in zip(weights.weights[:width], weights.weights[width:])]
    pairs = all_pairs(field).where("pos1 <> pos2")
    known = F.array(*[F.struct(F.lit(n).alias("feature"), F.lit(float(w)).alias("half")) for n, w in zip(names, halves)])
    each = F.transform(known, lambda k, i: F.struct(
        k["feature"].alias("feature"), F.get("vec1", i).alias("value1"), F.get("vec2", i).alias("value2"), k["half"].alias("half")))
    return pairs.select("pos1", "pos2", "id1", "id2", F.inline(each)).select(
        "pos1", "pos2", "id1", "id2", "feature", "value1", "value2", (F.col("half") * (F.col("value1") - F.col("value2"))).alias("push"))


def export_forecast(matrix: DataFrame, ranking_path: str, matrix_path: str) -> DataFrame:
    """Write the ranking line and the rank-ordered matrix file; return the ranking."""
    ranking = rank_teams(matrix)
    write_ranking(ranking, ranking_path)
    write_matrix(reorder_matrix(matrix, ranking), matrix_path)
    return ranking
