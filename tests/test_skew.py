"""Salted joins give exactly the rows of the plain join, hot keys or not."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.operators.box import attach_game_type
from hoopcast.operators.features import join_team_vectors, per_game_features, team_vectors, vectors_for_rows
from hoopcast.operators.games import label_games
from hoopcast.operators.skew import copied_for_parts, crowded_keys, salted_join

from .conftest import sorted_rows


def _big(spark):
    # Made-up rows: key "hot" holds most rows (some repeated exactly), key
    # "cold" has no partner, and a NULL key never matches.
    rows = [(2016, "hot", i % 7) for i in range(60)] + [(2016, "hot", 3)] * 5
    rows += [(2016, "warm", 1), (2016, "warm", 2), (2015, "hot", 9), (2016, "cold", 4), (2016, None, 5)]
    return spark.createDataFrame(rows, "season int, k string, v int")


def _small(spark):
    # Made-up dimension: "hot" has two rows in 2016 (a repeated key), "warm" one.
    rows = [(2016, "hot", "a"), (2016, "hot", "b"), (2016, "warm", "c"), (2015, "hot", "d"), (2014, "none", "e")]
    return spark.createDataFrame(rows, "s int, key string, w string")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("salts", [None, 1, 3, 16])
def test_salted_join_equals_plain_join(spark, how, salts):
    big, small = _big(spark), _small(spark)
    plain = big.join(small, [big.season == small.s, big.k == small.key], how)
    salted = salted_join(big, small, [("season", "s"), ("k", "key")], how=how, salts=salts)
    assert salted.columns == plain.columns
    assert sorted_rows(salted.collect()) == sorted_rows(plain.collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_crowded_keys_alone_are_cut_into_parts(spark, how):
    big, small = _big(spark), _small(spark)
    plain = big.join(small, [big.season == small.s, big.k == small.key], how)
    salted = salted_join(big, small, [("season", "s"), ("k", "key")], how=how, part_rows=10)
    assert sorted_rows(salted.collect()) == sorted_rows(plain.collect())
    parts = crowded_keys(big, ["season", "k"], salts=200, part_rows=10)
    assert [tuple(r) for r in parts.collect()] == [(2016, "hot", 7)]
    copies = copied_for_parts(small, ["s", "key"], parts).groupBy("w").count().collect()
    assert {r.w: r["count"] for r in copies} == {"a": 7, "b": 7, "c": 1, "d": 1, "e": 1}


def test_team_vectors_are_not_gathered_to_be_broadcast(spark):
    # Made-up schools: few enough for any estimate to call their vectors small.
    games = spark.createDataFrame([(2016, "a", "b")], "season int, id1 string, id2 string")
    vectors = spark.createDataFrame([(2016, "a", [1.0]), (2016, "b", [2.0])], "season int, id string, vec array<double>")
    joined = join_team_vectors(games, vectors)
    assert [(r._v1, r._v2) for r in joined.collect()] == [([1.0], [2.0])]
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") == 2


def test_schedules_are_not_gathered_to_be_broadcast(spark):
    # Made-up game: a schedule that any estimate calls small, with a repeated row.
    day = date(2016, 1, 2)
    games = spark.createDataFrame([(2016, day, "a", "b", "REG")] * 2, "season int, date date, id1 string, id2 string, type string")
    totals = spark.createDataFrame([(2016, day, "a")], "season int, date date, schoolid string").selectExpr("*", *[f"1.0D {c}" for c in schemas.BOX_STATS])
    joined = attach_game_type(totals, games)
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert [(r.schoolid, r.type) for r in joined.collect()] == [("a", "REG")]
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rosters_are_not_gathered_to_be_broadcast(spark):
    # Made-up schools, each with one feature and one share of its roster.
    games = spark.createDataFrame([(2016, "a", "b")], "season int, id1 string, id2 string")
    totals = spark.createDataFrame([(2016, "a", 1.0), (2016, "b", 2.0)], "season int, id string, ptsg double")
    profiles = spark.createDataFrame([(2016, "a", [0.25]), (2016, "b", [0.5])], "season int, schoolid string, profile array<double>")
    rows = vectors_for_rows(games, totals, profiles)
    assert [r.features for r in rows.collect()] == [[1.0, 0.25, 2.0, 0.5]]
    assert rows._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin") == 4


def test_building_an_opponent_join_runs_no_job(spark):
    folder = os.environ["TEST_DATA_DIR"].rstrip("/") + "/odd"
    games = label_games(spark.read.parquet(f"{folder}/games.parquet"))
    vectors = team_vectors(per_game_features(spark.read.parquet(f"{folder}/team_totals.parquet")))
    spark.sparkContext.setJobGroup("opponent-join", "")
    joined = join_team_vectors(games, vectors)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("opponent-join")
    names = [F.col(c).alias(f"b_{c}") for c in ("season", "id", "vec")]
    plain = games.join(vectors, (games.season == vectors.season) & (games.id1 == vectors.id)).select(games["*"], F.col("vec").alias("_v1"))
    plain = plain.join(vectors.select(*names), (F.col("season") == F.col("b_season")) & (F.col("id2") == F.col("b_id")))
    cols = ["season", "date", "id1", "id2", "score1", "score2", "label", F.to_json("_v1")]
    got, want = joined.select(*cols, F.to_json("_v2")), plain.select(*cols, F.to_json("b_vec"))
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())
