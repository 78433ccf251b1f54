"""Small hand-worked cases with known answers, built as in-memory rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.functions import columns as C
from hoopcast.models.logistic import LinearWeights
from hoopcast.operators import games as G
from hoopcast.operators import quality as QA
from hoopcast.operators import rosters as RS
from hoopcast.operators.features import per_game_features
from hoopcast.operators.form import recent_form
from hoopcast.plans import modeling as MD

D = dt.date


def games_df(spark, rows):
    return spark.createDataFrame(rows, schemas.GAMES)


def test_label_ties_and_nulls_are_losses(spark):
    g = games_df(spark, [
        (2016, D(2016, 1, 5), "a", "b", 70, 64, "REG", "H"),
        (2016, D(2016, 1, 5), "b", "a", 64, 70, "REG", "A"),
        (2016, D(2016, 1, 6), "c", "d", 70, 70, "REG", "H"),
        (2016, D(2016, 1, 7), "c", "e", None, None, "REG", "H"),
    ])
    labels = [r.label for r in G.label_games(g).orderBy("date", "id1").collect()]
    assert labels == [1, 0, 0, 0]


def test_per_game_features_truncate_and_null_on_zero_games(spark):
    row = {c: 1 for c in schemas.TEAM_VALUE_COLUMNS}
    row.update(season=2016, id="a", g=18, fg=467, opp_g=16, opp_fg=400)
    row.update({c: 0.5 for c in schemas.TEAM_VALUE_COLUMNS if c.split("_")[-1] in schemas.TEAM_FRACTIONS})
    row["fgp"] = 0.456
    zero = dict(row, id="z", g=0)
    cols = schemas.TEAM_TOTALS.fieldNames()
    tt = spark.createDataFrame([tuple(r[c] for c in cols) for r in (row, zero, row)], schemas.TEAM_TOTALS)
    out = {r.id: r for r in per_game_features(tt).collect()}
    assert len(out) == 2
    assert (out["a"].fg, out["a"].opp_fg, out["a"].fgp) == (25, 25, 0.456)
    assert out["z"].fg is None and out["z"].opp_fg == 25


def test_dedupe_keeps_smaller_listing_and_unpaired_rows(spark):
    d = D(2016, 1, 5)
    g = games_df(spark, [
        (2016, d, "b", "a", 1, 2, "REG", "A"), (2016, d, "a", "b", 2, 1, "REG", "H"),
        (2016, d, "e", "c", 3, 4, "REG", "H"), (2016, d, "e", "c", 3, 4, "REG", "H"),
    ])
    kept = sorted((r.id1, r.id2) for r in G.dedupe_mirrored_games(g).collect())
    assert kept == [("a", "b"), ("e", "c")]
    again = G.dedupe_mirrored_games(G.dedupe_mirrored_games(g))
    assert sorted((r.id1, r.id2) for r in again.collect()) == kept


def test_mirror_check_statuses(spark):
    d = D(2016, 1, 5)
    g = games_df(spark, [
        (2016, d, "a", "b", 70, 60, "REG", "H"), (2016, d, "b", "a", 60, 70, "REG", "A"),
        (2016, d, "c", "d", 70, 60, "REG", "H"), (2016, d, "d", "c", 61, 70, "REG", "A"),
        (2016, d, "e", "f", 70, 60, "REG", "N"),
        (2016, d, "g", "non-division-one", 70, 60, "REG", "H"),
        (2016, d, "h", "i", None, None, "REG", None), (2016, d, "i", "h", None, None, "REG", None),
    ])
    got = sorted((r.id1, r.status) for r in G.mirror_check(g).collect())
    assert got == [("c", "mismatch"), ("d", "mismatch"), ("e", "missing")]


def test_recent_form_worked_example(spark):
    stats = schemas.BOX_STATS
    rows = [
        (2016, D(2016, 1, 1), "REG", 60), (2016, D(2016, 1, 5), "REG", 70), (2016, D(2016, 1, 9), "REG", 80),
        (2016, D(2016, 3, 17), "NCAA", 100), (2016, D(2016, 3, 19), "NCAA", 90), (2017, D(2016, 11, 12), "REG", 50),
    ]
    data = [(s, d, "a", t, *[float(p) if c == "pts" else 1.0 for c in stats]) for s, d, t, p in rows]
    gs = spark.createDataFrame(data, ["season", "date", "schoolid", "type", *stats])
    got = {r.date: r.pts for r in recent_form(gs, 2).collect()}
    assert got == {D(2016, 1, 9): 65.0, D(2016, 3, 17): 75.0, D(2016, 3, 19): 75.0}


def test_recent_form_same_day_order_by_statistics(spark):
    stats = schemas.BOX_STATS
    day = D(2016, 1, 5)
    rows = [(D(2016, 1, 1), 10.0), (day, 30.0), (day, 20.0), (D(2016, 1, 9), 0.0)]
    data = [(2016, d, "a", "REG", *[p if c == "pts" else 1.0 for c in stats]) for d, p in rows]
    gs = spark.createDataFrame(data, ["season", "date", "schoolid", "type", *stats])
    got = {r.date: r.pts for r in recent_form(gs, 1).collect()}
    assert got == {day: 10.0, D(2016, 1, 9): 30.0}


def test_roster_profile_shares(spark):
    cols = schemas.PLAYER_AVERAGES.fieldNames()

    def player(pid, mp):
        return (2016, "s", pid, 10, mp, *([0.0] * 19))

    players = spark.createDataFrame([player("p1", 0.0), player("p2", 1.0), player("p3", 20.0), player("p4", 30.0),
                                     player("p4", 30.0)], cols)
    centroids = [[0.5] + [0.0] * 19, [10.0] + [0.0] * 19, [20.0] + [0.0] * 19, [30.0] + [0.0] * 19]
    prof = RS.roster_profiles(players, centroids).first().profile
    assert prof == pytest.approx([0.5, 0.0, 0.25, 0.25])


def test_nearest_centroid_ties_go_to_lower_index(spark):
    cols = schemas.PLAYER_AVERAGES.fieldNames()
    players = spark.createDataFrame([(2016, "s", "p", 1, 5.0, *([0.0] * 19))], cols)
    centroids = [[10.0] + [0.0] * 19, [0.0] * 20]
    assert RS.assign_player_clusters(players, centroids).first().cluster == 0


def test_mean_fold_accuracy_is_unweighted(spark):
    folds = spark.createDataFrame([(2015, 1.0, 0.5, 10, 2), (2016, 1.0, 0.9, 10, 10)], MD.BACKTEST_SCHEMA)
    row = MD.mean_fold_accuracy(folds).first()
    assert row.folds == 2 and row.mean_test_accuracy == pytest.approx(0.7)


def test_screen_features_threshold_and_order(spark):
    corr = spark.createDataFrame([("a", 0.2, 5), ("b", -0.6, 5), ("c", 0.3, 5), ("d", None, 1)],
                                 "feature string, r double, n bigint")
    got = [(r.rank, r.feature) for r in QA.screen_features(corr, 0.2).orderBy("rank").collect()]
    assert got == [(0, "b"), (1, "c")]


def test_symmetric_prediction_at_one_half_predicts_loss(spark):
    w = LinearWeights((0.0, 0.0), 1.0986122886681098)
    rows = spark.createDataFrame([(2016, D(2016, 3, 20), "a", "b", 1, [1.0, 2.0], [2.0, 1.0])],
                                 "season int, date date, id1 string, id2 string, label int, "
                                 "features array<double>, swapped array<double>")
    r = MD.symmetric_predictions(rows, w).first()
    assert r.p == pytest.approx(0.5) and r.prediction == 0


def test_column_helpers(spark):
    df = spark.createDataFrame([(11, 2015, None, 0.0), (4, 2016, "@", 0.1), (1, 2017, "N", 0.5), (12, 2016, " ", 1.0)],
                               "m int, y int, v string, p double")
    rows = df.select(
        C.season_from_month_year("m", "y").alias("s"), C.season_folder(C.season_from_month_year("m", "y")).alias("f"),
        C.venue_code("v").alias("venue"), C.probability_band("p").alias("band"),
        C.band_label(C.probability_band("p")).alias("label"),
    ).collect()
    assert [r.s for r in rows] == [2016, 2016, 2017, 2017]
    assert rows[0].f == "2015_2016" and rows[1].f == "2015_2016"
    assert [r.venue for r in rows] == ["H", "A", "N", "N"]
    assert [r.band for r in rows] == [0, 1, 5, 9]
    assert rows[0].label == "0-10%" and rows[3].label == "90-100%"


def test_caption_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.12345,), (0.5,), (0.00125,)], "p double")
    caps = [r.c for r in df.select(C.matchup_caption(F.lit("a"), F.lit("b"), F.col("p")).alias("c")).collect()]
    assert caps == ["a Vs b, Win Probability: 12.35%", "a Vs b, Win Probability: 50.00%",
                    "a Vs b, Win Probability: 0.13%"]
