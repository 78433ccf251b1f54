"""Hand-worked cases of predictions, backtests, pending links and the audit.

Pages, documents and games are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.models.logistic import LinearWeights
from hoopcast.operators.pages import pending_box_links
from hoopcast.operators.ratings import team_ratings
from hoopcast.plans import jobs
from hoopcast.plans.audit import extract_audit
from hoopcast.plans.modeling import one_way_predictions

T0 = dt.datetime(2016, 4, 1)
SITE = "https://mirror.test/cbb"


def test_one_way_predictions_need_a_positive_margin(spark):
    day = dt.date(2016, 1, 5)
    rows = spark.createDataFrame([(2016, day, n, "x", label, [v]) for n, label, v in (("a", 1, 2.0), ("b", 0, 1.0), ("c", 1, 0.5))],
                                 "season int, date date, id1 string, id2 string, label int, features array<double>")
    found = {r.id1: (r.prediction, r.correct) for r in one_way_predictions(rows, LinearWeights((1.0,), -1.0)).collect()}
    assert found == {"a": (1, 1), "b": (0, 1), "c": (0, 0)}


def test_links_with_a_stored_document_are_not_pending(spark):
    links = spark.createDataFrame([(2016, "2016-01-05-a", "u1"), (2016, "2016-01-06-a", "u2"), (2017, "2016-01-05-a", "u3")],
                                  "season int, game_id string, url string")
    docs = spark.createDataFrame([("2015_2016/2016-01-05-a", "", T0), ("2015_2016/2016-01-05-a", "", T0)], schemas.BOX_DOCUMENTS)
    assert {r.url for r in pending_box_links(links, docs).collect()} == {"u2", "u3"}


def test_audit_counts_each_reject_once(spark):
    def totals(cells):
        return "<tr><td>Team</td>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"

    def school(team, players):
        rows = totals(team) + "<tr><td>Rank</td></tr>" + totals(["1"] * 24) + "<tr><td>Rank</td></tr>"
        return f'<table id="team_stats_conf"><tbody>{rows}</tbody></table><table id="per_game_conf"><tbody>{players}</tbody></table>'

    stats = "".join("<td>1</td>" for _ in range(20))
    player = '<tr><th>1</th><td><a href="/cbb/players/p-1.html">P</a></td><td>SR</td><td>{}</td>' + stats + "</tr>"
    pages = [
        ("schools/a/2017.html", "not found"),
        ("schools/b/2017.html", school(["1"] * 23, player.format("4.5") + player.format("4"))),
        ("schools/c/2017.html", school(["1"] * 23 + ["x"], "<tr><td>nobody</td></tr>" * 2)),
        ("schools/a/2017-schedule.html", '<table id="other"></table>'),
        ("boxscores/2017-02-01-a.html", '<table class="sortable" id="a"><tbody></tbody></table>'),
    ]
    docs = [("2015_2016/2016-01-05-a", "", T0), ("2015_2016/2016-01-05-b", "one line", T0)]
    found = extract_audit(spark.createDataFrame([(f"{SITE}/{u}", h, T0) for u, h in pages], schemas.WEB_PAGES),
                          spark.createDataFrame(docs, schemas.BOX_DOCUMENTS))
    assert {(r.source.removeprefix(f"{SITE}/"), r.reason): r.n for r in found.collect()} == {
        ("schools/a/2017.html", "no_table"): 1,
        ("schools/b/2017.html", "team_values"): 1,
        ("schools/b/2017.html", "bad_value"): 1,
        ("schools/c/2017.html", "bad_value"): 1,
        ("schools/c/2017.html", "no_player_link"): 2,
        ("schools/a/2017-schedule.html", "no_table"): 1,
        ("boxscores/2017-02-01-a.html", "box_tables"): 1,
        ("2015_2016/2016-01-05-a", "empty_text"): 1,
        ("2015_2016/2016-01-05-b", "box_schools"): 1,
    }


def test_backtest_equals_fitting_and_predicting_one_season(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    folds = {r.season: r for r in jobs.backtest_logistic(spark, folder).collect()}
    season = max(folds)
    weights = {r.idx: r.weight for r in jobs.fit_logistic(spark, folder, test_season=season).collect()}
    model = LinearWeights(tuple(weights[i] for i in range(len(weights) - 1)), weights[-1])
    for job, accuracy, count in ((jobs.one_way_predictions, "train_accuracy", "n_train"), (jobs.symmetric_predictions, "test_accuracy", "n_test")):
        mean, rows = job(spark, folder, test_season=season, weights=model).agg(F.avg("correct"), F.count("*")).first()
        assert rows == folds[season][count] and mean == pytest.approx(folds[season][accuracy])


@pytest.mark.parametrize("name", ["backtest_with_rosters", "backtest_recent_form"])
def test_wider_backtests_cover_the_seasons(spark, data_dir, name):
    rows = getattr(jobs, name)(spark, f"{data_dir}/sf0.01").collect()
    assert rows and all(0.4 < r.train_accuracy <= 1 and r.n_test > 0 for r in rows)


def test_ratings_solve_the_penalised_least_squares(spark):
    day = dt.date(2016, 1, 5)
    draw = np.random.default_rng(6)
    rows = [(2015, day, "a", "b", 13, 10, "REG", "H"), (2015, day, "b", "a", 10, 13, "REG", "A"), (2015, day, "a", "c", None, 1, "REG", "H")]
    names = [f"t{i}" for i in range(12)]
    played = []
    for i in range(60):
        one, two = draw.choice(12, 2, replace=False)
        played.append((one, two, int(draw.integers(40, 90)), int(draw.integers(40, 90))))
        rows.append((2016, day + dt.timedelta(days=i), names[one], names[two], *played[-1][2:], "REG", "N"))
    found = {(r.season, r.schoolid): r for r in team_ratings(spark.createDataFrame(rows + rows[5:9], schemas.GAMES)).collect()}
    assert found[2015, "a"].rating == pytest.approx(1) and found[2015, "b"].rating == pytest.approx(-1)
    signs = np.zeros((60, 12))
    for i, (one, two, *_) in enumerate(played):
        signs[i, one], signs[i, two] = 1, -1
    exact = np.linalg.solve(signs.T @ signs + np.eye(12), signs.T @ np.array([a - b for *_, a, b in played]))
    assert np.allclose([found[2016, n].rating for n in names], exact, atol=1e-6)
    for r in found.values():
        assert r.games * (r.margin + r.schedule - r.rating) == pytest.approx(r.rating, abs=1e-5)
