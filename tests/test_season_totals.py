"""Season totals from single games, form of a crawled season, and the bracket and reasons of a forecast."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.functions.columns import path_folder, season_from_folder
from hoopcast.models.logistic import LinearWeights
from hoopcast.operators import box, form, pages
from hoopcast.operators.season_totals import player_season_averages
from hoopcast.plans import jobs
from hoopcast.plans.forecast import matchup_reasons
from tests.conftest import sorted_rows


def test_player_averages_count_games_and_add_up_lines(spark):
    # Made-up lines: a player listed twice in one game, one without attempts, one name in two spellings.
    width = len(schemas.BOX_STATS)
    lines = [("g1", "Ann Lee", True, 4), ("g1", "Ann Lee", False, 2), ("g2", "Ann Lee", False, 3), ("g1", "ann lee", False, 1), ("g3", "Bo", True, 0)]
    rows = [(path, 2016, dt.date(2016, 1, 5), "a", 0, i, name, started, *[float(n)] * width) for i, (path, name, started, n) in enumerate(lines)]
    stats = ", ".join(f"{c} double" for c in schemas.BOX_STATS)
    log = spark.createDataFrame(rows, f"path string, season int, date date, schoolid string, side int, line int, player string, started boolean, {stats}")
    found = {r.player: r for r in player_season_averages(log).collect()}
    assert {n: (r.g, r.starts, r.pts, r.fgp) for n, r in found.items()} == {"Ann Lee": (2, 1, 4.5, 1), "ann lee": (1, 0, 1, 1), "Bo": (1, 1, 0, 0)}
    assert list(found["Bo"].asDict())[5:] == schemas.PLAYER_STATS


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_player_averages_of_the_sample(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    games, points = defaultdict(set), defaultdict(float)
    for r in jobs.player_game_log(spark, folder).collect():
        games[r.season, r.schoolid, r.player].add(r.path)
        points[r.season, r.schoolid, r.player] += r.pts
    found = jobs.player_season_averages(spark, folder).collect()
    assert len(found) == len(games)
    for r in found:
        who = r.season, r.schoolid, r.player
        assert r.g == len(games[who]) and r.pts == pytest.approx(points[who] / r.g)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_form_of_a_crawled_season_joins_stored_and_fetched_games(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    web, docs = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("web_pages", "box_documents"))
    stored = docs.where(season_from_folder(path_folder("path")) == 2017)
    fetched = pages.page_box_documents(pages.page_box_rows(web)[0].where("season = 2017")).join(stored, "path", "left_anti")
    games = pages.schedule_games(web)[0].where("season = 2017")
    both = stored.select("path", "text", "stored_at").unionByName(fetched)
    want = form.recent_form(box.attach_game_type(box.box_totals(both), games), 3)
    found = jobs.crawled_season_form(spark, folder, n=3)
    assert found.columns == want.columns and sorted_rows(found.collect()) == sorted_rows(want.collect())


def _best_sum(teams, odds):
    """The greatest sum over every way to fill in the bracket, tried one by one."""
    best = 0.0
    for choice in product((0, 1), repeat=teams - 1):
        alive, total, number, picks = list(range(teams)), 0.0, 1, iter(choice)
        while len(alive) > 1:
            after = []
            for i in range(0, len(alive), 2):
                pair = alive[i : i + 2]
                after.append(pair[next(picks)] if len(pair) == 2 else pair[0])
                total += odds[after[-1], number] if len(pair) == 2 else 0.0
            alive, number = after, number + 1
        best = max(best, total)
    return best


def test_reasons_add_up_to_the_log_odds(spark):
    weights = LinearWeights((0.5, -1.0, -0.25, 2.0), 0.3)
    field = [(1, "a", [3.0, 1.0]), (2, "b", [1.0, 4.0]), (5, "c", [0.0, 0.0])]
    found = matchup_reasons(spark.createDataFrame(field, "position int, id string, vec array<double>"), weights, ["fg", "pts"])
    rows = found.collect()
    assert len(rows) == 12
    vec = {i: v for i, _, v in field}
    odds = {(i, j): 0.3 + sum(w * x for w, x in zip(weights.weights, vec[i] + vec[j])) for i in vec for j in vec}
    for r in found.groupBy("pos1", "pos2").agg(F.sum("push").alias("push")).collect():
        assert r.push == pytest.approx((odds[r.pos1, r.pos2] - odds[r.pos2, r.pos1]) / 2)
    assert {(r.feature, r.value1, r.value2) for r in rows if (r.pos1, r.pos2) == (1, 2)} == {("fg", 3, 1), ("pts", 1, 4)}
