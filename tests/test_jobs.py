"""Jobs with default arguments: stores persist, merges equal rebuilds, forecasts add up.

Games, teams and documents are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.models.logistic import LinearWeights
from hoopcast.models.newton import fit_folds, logistic_loss
from hoopcast.models.sums import sum_blocks
from hoopcast.operators import box as BX
from hoopcast.operators.box import attach_game_type, box_totals
from hoopcast.plans import incremental as IC
from hoopcast.plans import jobs
from hoopcast.sources.tables import conform, load_games, scan_box_files, write_extract_csv
from tests.conftest import sorted_rows

T0 = dt.datetime(2016, 1, 10)


@pytest.fixture(scope="module")
def sample(spark, data_dir, tmp_path_factory):
    """The smallest sample, with its streamed tables stored as several part files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("games", "team_totals", "player_averages", "tournament_field"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    for name in ("box_documents", "web_pages"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", ["game_stats", "recent_form", "schedule_games", "store_extract_tables", "box_stream_totals", "schedule_stream_games"])
def test_a_second_run_gives_the_same_table(spark, sample, name):
    first = sorted_rows(getattr(jobs, name)(spark, sample).collect())
    assert sorted_rows(getattr(jobs, name)(spark, sample).collect()) == first


def test_streams_over_part_files_equal_the_batch_jobs(spark, sample):
    for stream, batch in (("box_stream_totals", "box_totals"), ("schedule_stream_games", "schedule_games")):
        assert sorted_rows(getattr(jobs, stream)(spark, sample).collect()) == sorted_rows(getattr(jobs, batch)(spark, sample).collect())


def test_document_store_keeps_existing_paths(spark, sample, scratch):
    store = f"{scratch}/documents"
    jobs.page_box_documents(spark, sample, store=store)
    stored = spark.read.parquet(store).count()
    jobs.page_box_documents(spark, sample, store=store)
    assert spark.read.parquet(store).count() == stored > 0


@pytest.mark.parametrize("name", ["logistic_regression", "random_forest", "rbf_svm", "bayesian_ridge"])
def test_a_saved_model_is_loaded(spark, sample, scratch, name):
    first, second = (jobs.model_store(spark, sample, name=name, store=scratch).collect() for _ in range(2))
    assert {r.action for r in first} == {"fitted"} and {r.action for r in second} == {"loaded"}
    assert {r.idx: r.weight for r in first} == {r.idx: r.weight for r in second}


def doc(home, points, values=22):
    line = ", ".join(["1"] * (values - 1) + [str(points)])
    return f"v\nStarters, MP\nSchool Totals, {line}\n{home}\nStarters, MP\nSchool Totals, {line}"


def test_merges_equal_a_full_rebuild(spark, scratch):
    games = spark.createDataFrame(
        [(s, dt.date(s, 1, 5), h, "v", 60, 50, "REG", "H") for s in (2015, 2016) for h in ("a", "b")], schemas.GAMES)
    day = dt.timedelta(days=1)
    batches = [
        [("2014_2015/2015-01-05-a", doc("a", 60), T0), ("2015_2016/2016-01-05-a", doc("a", 61), T0), ("2015_2016/2016-01-05-b", doc("b", 1, 21), T0)],
        [("2014_2015/2015-01-05-b", "", T0)],
        [("2014_2015/2015-01-05-a", "broken", T0 + day)],
        [("2015_2016/2016-01-05-b", doc("b", 70), T0 + day)],
    ]
    latest = {}
    for batch in batches:
        IC.merge_game_stats(spark, spark.createDataFrame(batch, schemas.BOX_DOCUMENTS), games, scratch)
        latest |= {path: (path, text, at) for path, text, at in batch}
        whole = spark.createDataFrame(list(latest.values()), schemas.BOX_DOCUMENTS)
        assert sorted_rows(IC.read_game_stats(spark, scratch).collect()) == sorted_rows(attach_game_type(box_totals(whole), games).collect())
    rejected = {r.path for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert rejected == {"2014_2015/2015-01-05-b", "2014_2015/2015-01-05-a"}


def test_box_documents_are_split_once(spark):
    docs = spark.createDataFrame([("2015_2016/2016-01-05-a", doc("a", 60), T0)], schemas.BOX_DOCUMENTS)
    assert box_totals(docs)._jdf.queryExecution().optimizedPlan().toString().count("split(text") == 1


def test_a_fit_that_does_not_converge_is_an_error(spark):
    draw = np.random.default_rng(0)
    rows = spark.createDataFrame([(draw.normal(size=3).tolist(), int(i % 2)) for i in range(50)], "features array<double>, label int")
    with pytest.raises(RuntimeError, match="not converged"):
        fit_folds(rows, [F.lit(True)], logistic_loss, max_iter=1)


def test_sums_over_many_tasks(spark):
    rows = spark.range(1000).repartition(70)
    assert sum_blocks(rows, 2, lambda b: np.array([len(b), b["id"].sum()])).tolist() == [1000, 499_500]


def test_values_that_do_not_fit_are_rejected(spark, scratch):
    rows = [("2016", "2016-01-05", "a", "b", s, "50", "REG", "H") for s in ("60", "3.7", "x", None)]
    write_extract_csv(spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(8))), f"{scratch}/games")
    good, bad = load_games(spark, f"{scratch}/games")
    assert sorted(str(r.score1) for r in good.collect()) == ["60", "None"]
    assert [r.bad_values for r in bad.collect()] == [1, 1]
    typed = spark.createDataFrame([(3.7,), (4.0,)], "x double")
    assert [r[0] for r in conform(typed, schemas.T.StructType([schemas.T.StructField("x", schemas.T.IntegerType())]))[0].collect()] == [4]


def test_box_files_are_read_by_season_and_game(spark, tmp_path):
    (tmp_path / "2015_2016").mkdir()
    (tmp_path / "2015_2016" / "2016-01-05-a").write_text("line one\nline two")
    assert [tuple(r) for r in scan_box_files(spark, str(tmp_path)).collect()] == [("2015_2016/2016-01-05-a", "line one\nline two")]


def test_matchup_vectors_with_and_without_rosters(spark, sample):
    plain = jobs.matchup_vectors(spark, sample)
    assert plain.columns == ["season", "date", "id1", "id2", "type", "field", "label", "features", "swapped"]
    centroids = [[float(k)] * 20 for k in range(4)]
    wide = jobs.matchup_vectors(spark, sample, centroids=centroids).first()
    assert len(plain.first().features) == 88 and len(wide.features) == 96
    assert wide.swapped == wide.features[48:] + wide.features[:48]
    assert len(jobs.field_pairs(spark, sample, centroids=centroids).first().features) == 96


def test_forecast_is_consistent_and_covers_the_field(spark, sample):
    cells = {(r.pos1, r.pos2): r.p for r in jobs.forecast_matrix(spark, sample).collect()}
    size = spark.read.parquet(f"{sample}/tournament_field.parquet").count()
    assert len(cells) == size**2
    assert all(abs(p + cells[b, a] - 1) < 1e-12 for (a, b), p in cells.items())


def test_win_probability_follows_the_weights(spark, sample):
    weights = LinearWeights(tuple([0.0] * 88), 0.0)
    assert {r.p for r in jobs.win_probability(spark, sample, weights=weights).dropna(subset=["p"]).collect()} == {0.5}


def test_player_lines(spark):
    ones = ", ".join(["1"] * 21)
    text = (f"v\nStarters, MP\nDoe, Jr., {ones}, 5\nshort, 1\nReserves, MP\nÉlan, {ones}, x\nÉlan, {ones}, .5\nSchool Totals, {ones}, 9\n"
            f"a\nAda, {ones}, 7\nSchool Totals, {ones}, 7")
    lines = BX.player_lines(spark.createDataFrame([("2015_2016/2016-01-05-a", text, T0), ("2015_2016/2016-01-06-a", "", T0)], schemas.BOX_DOCUMENTS))
    found = [(r.schoolid, r.side, r.line, r.player, r.started, r.pts) for r in BX.player_game_log(lines).orderBy("side", "line").collect()]
    assert found == [("v", 0, 0, "Doe, Jr.", True, 5.0), ("v", 0, 3, "Élan", False, 0.5), ("a", 1, 0, "Ada", True, 7.0)]
    assert sorted((r.line, r.reason) for r in lines.filter("reason IS NOT NULL").collect()) == [(1, "player_cells"), (2, "bad_value")]


def test_calibration_counts_every_scored_tournament_game(spark, sample):
    bands = jobs.forecast_calibration(spark, sample).collect()
    assert all(r.band / 10 <= r.mean_p <= (r.band + 1) / 10 for r in bands)
    assert sum(r.n for r in bands) == sum(r.n_test for r in jobs.backtest_logistic(spark, sample).collect())


def test_crawled_season_is_forecast(spark, sample):
    rows = jobs.crawled_season_forecast(spark, sample).collect()
    assert all(r.season == 2017 and r.correct == (r.prediction == r.label) and r.prediction == (r.p > 0.5) for r in rows)


def test_csv_keeps_every_value(spark, scratch):
    odd = ["", None, " outer space ", "comma, quote\" and\nline break\r\n", "\\", "Élan", "null", '""']
    rows = [(2016, dt.date(2016, 1, 5), text, "b", None, 1, "REG", None) for text in odd + odd[:2]]
    games = spark.createDataFrame(rows, schemas.GAMES)
    write_extract_csv(games, f"{scratch}/csv")
    loaded, rejects = load_games(spark, f"{scratch}/csv")
    assert sorted_rows(loaded.collect()) == sorted_rows(games.collect()) and rejects.isEmpty()


def test_crawl_import_reports_every_school(spark, sample):
    report = jobs.import_crawl_csv(spark, sample)
    assert report.columns == ["season", "schoolid", "games", "first_date", "last_date", "points", "totals", "total_points", "players", "minutes"]
    rows = report.collect()
    assert sum(r.games for r in rows) == jobs.schedule_games(spark, sample).count()
    assert sum(r.players for r in rows) == jobs.page_player_averages(spark, sample).count()
    assert len({(r.season, r.schoolid) for r in rows}) == len(rows)


def test_documents_are_parsed_once_when_merged(spark, scratch, monkeypatch):
    games = spark.createDataFrame([(2016, dt.date(2016, 1, 5), h, "v", 60, 50, "REG", "H") for h in ("a", "b")], schemas.GAMES)
    lines, parse = spark.sparkContext.accumulator(0), IC.parse_box_documents

    def counted(docs):
        @F.udf("string")
        def noted(text):
            lines.add(1)
            return text

        return parse(docs.withColumn("text", noted.asNondeterministic()("text")))

    monkeypatch.setattr(IC, "parse_box_documents", counted)
    for home in ("a", "b"):
        docs = spark.createDataFrame([(f"2015_2016/2016-01-05-{home}", doc(home, 60), T0)], schemas.BOX_DOCUMENTS)
        IC.merge_game_stats(spark, docs.union(spark.createDataFrame([(f"2015_2016/2016-01-06-{home}", "", T0)], schemas.BOX_DOCUMENTS)), games, scratch)
    assert lines.value == 4 and IC.read_game_stats(spark, scratch).count() == 2
