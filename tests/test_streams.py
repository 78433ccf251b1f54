"""Streams survive restarts and incremental merges equal full rebuilds.

Documents and pages are split into files that arrive one after another; the
text of the documents is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.operators.box import attach_game_type, box_totals
from hoopcast.plans import incremental as IC
from hoopcast.streaming import box_stream as BS
from hoopcast.streaming import schedule_stream as SS
from hoopcast.operators import pages as PG
from tests.conftest import sorted_rows

T0 = dt.datetime(2016, 1, 10)


def doc(home, pts):
    line = ", ".join(["1"] * 21 + [str(pts)])
    return f"v\nStarters, MP\nSchool Totals, {line}\n{home}\nStarters, MP\nSchool Totals, {line}"


def test_box_stream_restart_neither_loses_nor_repeats(spark, scratch):
    src, state = f"{scratch}/landing", f"{scratch}/state"
    first = [("2015_2016/2016-01-05-a", doc("a", 60), T0), ("2015_2016/2016-01-06-b", "", T0)]
    spark.createDataFrame(first, schemas.BOX_DOCUMENTS).coalesce(1).write.parquet(f"{src}/part=1")
    BS.run_box_stream(spark, src, state)
    again = [("2015_2016/2016-01-05-a", doc("a", 75), T0 + dt.timedelta(days=2)),
             ("2015_2016/2016-01-07-c", doc("c", 80), T0 + dt.timedelta(days=1))]
    spark.createDataFrame(again, schemas.BOX_DOCUMENTS).coalesce(1).write.parquet(f"{src}/part=2")
    BS.run_box_stream(spark, src, state)
    BS.run_box_stream(spark, src, state)
    latest = [first[1], again[0], again[1]]
    expected = box_totals(spark.createDataFrame(latest, schemas.BOX_DOCUMENTS))
    got = BS.stream_box_totals(spark, state)
    assert sorted_rows(got.collect()) == sorted_rows(expected.collect())
    assert [r.path for r in BS.stream_box_rejects(spark, state).collect()] == ["2015_2016/2016-01-06-b"]
    assert spark.read.parquet(f"{state}/log").select("batch_id").distinct().count() == 2


def test_schedule_stream_later_fetch_replaces_rows(spark, scratch, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/web_pages.parquet")
    src, state = f"{scratch}/landing", f"{scratch}/state"
    cut = pages.agg(F.expr("percentile_approx(fetched_at, 0.5)")).first()[0]
    pages.filter(F.col("fetched_at") <= cut).write.parquet(f"{src}/part=1")
    SS.run_schedule_stream(spark, src, state)
    pages.filter(F.col("fetched_at") > cut).write.parquet(f"{src}/part=2")
    SS.run_schedule_stream(spark, src, state)
    expected, _ = PG.schedule_games(pages)
    got = SS.stream_schedule_games(spark, state)
    assert sorted_rows(got.collect()) == sorted_rows(expected.collect())


def test_incremental_merge_equals_full_build(spark, scratch, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/box_documents.parquet")
    games = spark.read.parquet(f"{folder}/games.parquet")
    cut = docs.agg(F.expr("percentile_approx(stored_at, 0.5)")).first()[0]
    store = f"{scratch}/store"
    IC.build_game_stats(spark, docs.filter(F.col("stored_at") <= cut), games, store)
    assert IC.merge_game_stats(spark, docs.filter(F.col("stored_at") > cut), games, store) > 0
    assert IC.merge_game_stats(spark, docs, games, store) == 0
    one = docs.filter(F.col("stored_at") <= cut).limit(1).withColumn("stored_at", F.col("stored_at") + F.expr(
        "INTERVAL 30 DAYS")).withColumn("text", F.lit(""))
    assert IC.merge_game_stats(spark, one, games, store) == 1
    replaced = one.select("path").first().path
    expected = attach_game_type(box_totals(docs.filter(F.col("path") != replaced)), games)
    got = IC.read_game_stats(spark, store)
    assert sorted_rows(got.collect()) == sorted_rows(expected.collect())


def test_two_fetches_of_one_moment_are_settled_by_their_html(spark, scratch):
    """Made-up pages: the greater html wins, whichever arrives first."""
    url, cell = "https://mirror.test/cbb/schools/a/2012-schedule.html", '<td><a href="/cbb/{}">x</a></td>'

    def page(score):
        row = f"<td>1</td>{cell.format('boxscores/2012-01-05-a.html')}<td>REG</td><td></td>{cell.format('schools/b/2012.html')}<td></td><td></td>"
        return f'<table id="schedule"><tbody><tr>{row}<td>{score}</td><td>50</td></tr></tbody></table>'

    for i, score in enumerate((70, 60)):
        spark.createDataFrame([(url, page(score), T0)], schemas.WEB_PAGES).write.parquet(f"{scratch}/landing/part={i}")
        SS.run_schedule_stream(spark, f"{scratch}/landing", f"{scratch}/state")
    assert [r.score1 for r in SS.stream_schedule_games(spark, f"{scratch}/state").collect()] == [70]
