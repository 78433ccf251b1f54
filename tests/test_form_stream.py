"""Recent form over a stream equals the batch job, however documents arrive (made-up games)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hoopcast import schemas
from hoopcast.operators.box import attach_game_type, box_totals
from hoopcast.operators.form import recent_form
from hoopcast.plans import jobs
from hoopcast.streaming.form_stream import run_form_stream, stream_form, stream_form_rejects
from tests.conftest import sorted_rows

T0 = dt.datetime(2016, 1, 10)


def made_up_season(seed):
    """Documents and schedule of three schools; some games are tournament games, one day has two."""
    draw = random.Random(seed)
    docs, games = [], []
    for i in range(24):
        day = dt.date(2015, 12, 1) + dt.timedelta(days=i - i % 8 // 7)
        home, away = draw.sample(["a", "b", "c"], 2)
        lines = [", ".join(["School Totals", *(str(draw.randint(0, 90)) for _ in range(22))]) for _ in range(2)]
        docs.append((f"2015_2016/{day}-{home}", f"{away}\n{lines[0]}\n{home}\n{lines[1]}", T0 + dt.timedelta(hours=i)))
        kind = "NCAA" if i % 9 == 8 else "REG"
        games += [(2016, day, home, away, 1, 0, kind, "H"), (2016, day, away, home, 0, 1, kind, "A")]
    return list({d[0]: d for d in docs}.values()), games


@pytest.mark.parametrize("n", [1, 3])
def test_late_games_correct_earlier_rows_across_restarts(spark, scratch, n):
    docs, games = made_up_season(n)
    schedule = spark.createDataFrame(games, schemas.GAMES)
    arrivals = docs[:]
    random.Random(7).shuffle(arrivals)
    batches = [arrivals[:9], [("2015_2016/2015-12-30-x", "", T0), *arrivals[9:10]], arrivals[10:]]
    seen = []
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schemas.BOX_DOCUMENTS).repartition(2).write.parquet(f"{scratch}/landing/part={i}")
        run_form_stream(spark, f"{scratch}/landing", schedule, f"{scratch}/state", n, max_files_per_trigger=1)
        seen += batch
        whole = attach_game_type(box_totals(spark.createDataFrame(seen, schemas.BOX_DOCUMENTS)), schedule)
        assert sorted_rows(stream_form(spark, f"{scratch}/state").collect()) == sorted_rows(recent_form(whole, n).collect())
    assert [tuple(r) for r in stream_form_rejects(spark, f"{scratch}/state").collect()] == [("2015_2016/2015-12-30-x", "empty_text")]


def test_job_equals_the_batch_job(spark, data_dir, scratch):
    for sample in ("sf0.01", "odd"):
        folder = f"{data_dir}/{sample}"
        for _ in range(2):
            found = jobs.recent_form_stream(spark, folder, state=f"{scratch}/{sample}")
            assert sorted_rows(found.collect()) == sorted_rows(jobs.recent_form(spark, folder).collect())
