"""Stored tables and archives survive failed writes and give back what was written (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.plans import jobs
from hoopcast.plans.store import store_extract_tables
from hoopcast.sources import archives
from hoopcast.sources.archives import read_archives, write_archives
from hoopcast.sources.tables import latest_version, load_team_totals, read_stored, replace_table
from tests.conftest import sorted_rows


def test_a_failed_write_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    with pytest.raises(FileNotFoundError):
        read_stored(spark, path)
    replace_table(spark.createDataFrame([(1, 2015), (2, 2016)], "x int, season int"), path)
    broken = spark.range(4, numPartitions=4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("lost"))).otherwise(1).cast("int").alias("x"), F.lit(2016).alias("season"))
    with pytest.raises(Exception, match="lost"):
        replace_table(broken, path)
    assert sorted(r.x for r in read_stored(spark, path).collect()) == [1, 2]
    replace_table(read_stored(spark, path).filter("x = 2"), path)
    assert [r.x for r in read_stored(spark, path).collect()] == [2]


def test_rejects_are_counted_while_writing(spark, scratch):
    games = spark.createDataFrame([("2016", "2016-01-05", "a", "b", s, "50", "REG", "H") for s in ("60", "x", "7.5")], ", ".join(f"{c} string" for c in schemas.GAME_COLUMNS))
    empty = {name: spark.createDataFrame([], schema) for name, schema in (("team_totals", schemas.TEAM_TOTALS), ("player_averages", schemas.PLAYER_AVERAGES))}
    counts = store_extract_tables(spark, {"games": games, **empty}, scratch)
    assert [tuple(r) for r in counts.collect()] == [("games", 2016, 1)]
    rejects = {r.table_name: (r.bad_values, r.rows) for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert rejects == {"games": (2, 2), "team_totals": (0, 0), "player_averages": (0, 0)}


def test_only_digits_are_numbers(spark, scratch):
    for cell in (".5", "12d", "NaN", "Infinity", "0x1p3"):
        values = ["1"] * 48
        values[schemas.TEAM_VALUE_COLUMNS.index("fgp")] = cell
        with open(f"{scratch}/{len(os.listdir(scratch))}.csv", "w") as out:
            out.write(",".join(["2016", "a", *values]) + "\n")
    good, bad = load_team_totals(spark, scratch)
    assert [r.fgp for r in good.collect()] == [0.5] and bad.count() == 4


def test_job_returns_the_stored_documents(spark, data_dir, scratch):
    docs = spark.read.parquet(f"{data_dir}/odd/box_documents.parquet")
    found = jobs.box_archives(spark, f"{data_dir}/odd", out_dir=scratch)
    assert found.select(*docs.columns).dtypes == docs.dtypes
    assert sorted_rows(found.select(*docs.columns).collect()) == sorted_rows(docs.collect())


def test_archives_give_back_every_document(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "SLICE_BYTES", 200)
    at = dt.datetime(2016, 1, 5, 1, 2, 3, 456789)
    texts = ["", "one line", "ends with a break\n", "\r\n two \t spaces  ", "Zoë Ñ 漢字\n" * 50, "﻿mark"]
    docs = [(f"{y - 1}_{y}/{y}-01-0{i}-a", t, at + dt.timedelta(microseconds=i)) for y in (2015, 2016) for i, t in enumerate(texts)]
    docs += [("no folder", "x", at), ("odd name? #1%/a/b", "y", dt.datetime(1970, 1, 1))]
    frame = spark.createDataFrame(docs, schemas.BOX_DOCUMENTS)
    version = write_archives(frame, scratch)
    assert sorted(n for n in os.listdir(version) if not n.startswith((".", "_"))) == ["2014_2015.zip", "2015_2016.zip", "no%20folder.zip", "odd%20name%3F%20%231%25.zip"]
    expected = [(path.split("/")[0], path, text, at) for path, text, at in docs]
    assert sorted_rows(read_archives(spark, scratch).collect()) == sorted_rows(expected)
    write_archives(frame.filter("path LIKE '2015%'"), scratch)
    assert {r.folder for r in read_archives(spark, scratch).collect()} == {"2015_2016"}
    assert latest_version(spark, scratch) != version
    write_archives(frame.limit(0), scratch)
    assert read_archives(spark, scratch).collect() == []
