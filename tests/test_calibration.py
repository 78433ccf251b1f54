"""Calibrated chances, models tied to their data, and clusters from several starts (made-up rows)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from hoopcast.models.calibration import brier_scores, calibrated
from hoopcast.models.means import fit_means
from hoopcast.models.store import fingerprint
from hoopcast.plans import jobs
from hoopcast.storage import store_dir


def fitted_curve(points):
    """Pool neighbours that fall until none does: (scores, chances)."""
    scores = sorted({s for s, _ in points})
    blocks = [[[s], sum(y for t, y in points if t == s), sum(t == s for t, _ in points)] for s in scores]
    i = 0
    while i + 1 < len(blocks):
        a, b = blocks[i], blocks[i + 1]
        if a[1] * b[2] > b[1] * a[2]:
            blocks[i : i + 2] = [[a[0] + b[0], a[1] + b[1], a[2] + b[2]]]
            i = max(i - 1, 0)
        else:
            i += 1
    return scores, [total / n for own, total, n in blocks for _ in own]


def test_chances_are_the_best_never_falling_fit_to_other_seasons(spark):
    draw = np.random.default_rng(4)
    rows = [("m", 2011 + i % 3, round(float(s), 1), int(draw.random() < 1 / (1 + np.exp(-s))), 0.5) for i, s in enumerate(draw.normal(0, 2, 240))]
    rows += [("alone", 2011, 1.0, 1, 0.5)]
    found = calibrated(spark.createDataFrame(rows, "model string, season int, score double, label int, chance double").repartition(5)).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.model == "alone":
            assert r.p is None
            continue
        points = [(s, y) for m, season, s, y, _ in rows if m == "m" and season != r.season]
        assert r.p == pytest.approx(np.interp(r.score, *fitted_curve(points + [(-s, 1 - y) for s, y in points])))


def test_a_planted_distortion_is_undone(spark):
    draw = np.random.default_rng(8)
    score = draw.uniform(-1, 1, 6000)
    true = 0.5 + 0.4 * np.sign(score) * np.abs(score) ** 3
    label = (draw.random(6000) < true).astype(int)
    rows = [("m", 2011 + i % 2, float(s), int(y), float(1 / (1 + np.exp(-9 * s))), float(t)) for i, (s, y, t) in enumerate(zip(score, label, true))]
    chances = calibrated(spark.createDataFrame(rows, "model string, season int, score double, label int, chance double, true double")).cache()
    assert chances.agg(F.avg(F.abs(F.col("p") - F.col("true")))).first()[0] < 0.03
    report = brier_scores(chances).first()
    assert report.games == 6000 and report.after < report.before - 0.05


def test_job_gives_opposite_chances_and_reports_both_errors(spark, data_dir, scratch):
    rows = jobs.calibrated_chances(spark, f"{data_dir}/sf0.01", out_dir=scratch).collect()
    for fold in {(r.model, r.season) for r in rows}:
        own = sorted((r.score, r.p) for r in rows if (r.model, r.season) == fold)
        assert all(a[1] <= b[1] + 1e-12 for a, b in zip(own, own[1:]))
    games = sum(r.n for r in jobs.forecast_calibration(spark, f"{data_dir}/sf0.01").collect())
    report = {r.model: r for r in spark.read.parquet(f"{scratch}/brier_scores").collect()}
    assert set(report) == {"svm_model_rbf", "bayesian_ridge"} and all(r.games == games and r.after < 0.3 for r in report.values())


def test_the_best_of_several_starts_wins(spark):
    draw = np.random.default_rng(1)
    centres = np.array([[0.0, 0], [1, 0], [50, 0], [51, 0]])
    rows = spark.createDataFrame([((c + draw.normal(scale=0.05, size=2)).tolist(),) for c in centres for _ in range(50)], "x array<double>")
    poor = np.array([[0.0, 0], [50, 0], [50.9, 0], [51.1, 0]])
    ends = [np.sort(fit_means(rows, 4, first=first)[:, 0]).round() for first in ([poor], [poor, centres + 0.2])]
    assert ends[0].tolist() != [0, 1, 50, 51] and ends[1].tolist() == [0, 1, 50, 51]
    assert np.sort(fit_means(rows, 4, starts=10)[:, 0]).round().tolist() == [0, 1, 50, 51]


def test_fingerprints_follow_the_rows_not_their_order(spark):
    rows = spark.createDataFrame([([float(i), 1.0], i % 2) for i in range(50)], "features array<double>, label int")
    mark = fingerprint(rows, c=1)
    assert fingerprint(rows.orderBy(F.desc("features")).repartition(7), c=1) == mark
    others = [fingerprint(rows, c=2), fingerprint(rows.limit(49), c=1), fingerprint(rows.union(rows.limit(1)), c=1), fingerprint(rows.withColumn("label", F.lit(1)), c=1)]
    assert len({mark, *others}) == 5


def test_another_fold_is_fitted_anew(spark, data_dir, scratch):
    def action(season):
        return jobs.model_store(spark, f"{data_dir}/sf0.001", name="bayesian_ridge", store=scratch, test_season=season).first().action

    assert [action(s) for s in (2016, 2013, 2016, 2013)] == ["fitted", "fitted", "loaded", "loaded"]


def test_stores_are_found_by_later_sessions(spark, scratch):
    before = store_dir(spark, "job", "/tables")
    own = spark.sparkContext.getCheckpointDir().rpartition("/")[0]
    spark.sparkContext.setCheckpointDir(own)
    assert store_dir(spark, "job", "/tables") == before
