import numpy as np

from hoopcast.llm import hard_negatives
from hoopcast.llm.hard_negatives import encode, intervals, mine_hard_negatives, plane_anchors, rotations

SCHEMA = "id bigint, label int, vector array<double>, score int, rank string"


def brute_force(rows, is_anchor, positives=5, negatives=3, least=50, most=95):
    sound = [r for r in rows if None not in r and all(x is not None and np.isfinite(x) for x in r[2])]
    out = []
    for a, label, v in sound:
        if is_anchor(a):
            score = {n: sum(x * y for x, y in zip(v, w)) for n, (_, _, w) in enumerate(sound)}
            order = sorted((n for n in score if sound[n][0] != a), key=lambda n: (-score[n], sound[n][0]))
            for p in [n for n in order if sound[n][1] == label][:positives]:
                fit = [n for n in order if sound[n][1] != label and least * score[p] <= 100 * score[n] <= most * score[p]]
                out += [(a, sound[p][0], r + 1, sound[n][0], score[p], score[n]) for r, n in enumerate(fit[:negatives])]
    return sorted(out)


def test_intervals_hold_the_inner_product():
    draw = np.random.default_rng(1)
    for width in (1, 3, 64, 70):
        turns, points = rotations(width), draw.standard_normal((300, width)) * draw.choice([0, 1, 50], (300, 1))
        anchors = plane_anchors(np.arange(40), np.zeros(40), points[:40], turns)
        estimate, half = intervals(anchors, slice(0, 40), *encode(points, turns), width)
        assert (np.abs(points[:40] @ points.T - estimate) <= half).all()
    lengths = np.sqrt((points**2).sum(1))
    assert half.mean() < 0.25 * np.outer(lengths[:40], lengths).mean()


def test_equals_brute_force_with_ties_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE", 64)
    draw = np.random.default_rng(2)
    rows = [(i, int(draw.integers(4)), draw.integers(-5, 9, 6).astype(float).tolist()) for i in range(500)]
    rows += [(i, i % 3, [2.0] * 6) for i in range(500, 560)]
    rows += [(560, 1, None), (570, None, [1.0] * 6), (580, 1, [1.0, None]), (590, 2, [float("nan")]), (600, 2, [float("inf")]), (None, 1, [1.0])]
    rows += [(610, 1, []), (620, 9, [3.0] * 6), (630, 1, [3.0])]
    frame = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(3)
    found = mine_hard_negatives(frame, "id % 10 = 0", anchor_block=25)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, lambda i: i % 10 == 0)


def test_nothing_to_compare(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), "true").collect() == []
    alone = spark.createDataFrame([(1, 1, [1.0], 0, ""), (2, 2, [1.0], 0, "")], SCHEMA)
    assert mine_hard_negatives(alone, "true").collect() == []


def test_repeated_anchors_count_once(spark):
    rows = [(1, 1, [4.0])] * 2 + [(2, 1, [5.0]), (3, 2, [4.0]), (4, 2, [9.0])]
    found = mine_hard_negatives(spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA), "id = 1")
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1, 3, 20.0, 16.0)]
