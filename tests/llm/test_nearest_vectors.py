import numpy as np

from hoopcast.llm.nearest_vectors import highest_products

SCHEMA = "id bigint, vector array<double>, score int"


def brute_force(rows, is_query, k):
    sound = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for q, a in sound:
        if is_query(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in sound if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return sorted(out)


def test_equals_brute_force_with_ties_copies_and_odd_rows(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.integers(-4, 5, 6).astype(float).tolist()) for i in range(400)]
    rows += [(i, [1.0] * 6) for i in range(400, 500)]
    rows += [(500, None), (502, [1.0, None]), (504, [float("nan")]), (506, [float("inf")]), (None, [1.0]), (508, []), (510, [3.0])]
    found = highest_products(spark.createDataFrame([(*r, 7) for r in rows], SCHEMA), "id % 10 = 0", k=5, pivots=6, query_block=16)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, lambda i: i % 10 == 0, 5)


def test_fewer_candidates_than_asked_for(spark):
    assert highest_products(spark.createDataFrame([], SCHEMA), "true").collect() == []
    two = spark.createDataFrame([(1, [2.0], 0), (2, [3.0], 0)], SCHEMA)
    assert sorted(tuple(r) for r in highest_products(two, "id = 1").collect()) == [(1, 1, 2, 6.0)]
