"""Model fits against exact small solutions or planted structure (synthetic rows)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.models.logistic import LinearWeights, fit_logistic, fit_logistic_folds
from hoopcast.models.store import load_or_fit
from hoopcast.operators.rosters import fit_player_clusters


def rows_df(spark, x, y):
    return spark.createDataFrame([([float(v) for v in xi], int(yi)) for xi, yi in zip(x, y)],
                                 "features array<double>, label int").repartition(4)


def newton_reference(x, y, c):
    xa = np.hstack([x, np.ones((len(x), 1))])
    s = 2 * y - 1
    th = np.zeros(xa.shape[1])
    for _ in range(100):
        q = 1 / (1 + np.exp(s * (xa @ th)))
        g = th - c * xa.T @ (s * q)
        h = np.eye(len(th)) + c * (xa * (q * (1 - q))[:, None]).T @ xa
        step = np.linalg.solve(h, g)
        th -= step
        if np.abs(step).max() < 1e-13:
            break
    return th


@pytest.mark.parametrize("c", [1.0, 0.05])
def test_logistic_matches_exact_minimiser(spark, c):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 5)) * np.array([1, 10, 50, 0.1, 3]) + np.array([0, 5, 70, 0.4, 1])
    y = (x @ np.array([0.5, -0.1, 0.02, 3, 0.3]) - 1 + rng.logistic(size=400) > 0).astype(int)
    w = fit_logistic(rows_df(spark, x, y), c=c)
    ref = newton_reference(x, y, c)
    assert np.allclose(list(w.weights) + [w.intercept], ref, atol=1e-7)


def test_folds_fitted_together_equal_separate_fits(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(300, 3)) * np.array([1, 5, 0.2])
    y = (x @ np.array([0.8, -0.2, 2.0]) + rng.logistic(size=300) > 0).astype(int)
    part = np.arange(300) % 3
    df = spark.createDataFrame([([float(v) for v in xi], int(yi), int(p)) for xi, yi, p in zip(x, y, part)],
                               "features array<double>, label int, part int").repartition(3)
    folds = [F.col("part") != 0, F.col("part") != 1, F.col("part") == 2]
    together = fit_logistic_folds(df, folds, c=0.5)
    for cond, w in zip(folds, together):
        alone = fit_logistic(df.filter(cond), c=0.5)
        assert np.allclose(list(w.weights) + [w.intercept], list(alone.weights) + [alone.intercept], atol=1e-8)
    sel = part == 2
    ref = newton_reference(x[sel], y[sel], 0.5)
    assert np.allclose(list(together[2].weights) + [together[2].intercept], ref, atol=1e-7)


def test_logistic_drops_rows_with_null_features(spark):
    df = spark.createDataFrame([([1.0, None], 1), ([1.0, 2.0], 1), ([-1.0, -2.0], 0)],
                               "features array<double>, label int")
    w = fit_logistic(df)
    ref = newton_reference(np.array([[1.0, 2.0], [-1.0, -2.0]]), np.array([1, 0]), 1.0)
    assert np.allclose(list(w.weights) + [w.intercept], ref, atol=1e-8)


def test_kmeans_recovers_planted_groups(spark):
    rng = np.random.default_rng(7)
    centers = [np.r_[c, np.zeros(19)] for c in (0.0, 10.0, 20.0, 30.0)]
    rows = []
    for k, cen in enumerate(centers):
        for i in range(30):
            rows.append((2016, f"s{k}", f"p{k}-{i}", 5, *[float(v) for v in cen + rng.normal(scale=0.1, size=20)]))
    players = spark.createDataFrame(rows, schemas.PLAYER_AVERAGES.fieldNames())
    got = fit_player_clusters(players, k=4, seed=32)
    assert [round(c[0]) for c in got] == [0, 10, 20, 30]


def squared_hinge_reference(z, y, c):
    """Minimise ½‖θ‖² + c·Σ max(0, 1 - s·θ·[z, 1])² by plain NumPy Newton steps."""
    za = np.hstack([z, np.ones((len(z), 1))])
    s = 2 * y - 1
    th = np.zeros(za.shape[1])
    for _ in range(200):
        gap = np.maximum(0.0, 1 - s * (za @ th))
        act = gap > 0
        g = th - 2 * c * za.T @ (s * gap)
        h = np.eye(len(th)) + 2 * c * za[act].T @ za[act]
        step = np.linalg.solve(h, g)
        th -= step
        if np.abs(step).max() < 1e-12:
            break
    return th


def test_model_store_fits_then_loads(spark, scratch):
    calls = []

    def fit():
        calls.append(1)
        return LinearWeights((1.5, -2.0), 0.25)

    first, action1 = load_or_fit(spark, "m", scratch, fit)
    second, action2 = load_or_fit(spark, "m", scratch, fit)
    third, action3 = load_or_fit(spark, "m", scratch, fit, retrain=True)
    assert (action1, action2, action3) == ("fitted", "loaded", "fitted")
    assert second == first and len(calls) == 2
