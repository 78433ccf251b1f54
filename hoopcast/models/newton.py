"""Newton's method for L2-regularised linear models, many folds per pass.

A model here minimises ``½‖θ‖² + c·Σ L(yᵢ, θ·xᵢ)`` where ``θ`` includes a
penalised intercept and ``L`` is a convex, twice (almost everywhere)
differentiable loss of the margin.  Each Newton iteration is one distributed
pass:

* every task turns its Arrow batches into NumPy blocks (optionally mapping
  the raw features first, e.g. to random Fourier features) and adds up the
  objective, the gradient and the Hessian (d × d) at the current weights -
  for every fold of a backtest at once, each row counting towards the folds
  it trains;
* the partial sums (the Hessian's upper triangle only, as it is symmetric)
  are added in a tree of tasks, so only about d²/2 numbers per fold reach the
  driver from each of a few tasks, whatever the number of rows;
* the driver solves each fold's d × d Newton system, halving the step
  whenever the objective would rise, and stops a fold when its step is
  negligible.  A fold that has not settled after ``max_iter`` steps is an error.

k folds therefore cost about as many passes as the slowest fold alone.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.models.sums import right_sized, sum_blocks
from hoopcast.operators.features import has_null

_log = logging.getLogger(__name__)

# A loss maps (signed margins z = y·θ·x, signs y = ±1) to the per-row loss,
# its first derivative and its second derivative with respect to θ·x.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def logistic_loss(z: np.ndarray, s: np.ndarray):
    """log(1 + exp(-z)); derivatives with respect to the margin θ·x."""
    q = 0.5 * (1.0 - np.tanh(0.5 * z))
    return np.logaddexp(0.0, -z), -s * q, q * (1.0 - q)


def squared_hinge_loss(z: np.ndarray, s: np.ndarray):
    """max(0, 1 - z)²; its generalised Hessian is 2 on the margin violators."""
    gap = np.maximum(0.0, 1.0 - z)
    return gap * gap, -2.0 * s * gap, 2.0 * (gap > 0.0)


def _block(d: int) -> int:
    """Numbers per fold in a pass: objective, gradient, upper triangle of the Hessian."""
    return 1 + d + d * (d + 1) // 2


def _pass(rows: DataFrame, thetas: np.ndarray, live: list[int], c: float, loss: Loss,
          transform: Callable[[np.ndarray], np.ndarray] | None):
    """Objective, gradient and Hessian of every live fold at its own weights."""
    k, d = thetas.shape
    th = thetas.copy()
    upper = np.triu_indices(d)
    block = _block(d)
    folds = list(live)

    def sums(pdf: pd.DataFrame) -> np.ndarray:
        acc = np.zeros((len(folds), block))
        x = np.vstack(pdf["x"].to_numpy())
        if transform is not None:
            x = transform(x)
        x = np.hstack([x, np.ones((len(x), 1))])
        s = pdf["y"].to_numpy(dtype=float) * 2.0 - 1.0
        member = np.vstack(pdf["m"].to_numpy()).astype(bool)
        for j, f in enumerate(folds):
            sel = member[:, f]
            if not sel.any():
                continue
            xf, sf = x[sel], s[sel]
            value, first, second = loss(sf * (xf @ th[f]), sf)
            acc[j, 0] += float(value.sum())
            acc[j, 1:1 + d] += xf.T @ first
            acc[j, 1 + d:] += ((xf * second[:, None]).T @ xf)[upper]
        return acc.ravel()

    values = sum_blocks(rows, len(folds) * block, sums)
    out = {}
    for j, f in enumerate(folds):
        v = values[j * block:(j + 1) * block]
        theta = thetas[f]
        hess = np.zeros((d, d))
        hess[upper] = v[1 + d:]
        hess = hess + np.triu(hess, 1).T
        out[f] = (0.5 * float(theta @ theta) + c * v[0], theta + c * v[1:1 + d], np.eye(d) + c * hess)
    return out


def fit_folds(rows: DataFrame, folds: Sequence[Column], loss: Loss, c: float = 1.0, max_iter: int = 50,
              tol: float = 1e-10, features: str = "features", label: str = "label",
              width: int | None = None, transform: Callable[[np.ndarray], np.ndarray] | None = None,
              init: np.ndarray | None = None, name: str = "linear") -> list[np.ndarray]:
    """Fit one weight vector (intercept last) per fold, all folds in the same passes.

    ``folds`` are boolean conditions on ``rows`` choosing each fold's
    training rows.  ``transform`` maps a NumPy block of raw features to the
    model's features, ``width`` being their count (the raw width when no
    transform is given).  Rows with a NULL feature or label are left out.
    """
    if not folds:
        return []
    member = F.array(*[F.coalesce(cond, F.lit(False)) for cond in folds])
    source = rows.filter(~has_null(features) & F.col(label).isNotNull()).select(
        F.col(features).alias("x"), F.col(label).cast("double").alias("y"), member.alias("m")).persist()
    try:
        k = len(folds)
        shape = source.agg(F.max(F.size("x")).alias("d"),
                           *[F.count_if(F.col("m")[i]).alias(f"n{i}") for i in range(k)]).first()
        empty = [i for i in range(k) if not shape[f"n{i}"]]
        if empty:
            raise ValueError(f"no training rows without NULL features in folds {empty}")
        n_rows = max(shape[f"n{i}"] for i in range(k))
        d = (int(shape.d) if width is None else int(width)) + 1
        data = right_sized(source, n_rows, int(shape.d))
        thetas = np.zeros((k, d))
        if init is not None and len(init) == d:
            thetas[:] = init
        state = _pass(data, thetas, list(range(k)), c, loss, transform)
        passes = 1
        steps = {f: np.linalg.solve(state[f][2], state[f][1]) for f in range(k)}
        scales = {f: 1.0 for f in range(k)}
        done = np.zeros(k, dtype=bool)
        iters = np.zeros(k, dtype=int)
        current = thetas.copy()
        while not done.all():
            live = [f for f in range(k) if not done[f]]
            cands = current.copy()
            for f in live:
                cands[f] = current[f] - scales[f] * steps[f]
            evals = _pass(data, cands, live, c, loss, transform)
            passes += 1
            for f in live:
                obj = state[f][0]
                if evals[f][0] <= obj + 1e-12 * abs(obj) or scales[f] < 1e-6:
                    moved = scales[f] * steps[f]
                    current[f] = cands[f]
                    state[f] = evals[f]
                    iters[f] += 1
                    if np.max(np.abs(moved)) <= tol * (1.0 + np.max(np.abs(cands[f]))):
                        done[f] = True
                    elif iters[f] >= max_iter:
                        raise RuntimeError(f"{name} fit of fold {f} has not converged after {max_iter} steps")
                    else:
                        steps[f] = np.linalg.solve(state[f][2], state[f][1])
                        scales[f] = 1.0
                else:
                    scales[f] *= 0.5
    finally:
        source.unpersist()
    _log.info("%s fit of %d folds: %d passes over the data", name, k, passes)
    return [th for th in current]
