"""k-means from several starts at once.

One start can end in a poor arrangement, so the best of several is kept.  All
starts advance in the same passes: every task adds up, for each start, the rows
nearest to each of its centres, and only those sums reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.models.sums import right_sized, sum_blocks

# Rows that the starting centres are drawn from.
SAMPLE_ROWS = 4096


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every centre."""
    return np.stack([((x - c) ** 2).sum(1) for c in centres], axis=1)


def draw_centres(sample: np.ndarray, k: int, draw: np.random.Generator) -> np.ndarray:
    """``k`` rows of ``sample``, each drawn in proportion to its squared distance from those before it."""
    centres = [sample[draw.integers(len(sample))]]
    far = _distances(sample, centres)[:, 0]
    while len(centres) < k:
        at = draw.choice(len(sample), p=far / far.sum()) if far.sum() else draw.integers(len(sample))
        centres.append(sample[at])
        far = np.minimum(far, _distances(sample, centres[-1:])[:, 0])
    return np.array(centres)


def fit_means(rows: DataFrame, k: int, starts: int = 10, seed: int = 0, max_iter: int = 100, tol: float = 1e-4,
              first: np.ndarray | None = None) -> np.ndarray:
    """Centres (k × width) of the start with the least total squared distance, for ``rows`` (x array<double>).

    A start stops when its centres move by less than ``tol`` of the rows'
    variance; a centre that no row is nearest to stays where it is.  The
    starting centres are drawn from ``SAMPLE_ROWS`` rows chosen by a hash of
    their values, or given as ``first`` (starts × k × width).
    """
    rows = rows.select("x").persist()
    try:
        n = rows.count()
        if not n:
            raise ValueError("no rows to cluster")
        if first is None:
            sample = np.array([r.x for r in rows.orderBy(F.xxhash64("x"), "x").limit(SAMPLE_ROWS).collect()], dtype=float)
            draw = np.random.default_rng(seed)
            first = np.stack([draw_centres(sample, k, draw) for _ in range(starts)])
        centres = np.array(first, dtype=float)
        width = centres.shape[2]
        data = right_sized(rows, n, width)
        spread, live, still = np.full(len(centres), np.inf), np.arange(len(centres)), 0.0
        for step in range(max_iter + 1):
            now = centres[live]

            def block(pdf):
                x = np.vstack(pdf["x"].to_numpy())
                out = np.zeros((len(now), k * (width + 1) + 1))
                for i, own in enumerate(now):
                    far = _distances(x, own)
                    nearest = far.argmin(1)
                    chosen = np.eye(k)[nearest]
                    out[i] = np.concatenate([(chosen.T @ x).ravel(), chosen.sum(0), [far.min(1).sum()]])
                total = np.concatenate([x.sum(0), (x**2).sum(0)])
                return np.concatenate([out.ravel(), total])

            size = len(now) * (k * (width + 1) + 1)
            sums = sum_blocks(data, size + 2 * width, block)
            mean = sums[size : size + width] / n
            still = tol * float(np.mean(np.maximum(sums[size + width :] / n - mean**2, 0)))
            parts = sums[:size].reshape(len(now), -1)
            total, count = parts[:, : k * width].reshape(-1, k, width), parts[:, k * width : -1, None]
            moved = np.where(count > 0, total / np.maximum(count, 1), now)
            spread[live] = parts[:, -1]
            centres[live] = moved
            live = live[((moved - now) ** 2).sum((1, 2)) > still]
            if not live.size:
                break
    finally:
        rows.unpersist()
    return centres[spread.argmin()]
