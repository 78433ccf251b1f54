"""Local alignment of word sequences, many pairs at a time."""

from __future__ import annotations

import numpy as np

MISMATCH = 0.5
GAP = 0.5


def pad(rows: list[np.ndarray], fill: int) -> np.ndarray:
    """Rows of word keys as one matrix, shorter ones ended by ``fill``."""
    out = np.full((len(rows), max(map(len, rows), default=0)), fill, np.uint32)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def local_scores(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each pair: 1 for a word in common, less for words changed, added or left out."""
    if not left:
        return np.zeros(0)
    a, b = pad(left, 0), pad(right, 1)
    slope = GAP * np.arange(b.shape[1] + 1)
    scores = np.zeros((len(left), b.shape[1] + 1))
    best = np.zeros(len(left))
    for i in range(a.shape[1]):
        fresh = np.maximum(scores - GAP, 0)
        np.maximum(fresh[:, 1:], scores[:, :-1] + np.where(a[:, i : i + 1] == b, 1.0, -MISMATCH), out=fresh[:, 1:])
        scores = np.maximum.accumulate(fresh + slope, axis=1) - slope
        np.maximum(best, scores.max(1), out=best)
    return best
