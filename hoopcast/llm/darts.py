"""Weighted minwise signatures by throwing darts.

Every element of a weighted set owns a strip of the plane, one unit of its
weight per cell.  Darts fall on the plane at hashed positions that are the same
for every set, each with a rank and one of ``size`` coordinates.  A signature
holds the dart of lowest rank in each coordinate, so two sets agree in a
coordinate with a probability of their weighted Jaccard similarity.  Darts are
thrown in bands of rising rank until every coordinate has one, which takes
about ``size * log(size)`` darts whatever the size of the set.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from hoopcast.llm.words import mix

FIRST_BAND = 2.0**-6
_CELL = np.uint64(0xA0761D6478BD642F)
_BAND = 0xE7037ED1A0B428DB


@lru_cache(maxsize=64)
def _dart_counts(area: float) -> np.ndarray:
    """Cumulative Poisson probabilities of 0, 1, 2, ... darts on ``area``."""
    most = int(area + 12 * area**0.5 + 20)
    logs = np.arange(most) * np.log(area) - area - np.cumsum(np.log(np.maximum(np.arange(most), 1)))
    return np.cumsum(np.exp(logs))


def _unit(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(11)) * 2.0**-53


def cell_keys(owner: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """One key per unit of weight: the n-th repeat of an element within its set gets the n-th cell."""
    order = np.lexsort((keys, owner))
    sorted_owner, sorted_keys = owner[order], keys[order]
    new = np.ones(keys.size, bool)
    new[1:] = (sorted_owner[1:] != sorted_owner[:-1]) | (sorted_keys[1:] != sorted_keys[:-1])
    place = np.arange(keys.size)
    repeat = np.empty(keys.size, np.uint64)
    repeat[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(keys + repeat * _CELL)


def signatures(owner: np.ndarray, keys: np.ndarray, sets: int, size: int) -> np.ndarray:
    """Signatures (``sets`` x ``size``) of the sets whose elements ``keys`` are listed, with repeats, under ``owner``.

    A set without elements has a row of zeros.
    """
    found = np.zeros(sets * size, np.uint64)
    filled = np.zeros(sets, np.int64)
    cells = cell_keys(owner, keys)
    low, width, band = 0.0, FIRST_BAND, 1
    while cells.size:
        seeds = mix(cells + np.uint64(band * _BAND & 0xFFFFFFFFFFFFFFFF))
        chances = _dart_counts(width)
        thrown = _unit(seeds)
        hit = np.flatnonzero(thrown >= chances[0])
        darts = np.searchsorted(chances, thrown[hit], side="right")
        cell = np.repeat(hit, darts)
        turn = np.arange(cell.size) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(seeds[cell] + (turn + 1).astype(np.uint64) * _CELL)
        slot = owner[cell] * size + (mix(dart) % np.uint64(size)).astype(np.int64)
        free = np.flatnonzero(found[slot] == 0)
        free = free[np.argsort(-_unit(dart[free]), kind="stable")]
        found[slot[free]] = dart[free] | np.uint64(1)
        filled = np.count_nonzero(found.reshape(sets, size), axis=1)
        open_cells = filled[owner] < size
        cells, owner = cells[open_cells], owner[open_cells]
        low, width, band = low + width, (low + width if low else width), band + 1
    return found.reshape(sets, size)
