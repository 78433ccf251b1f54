"""Words of whole texts as NumPy arrays.

A word is a run of letters and digits, compared without regard to case; an
ideograph or kana is a word of its own.  Many texts are laid end to end and
split together, so the cost is a few array operations per character.  Word and
n-gram keys are 64-bit polynomial hashes, the same in every process.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD, LETTER, ALONE = 1, 2, 4
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD1342543DE82EF95


class Words(NamedTuple):
    """Words of several texts in order: text index, span in that text, key, keys of their first letters."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    key: np.ndarray
    stems: tuple[np.ndarray, ...] = ()


@lru_cache(maxsize=1)
def char_tables() -> tuple[np.ndarray, np.ndarray]:
    """(flags, lower-case code) of every code point."""
    flags = np.zeros(sys.maxunicode + 1, np.uint8)
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalnum():
            flags[code] = WORD | (LETTER if char.isalpha() else 0)
            small = char.lower()
            if len(small) == 1:
                lower[code] = ord(small)
    for first, last in ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x3FFFF)):
        flags[first : last + 1] |= np.where(flags[first : last + 1] > 0, ALONE, 0).astype(np.uint8)
    return flags, lower


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all bits."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def codes(text: str) -> np.ndarray:
    """Code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def split_words(texts: list[str], stems: tuple[int, ...] = ()) -> Words:
    """Words of all ``texts``, with a key for the first letters of each word for every length in ``stems``."""
    flags, lower = char_tables()
    chars = codes("\n".join(texts) + "\n")
    kinds = flags[chars]
    inside = kinds > 0
    before = np.concatenate(([False], inside[:-1]))
    first = inside & ~before
    if kinds.size and kinds.max() >= ALONE:
        alone = kinds >= ALONE
        first |= inside & (alone | np.concatenate(([False], alone[:-1])))
    start = np.flatnonzero(first)
    after = np.concatenate((inside[1:], [False])) & ~np.concatenate((first[1:], [False]))
    stop = np.flatnonzero(inside & ~after) + 1
    size = 1 << max(12, int(chars.size).bit_length())
    up, down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    sums = np.zeros(chars.size + 1, np.uint64)
    np.cumsum((lower[chars].astype(np.uint64) + np.uint64(1)) * up[: chars.size], out=sums[1:])
    key = mix((sums[stop] - sums[start]) * down[start])
    heads = np.cumsum([0] + [len(t) + 1 for t in texts])
    text = np.searchsorted(heads, start, side="right") - 1
    short = tuple(mix((sums[np.minimum(stop, start + n)] - sums[start]) * down[start]) for n in stems)
    return Words(text, start - heads[text], stop - heads[text], key, short)


def ngram_keys(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, key) of every run of ``n`` words within one text."""
    count = words.key.size - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    keys = words.key[:count].copy()
    for i in range(1, n):
        keys = keys * np.uint64(_STEP) + words.key[i : i + count]
    whole = np.flatnonzero(words.text[:count] == words.text[n - 1 :])
    return whole, mix(keys[whole])


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Rows in slices of about ``SLICE_BYTES`` of text, with their texts (null as empty).

    A longer text makes a slice of its own, so memory follows the longest text.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            stop = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(first, stop - first), [t or "" for t in texts.slice(first, stop - first).to_pylist()]
            first = stop
