"""Made-up prose for the tests: random words from a small set of syllables."""

from __future__ import annotations

import random

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vor", "bel", "dis", "an", "per", "gol"]


def prose(seed: int, words: int, syllables: list[str] = SYLLABLES) -> list[str]:
    """``words`` words, the same for every call with ``seed``."""
    draw = random.Random(seed)
    return ["".join(draw.choices(syllables, k=draw.randint(2, 4))) for _ in range(words)]


def text(seed: int, words: int) -> str:
    return " ".join(prose(seed, words))


def edited(words: list[str], every: int) -> list[str]:
    """The words with each ``every``-th one replaced."""
    return [f"new{i}" if i % every == every - 1 else w for i, w in enumerate(words)]
