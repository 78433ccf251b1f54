"""Language proportions of each text by expectation-maximisation.

A model holds the frequency of letter trigrams in each language.  Every word of
a text has a likelihood under every language; the text is taken as a mixture,
whose proportions expectation-maximisation estimates.  Languages whose removal
costs less likelihood than the penalty for one more parameter are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.words import LETTER, char_tables, codes, text_slices

BINS = 1 << 16
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Languages, their share of the training texts, log-frequencies (bins x languages)."""

    names: list[str]
    share: np.ndarray
    logs: np.ndarray


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(trigram bin of every letter, first letter of every word, text of every word)."""
    flags, lower = char_tables()
    chars = codes("\n" + "\n".join(texts) + "\n")
    letter = (flags[chars] & LETTER) > 0
    small = np.where(letter, lower[chars], 0).astype(np.uint32)
    at = np.flatnonzero(letter)
    sums = small[at - 1] * np.uint32(0x9E3779B1) + small[at] * np.uint32(0x85EBCA77) + small[at + 1] * np.uint32(0xC2B2AE3D)
    bins = (sums ^ (sums >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(16)
    first = np.flatnonzero(~letter[at - 1])
    heads = np.cumsum([1] + [len(t) + 1 for t in texts])
    return bins, first, np.searchsorted(heads, at[first], side="right") - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch, texts in text_slices(batches):
        langs = batch.column("lang").to_pylist()
        bins, first, text = _trigrams(texts)
        sizes = np.bincount(text, np.diff(np.append(first, bins.size)), len(texts)).astype(np.int64)
        ends = np.cumsum(sizes)
        for i, lang in enumerate(langs):
            found = np.bincount(bins[ends[i] - sizes[i] : ends[i]], minlength=BINS) if sizes[i] > BINS // 8 else None
            total = counts.setdefault(lang, np.zeros(BINS, np.int64))
            if found is None:
                np.add.at(total, bins[ends[i] - sizes[i] : ends[i]], 1)
            else:
                total += found
    for lang, total in counts.items():
        bins = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * bins.size, pa.string()), pa.array(bins, pa.int32()), pa.array(total[bins])],
            names=["lang", "bin", "n"],
        )


def fit_languages(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Trigram frequencies of every language in ``docs`` (lang, text), over all its texts.

    Rows without a language or a text are left out.  The model has ``BINS``
    frequencies for each language, which bounds what reaches the driver.
    """
    known = docs.select("lang", "text").dropna()
    counts = known.mapInArrow(_count, "lang string, bin int, n bigint").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow()
    langs = np.array(counts.column("lang").to_pylist(), dtype=object)
    names = sorted(set(langs))
    table = np.zeros((BINS, len(names)))
    index = {name: i for i, name in enumerate(names)}
    table[counts.column("bin").to_numpy(), [index[x] for x in langs]] = counts.column("n").to_numpy()
    totals = table.sum(0)
    logs = np.log((table + smoothing) / (totals + smoothing * BINS))
    return LanguageModel(names, totals / max(totals.sum(), 1), logs.astype(np.float32))


def mixtures(texts: list[str], model: LanguageModel, rounds: int = 12, penalty: float = 1.0) -> np.ndarray:
    """Language proportions of each text; a row of zeros where a text has no letter."""
    bins, first, text = _trigrams(texts)
    shares = np.zeros((len(texts), len(model.names)))
    if not first.size or not model.names:
        return shares
    likely = np.add.reduceat(model.logs[bins], first, axis=0)
    top = likely.max(1, keepdims=True)
    likely = np.exp(likely - top).astype(np.float64) + 1e-12
    heads = np.flatnonzero(np.diff(text, prepend=-1))
    seen = text[heads]
    row = np.repeat(np.arange(heads.size), np.diff(np.append(heads, text.size)))
    words = np.bincount(row)[:, None]

    def settle(mixed: np.ndarray) -> np.ndarray:
        for _ in range(rounds):
            joint = likely * mixed[row]
            joint /= joint.sum(1, keepdims=True)
            mixed = np.add.reduceat(joint, heads, axis=0) / words
        return mixed

    mixed = settle(np.tile((model.share + 1 / len(model.names)) / 2, (heads.size, 1)))
    joint = likely * mixed[row]
    total = joint.sum(1, keepdims=True)
    rest = np.maximum(total - joint, 1e-300)
    loss = np.add.reduceat(np.log(total / rest), heads, axis=0) + words * np.log(np.maximum(1 - mixed, 1e-300))
    kept = (loss > penalty * np.log(words + 1)) | (mixed == mixed.max(1, keepdims=True))
    mixed = np.where(kept, mixed, 0)
    shares[seen] = settle(mixed / mixed.sum(1, keepdims=True))
    return shares


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Languages of every text of ``docs`` (id, text).

    Returns id, lang (the language with the largest share), share (0 to 1),
    languages and shares (all that the text holds, largest first).  A text that
    is null, or has no letter, gets the language ``und`` with share 0.  One row
    per input row, repeated rows included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.names, UNKNOWN], dtype=object)
        for batch, texts in text_slices(batches):
            shares = mixtures(texts, shared.value)
            order = np.argsort(-shares, axis=1, kind="stable")
            ranked = np.take_along_axis(shares, order, 1)
            held = [o[r > 0] for o, r in zip(order, ranked)]
            best = [int(h[0]) if h.size else len(names) - 1 for h in held]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names[best], pa.string()), pa.array(np.minimum(ranked[:, 0], 1.0) if ranked.shape[1] else np.zeros(len(texts))),
                 pa.array([list(names[h]) for h in held], pa.list_(pa.string())), pa.array([r[r > 0] for r in ranked], pa.list_(pa.float64()))],
                names=["id", "lang", "share", "languages", "shares"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        identify, f"id {kind}, lang string, share double, languages array<string>, shares array<double>"
    )
