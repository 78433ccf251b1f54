"""Score texts by the labelled examples nearest to them.

Texts are vectors of weighted terms: words, and the first letters of longer
words, that occur more often in toxic examples than chance allows.  The nearest
examples by cosine are found exactly in an inverted index that is cut into
blocks: the largest weight of each term in a block bounds every score there, so
most blocks are never opened.  The neighbours vote, nearer ones with more weight.

A text without any such term is compared over all of its words, with the
examples that have none either: those with a cosine of at least ``ALIKE`` vote.
So a copy of an example is judged like it, whatever its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.stored import stored
from hoopcast.llm.words import mix, split_words, text_slices

STEMS = (6, 8)
BLOCK = 64
NEIGHBOURS = 8
DOUBT = 0.25
ALIKE = 0.5


class PlainExamples(NamedTuple):
    """Index over all words of the examples without telling terms.

    The postings of ``terms[t]`` (sorted keys) are ``row``, a place in the list of
    all ``examples``, and ``weight`` from ``edge[t]`` to ``edge[t + 1]``.  ``unseen`` is
    the rarity of a term that no example holds.
    """

    terms: np.ndarray
    rarity: np.ndarray
    unseen: float
    examples: int
    edge: np.ndarray
    row: np.ndarray
    weight: np.ndarray


class Examples(NamedTuple):
    """Index of labelled examples.

    ``terms`` (sorted keys) have weights ``rarity``; the postings of term ``t`` in
    block ``b`` are ``row`` and ``weight`` from ``edge[t, b]`` to ``edge[t, b + 1]``,
    with ``top[t, b]`` the largest weight.  ``votes`` holds what each example
    counts for, so that both labels weigh as much as among all labelled texts.
    ``none`` is the score of a text without any term.
    """

    terms: np.ndarray
    rarity: np.ndarray
    row: np.ndarray
    weight: np.ndarray
    edge: np.ndarray
    top: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray
    none: float
    plain: PlainExamples


def text_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of every word and of the stems of longer words, repeats included."""
    words = split_words(texts, STEMS)
    size = words.stop - words.start
    owners, keys = [words.text], [words.key]
    for length, stem in zip(STEMS, words.stems):
        longer = size > length
        owners.append(words.text[longer])
        keys.append(mix(stem[longer] + np.uint64(length)))
    return np.concatenate(owners), np.concatenate(keys)


def _vectors(owner: np.ndarray, keys: np.ndarray, texts: int, terms: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit TF-IDF vectors of the ``text_terms`` of some texts: (text, term, weight), ordered by text and term."""
    at = np.minimum(np.searchsorted(terms, keys), max(terms.size - 1, 0))
    hit = np.flatnonzero(terms[at] == keys) if terms.size else np.zeros(0, np.int64)
    pairs, counts = np.unique(owner[hit] * max(terms.size, 1) + at[hit], return_counts=True)
    text, term = pairs // max(terms.size, 1), pairs % max(terms.size, 1)
    weight = (1 + np.log(counts)) * rarity[term]
    length = np.sqrt(np.bincount(text, weight**2, texts))
    return text, term, weight / length[text] if text.size else weight


def nearest_examples(index: Examples, term: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` examples of highest cosine with one vector, best first, and their cosines (above 0)."""
    bound = weight @ index.top[term]
    rows, scores, least = np.zeros(0, np.int64), np.zeros(0), 0.0
    for block in np.argsort(-bound, kind="stable"):
        if bound[block] <= 0 or bound[block] < least - 1e-9:
            break
        found = np.zeros(BLOCK)
        for t, w in zip(term, weight):
            part = slice(index.edge[t, block], index.edge[t, block + 1])
            found[index.row[part] - block * BLOCK] += w * index.weight[part]
        own = np.flatnonzero(found > 0)
        rows, scores = np.concatenate((rows, own + block * BLOCK)), np.concatenate((scores, found[own]))
        order = np.lexsort((rows, -np.round(scores, 9)))[:k]
        rows, scores = rows[order], scores[order]
        least = scores[-1] if scores.size == k else 0.0
    return rows, scores


def index_words(ends: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> PlainExamples:
    """Index examples over all their terms: number ``i`` holds ``keys[ends[i] : ends[i + 1]]``, each as often as ``counts`` says."""
    examples = ends.size - 1
    owner = np.repeat(np.arange(examples), np.diff(ends))
    terms, term, held = np.unique(keys, return_inverse=True, return_counts=True)
    rarity = np.log((1 + examples) / held)
    weight = (1 + np.log(counts)) * rarity[term]
    length = np.sqrt(np.bincount(owner, weight**2, examples))
    order = np.argsort(term, kind="stable")
    return PlainExamples(terms, rarity, float(np.log(1 + examples)), examples, np.append(0, np.cumsum(held)), owner[order], (weight / length[owner])[order])


def alike_examples(index: PlainExamples, keys: np.ndarray, counts: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` examples of highest cosine, at least ``ALIKE``, with a text of distinct ``keys``; best first, and their cosines.

    The commonest terms are left for later: as long as their part of the vector
    is short, no example can come near by them alone.
    """
    nobody = np.zeros(0, np.int64), np.zeros(0)
    if not index.terms.size or not keys.size:
        return nobody
    at = np.minimum(np.searchsorted(index.terms, keys), index.terms.size - 1)
    seen = index.terms[at] == keys
    weight = (1 + np.log(counts)) * np.where(seen, index.rarity[at], index.unseen)
    weight /= np.sqrt((weight**2).sum())
    at, weight = at[seen], weight[seen]
    if (weight**2).sum() < ALIKE**2 - 1e-9:
        return nobody
    size = index.edge[at + 1] - index.edge[at]
    order = np.argsort(-size, kind="stable")
    at, weight, size = at[order], weight[order], size[order]
    later = int(np.searchsorted(np.cumsum(weight**2), (ALIKE / 2) ** 2))
    rest = np.sqrt((weight[:later] ** 2).sum())

    def products(part: slice) -> np.ndarray:
        places = np.repeat(index.edge[at[part]] - np.cumsum(size[part]) + size[part], size[part]) + np.arange(size[part].sum())
        return np.bincount(index.row[places], np.repeat(weight[part], size[part]) * index.weight[places], index.examples)

    found = products(slice(later, None))
    if found.max() + rest < ALIKE - 1e-9:
        return nobody
    found += products(slice(0, later))
    rows = np.flatnonzero(found >= ALIKE - 1e-9)
    rows = rows[np.lexsort((rows, -np.round(found[rows], 9)))][:k]
    return rows, found[rows]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches):
        owner, keys = text_terms(texts)
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        order = np.lexsort((keys, owner))
        owner, keys = owner[order], keys[order]
        new = np.ones(keys.size, bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[new].view(np.int64)), pa.array(toxic[owner[new]].astype(np.int64))], names=["term", "toxic"]
        )


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each list begins and the last one ends."""
    sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(c.offsets.to_numpy()) for c in lists.chunks)])
    values = [c.flatten().to_numpy() for c in lists.chunks]
    return np.concatenate(values) if values else np.zeros(0, np.int64), np.append(0, np.cumsum(sizes)).astype(np.int64)


def _each_text(owner: np.ndarray, keys: np.ndarray, texts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct terms of each text and how often it holds them."""
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(texts + 1))
    for a, b in zip(ends[:-1], ends[1:]):
        yield np.unique(keys[order[a:b]], return_counts=True)


def fit_examples(docs: DataFrame, labels: DataFrame, examples: int = 4096, terms: int = 4096, surprise: float = 7.0) -> Examples:
    """Index up to ``examples`` texts of ``docs`` (id bigint, text) for either value of ``labels`` (id, toxic 0 or 1).

    Both samples are the labels with the smallest hash of their id.  Of their
    terms, those are kept whose share among toxic texts exceeds their share
    among the others by more than ``surprise`` standard errors, at most
    ``terms`` of them.  Rows with a null id, text or label are left out.
    """
    known = labels.select("id", F.col("toxic").cast("int").alias("toxic")).dropna()
    totals = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    drawn = [known.where(F.col("toxic") == y).dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(examples) for y in (0, 1)]
    chosen = stored(docs.select("id", "text").dropna().join(F.broadcast(drawn[0].unionByName(drawn[1])), "id"), "examples")
    sizes = {r["toxic"]: r["n"] for r in chosen.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
    counts = chosen.mapInArrow(_count_terms, "term bigint, toxic bigint").groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    share = F.col("n") / (toxic + clean)
    error = F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    excess = (F.col("bad") / toxic - (F.col("n") - F.col("bad")) / clean) / error
    kept = counts.where("bad > 1").withColumn("excess", excess).where(F.col("excess") > surprise)
    table = kept.orderBy(F.desc("excess"), "term").limit(terms).select("term", "n").toArrow()
    keys = table.column("term").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    rarity = np.log((1 + toxic + clean) / table.column("n").to_numpy()[order])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            owner, held = text_terms(texts)
            text, term, weight = _vectors(owner, held, len(texts), keys, rarity)
            ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
            words = [words if a == b else ([], []) for a, b, words in zip(ends[:-1], ends[1:], _each_text(owner, held, len(texts)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("toxic"), pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))), pa.ListArray.from_arrays(ends, pa.array(weight)),
                 pa.array([np.asarray(w[0], np.uint64).view(np.int64) for w in words], pa.list_(pa.int64())), pa.array([np.asarray(w[1], np.int32) for w in words], pa.list_(pa.int32()))],
                names=["id", "toxic", "term", "weight", "words", "counts"],
            )

    rows = chosen.mapInArrow(
        vectors, "id bigint, toxic int, term array<int>, weight array<double>, words array<bigint>, counts array<int>"
    ).orderBy("term", "id").toArrow().combine_chunks()
    labels = rows.column("toxic").to_numpy()
    votes = np.where(labels == 1, totals.get(1, 0) / toxic, totals.get(0, 0) / clean)
    held = np.array([len(t) for t in rows.column("term").to_pylist()], np.int64)
    bare = held == 0
    none = (votes[bare & (labels == 1)].sum() + DOUBT) / (votes[bare].sum() + 4 * DOUBT)
    row = np.repeat(np.arange(held.size), held)
    term = np.concatenate([np.zeros(0, np.int64), *(np.array(t, np.int64) for t in rows.column("term").to_pylist())]).astype(np.int64)
    weight = np.concatenate([np.zeros(0), *(np.array(w, float) for w in rows.column("weight").to_pylist())])
    order = np.lexsort((row, term))
    row, term, weight = row[order], term[order], weight[order]
    blocks = -(-max(held.size, 1) // BLOCK)
    place = term * blocks + row // BLOCK
    edge = np.searchsorted(place, np.arange(keys.size * blocks + 1))
    top = np.zeros(keys.size * blocks)
    np.maximum.at(top, place, weight)
    edges = np.stack([edge[t * blocks : (t + 1) * blocks + 1] for t in range(keys.size)]) if keys.size else np.zeros((0, blocks + 1), np.int64)
    words, counts = (_flat(rows.column(name)) for name in ("words", "counts"))
    plain = index_words(words[1], words[0].view(np.uint64), counts[0])
    return Examples(keys, rarity, row, weight, edges, top.reshape(keys.size, blocks), rows.column("id").to_numpy(), labels, votes, float(none), plain)


def score_toxicity(docs: DataFrame, index: Examples) -> DataFrame:
    """Score every text of ``docs`` (id bigint, text) by its nearest examples.

    Returns id, score (0 to 1) and evidence, the ids of the nearest examples:
    one row per input row.  A text without any telling term that is like no
    example either, a null or empty one too, has the share of toxic texts among
    the examples without such terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        known: dict[bytes, tuple[float, list[int]]] = {}
        for batch, texts in text_slices(batches):
            owner, keys = text_terms(texts)
            text, term, weight = _vectors(owner, keys, len(texts), index.terms, index.rarity)
            ends = np.searchsorted(text, np.arange(len(texts) + 1))
            scores, evidence = [], []
            for a, b, (words, counts) in zip(ends[:-1], ends[1:], _each_text(owner, keys, len(texts))):
                name = term[a:b].tobytes() + weight[a:b].tobytes() if a < b else words.tobytes() + counts.tobytes()
                result = known.get(name)
                if result is None:
                    rows, near = nearest_examples(index, term[a:b], weight[a:b]) if a < b else alike_examples(index.plain, words, counts)
                    pull = near * index.votes[rows]
                    share = (pull[index.toxic[rows] == 1].sum() + DOUBT * index.none) / (pull.sum() + DOUBT)
                    result = float(share), index.ids[rows].tolist()
                    if len(known) < 1 << 14:
                        known[name] = result
                scores.append(result[0])
                evidence.append(result[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], names=["id", "score", "evidence"]
            )

    return docs.select("id", "text").mapInArrow(score, "id bigint, score double, evidence array<bigint>")
