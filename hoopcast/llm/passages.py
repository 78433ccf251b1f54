"""Find passages that documents repeat from one another, also when they were edited.

Every document is sampled at word n-grams that are the lowest in their
neighbourhood, so two copies of a passage are sampled at the same places.  Each
sampled n-gram links its document to the first one that holds it, which takes
as many links as there are samples.  Where neighbouring n-grams lead to different
documents, each run of them also links to the first document that holds the
whole run, so that a passage is found though parts of it stood elsewhere before.
Links between two documents that keep
their order form a chain; a chain is worth the words it covers less the words
it skips, and each link joins the best of the chains that end shortly before it.
The words between and around the links of a chain are then aligned.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.alignment import local_scores, pad
from hoopcast.llm.stored import stored
from hoopcast.llm.words import mix, ngram_keys, split_words, text_slices

SEED = 6
WINDOW = 12
MARGIN = 24
LONGEST_GAP = 64
SKIP_COST = 0.25
SHORTEST = 40
RUN = 24
TOGETHER = 512
CHAIN = ("start", "stop", "other_start", "other_stop", "exact")
PART = ("kind", "at", "size", "other_at", "other_size")


def sampled_ngrams(keys: np.ndarray, window: int) -> np.ndarray:
    """Indices of the keys that are the lowest of some ``window`` neighbours."""
    if keys.size <= window:
        return np.array([keys.argmin()]) if keys.size else np.zeros(0, np.int64)
    low = np.lib.stride_tricks.sliding_window_view(keys, window)
    return np.unique(low.argmin(1) + np.arange(low.shape[0]))


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sampled n-grams of every document and their places."""
    for batch, texts in text_slices(batches):
        words = split_words(texts)
        first, grams = ngram_keys(words, SEED)
        if not first.size:
            continue
        picked = sampled_ngrams(grams, WINDOW)
        row, gram = words.text[first[picked]], grams[picked]
        place = first[picked] - np.searchsorted(words.text, np.arange(len(texts)))[row]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(row)), pa.array(gram.view(np.int64)), pa.array(place.astype(np.int32))],
            names=["id", "gram", "place"],
        )


def mixed_runs(place: np.ndarray, gram: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first index, last index, key) of the runs of neighbouring samples that lead to several documents.

    A run starts at each sample and covers at least ``RUN`` words; its key tells
    its n-grams and their distances.
    """
    last = np.searchsorted(place, place + RUN - SEED)
    first = np.flatnonzero(last < place.size)
    last = last[first]
    broken = np.cumsum(np.append(0, np.diff(place) > SEED + WINDOW))
    turns = np.cumsum(np.append(0, other[1:] != other[:-1]))
    kept = (broken[last] == broken[first]) & (turns[last] > turns[first])
    first, last = first[kept], last[kept]
    keys = np.zeros(first.size, np.uint64)
    for step in range(int((last - first).max(initial=-1)) + 1):
        inside = np.flatnonzero(first + step <= last)
        at = first[inside] + step
        keys[inside] = mix(keys[inside] + gram[at].view(np.uint64) + (place[at] - place[first[inside]]).astype(np.uint64))
    return first, last, keys


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mixed runs of every document, from its shared samples in order."""
    for batch in batches:
        samples = batch.column("samples")
        ends = samples.offsets.to_numpy()
        place, gram, other = (samples.values.field(i).to_numpy() for i in range(3))
        place = place.astype(np.int64)
        found = [mixed_runs(place[a:b], gram[a:b], other[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        row = np.repeat(np.arange(len(found)), [f[0].size for f in found])
        if row.size:
            first, last = (np.concatenate([f[i] + a for f, a in zip(found, ends)]) for i in (0, 1))
            keys = np.concatenate([f[2] for f in found]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(keys), pa.array(place[first].astype(np.int32)), pa.array((place[last] - place[first]).astype(np.int32))],
                names=["id", "run", "place", "span"],
            )


def _run_links(places: DataFrame) -> DataFrame:
    """Links (id, other, place, other_place) of every mixed run to the first document that holds it."""
    samples = places.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("place", "gram", "other"))).alias("samples"))
    several = samples.where("exists(samples, s -> s.other <> samples[0].other)")
    runs = stored(several.mapInArrow(_runs, "id bigint, run bigint, place int, span int"), "mixed_runs")
    first = runs.groupBy("run").agg(F.min(F.struct("id", "place")).alias("first"), F.max("id").alias("last")).where("first.id < last")
    links = runs.join(first.select("run", "first"), "run").where("id > first.id")
    step = F.explode(F.array_distinct(F.concat(F.sequence(F.lit(0), F.col("span"), F.lit(WINDOW)), F.array("span")))).alias("step")
    links = links.select("id", F.col("first.id").alias("other"), "place", F.col("first.place").alias("other_place"), step)
    return links.select("id", "other", F.expr("place + step").alias("place"), F.expr("other_place + step").alias("other_place"))


class Chain(NamedTuple):
    """Words covered in a document and in the other one, and the stretches between its segments."""

    start: int
    stop: int
    other_start: int
    other_stop: int
    exact: int
    gaps: list[tuple[int, int, int, int]]


def best_chains(place: np.ndarray, other: np.ndarray) -> list[Chain]:
    """Chains of links that keep their order in both documents.

    Links that continue one another at the same distance count as one segment.
    A segment joins the chain that gains most after paying for the words
    skipped, among those that end at most ``LONGEST_GAP`` words before it in
    both documents.  For each place in the other document where chains end, a
    queue holds those that can still be the best, the best one first.
    """
    order = np.lexsort((other, place))
    place, other = place[order], other[order]
    apart = np.ones(place.size, bool)
    apart[1:] = (place[1:] - other[1:] != place[:-1] - other[:-1]) | (place[1:] - place[:-1] > SEED + WINDOW)
    heads = np.flatnonzero(apart)
    tails = np.append(heads[1:], place.size) - 1
    starts, stops, firsts, lasts = (x.tolist() for x in (place[heads], place[tails] + SEED, other[heads], other[tails] + SEED))
    ends = sorted(set(lasts))
    queues: dict[int, deque[tuple[float, int]]] = {end: deque() for end in ends}
    since = np.searchsorted(ends, np.array(firsts) - LONGEST_GAP).tolist()
    reach = np.searchsorted(ends, np.array(firsts) + SEED - 1, side="right").tolist()
    by_stop = iter(sorted(range(len(starts)), key=stops.__getitem__))
    ready = next(by_stop)
    score, before = [0.0] * len(starts), [-1] * len(starts)
    for i in range(len(starts)):
        while ready is not None and stops[ready] < starts[i] + SEED:
            entry, queue = (score[ready] + SKIP_COST * (stops[ready] + lasts[ready]), ready), queues[lasts[ready]]
            while queue and queue[-1] <= entry:
                queue.pop()
            queue.append(entry)
            ready = next(by_stop, None)
        best = (-np.inf, -1)
        for end in ends[since[i] : reach[i]]:
            queue = queues[end]
            while queue and stops[queue[0][1]] < starts[i] - LONGEST_GAP:
                queue.popleft()
            if queue:
                best = max(best, queue[0])
        gain = best[0] - SKIP_COST * (starts[i] + firsts[i])
        score[i] = stops[i] - starts[i] + max(gain, 0.0)
        before[i] = best[1] if gain > 0 else -1
    chains, used = [], set()
    for i in sorted(range(len(starts)), key=score.__getitem__, reverse=True):
        if i in used:
            continue
        first, exact, gaps = i, stops[i] - starts[i], []
        used.add(i)
        while before[first] >= 0 and before[first] not in used:
            last, first = first, before[first]
            used.add(first)
            exact += stops[first] - starts[first] - max(0, stops[first] - starts[last])
            gap = (stops[first], starts[last] - stops[first], lasts[first], firsts[last] - lasts[first])
            if gap[1] > 0 and gap[3] > 0:
                gaps.append(gap)
        chains.append(Chain(starts[first], stops[i], firsts[first], lasts[i], exact, gaps))
    return chains


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of each pair of documents, with the stretches to align: before, after and between."""
    for batch in batches:
        links = batch.column("links")
        ends = links.offsets.to_numpy()
        place, other = (links.values.field(i).to_numpy() for i in (0, 1))
        rows, found = [], []
        for row in range(batch.num_rows):
            for chain in best_chains(place[ends[row] : ends[row + 1]], other[ends[row] : ends[row + 1]]):
                if chain.stop - chain.start + 2 * MARGIN < SHORTEST:
                    continue
                room, other_room = min(MARGIN, chain.start), min(MARGIN, chain.other_start)
                parts = [(0, chain.start - room, room, chain.other_start - other_room, other_room), (2, chain.stop, MARGIN, chain.other_stop, MARGIN)]
                rows.append(row)
                found.append((*chain[:5], [dict(zip(PART, part)) for part in parts + [(1, *gap) for gap in chain.gaps]]))
        if rows:
            own = batch.select(["id", "other"]).take(pa.array(rows))
            numbers = [pa.array(c, pa.int32()) for c in list(zip(*found))[:5]]
            parts = pa.array([f[5] for f in found], pa.list_(pa.struct([(name, pa.int32()) for name in PART])))
            yield pa.RecordBatch.from_arrays([*own.columns, *numbers, parts], names=["id", "other", *CHAIN, "parts"])


def _word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two bytes for each word of every document."""
    for batch, texts in text_slices(batches):
        words = split_words(texts)
        ends = np.searchsorted(words.text, np.arange(len(texts) + 1))
        short = (words.key >> np.uint64(48)).astype("<u2")
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([short[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())], names=["id", "words"]
        )


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words gained by each stretch: how far a chain goes on at its ends, what is alike in its gaps."""
    for batch in batches:
        kind = batch.column("kind").to_numpy()
        left, right = ([np.frombuffer(w, "<u2").astype(np.uint32) + 2 for w in batch.column(c).to_pylist()] for c in ("left", "right"))
        gained = np.zeros(len(kind))
        between = np.flatnonzero(kind == 1)
        for at in range(0, between.size, TOGETHER):
            some = between[at : at + TOGETHER]
            gained[some] = local_scores([left[i] for i in some], [right[i] for i in some])
        for before in (True, False):
            some = np.flatnonzero(kind == (0 if before else 2))
            turn = -1 if before else 1
            same = pad([left[i][::turn] for i in some], 0)[:, :MARGIN], pad([right[i][::turn] for i in some], 1)[:, :MARGIN]
            width = min(same[0].shape[1], same[1].shape[1]) if some.size else 0
            if width:
                total = np.cumsum(np.where(same[0][:, :width] == same[1][:, :width], 1, -1), axis=1)
                gained[some] = np.where(total.max(1) > 0, total.argmax(1) + 1, 0)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "other", *CHAIN, "kind")), pa.array(gained)], names=["id", "other", *CHAIN, "kind", "gained"]
        )


def repeated_passages(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Passages of ``docs`` (id bigint, text) that an earlier document, by id, holds too.

    Returns id, start, stop, other, other_start, other_stop and matched: the
    words ``start`` to ``stop`` of document ``id`` repeat words of document
    ``other``, with ``matched`` of them alike, at least ``shortest``.  The
    document with the smallest id that holds a passage is not reported for it,
    so cutting every reported passage leaves one copy.  Case and punctuation do
    not count.  Passages repeated within one document, null and empty texts and
    rows with a null id are not reported; repeated rows count as one document.

    Two copies of a passage are linked wherever 17 words in a row are alike,
    and often where fewer are.
    """
    docs = docs.select("id", "text").where("id IS NOT NULL AND text IS NOT NULL")
    samples = docs.mapInArrow(_samples, "id bigint, gram bigint, place int")
    shared = samples.groupBy("gram").agg(F.min("id").alias("other"), F.max("id").alias("last")).where("other < last").drop("last")
    shared = stored(shared, "shared_ngrams")
    places = stored(samples.join(shared, "gram"), "shared_samples")
    firsts = stored(places.where("id = other").groupBy("gram").agg(F.min("place").alias("other_place")), "first_places")
    links = places.where("id > other").join(firsts, "gram").select("id", "other", "place", "other_place")
    links = links.unionByName(_run_links(places)).groupBy("id", "other").agg(
        F.collect_set(F.struct("place", "other_place")).alias("links")
    )
    numbers = ", ".join(f"{c} int" for c in CHAIN)
    parts = f"array<struct<{', '.join(f'{c}: int' for c in PART)}>>"
    chains = stored(links.where(F.size("links") > 1).mapInArrow(_chain, f"id bigint, other bigint, {numbers}, parts {parts}"), "chains")
    stretches = chains.select("id", "other", *CHAIN, F.inline("parts"))
    words = docs.mapInArrow(_word_keys, "id bigint, words binary")
    if not docs.groupBy("id").count().where("count > 1").isEmpty():
        words = stored(words.dropDuplicates(["id"]), "words")
    own = stretches.join(words, "id").withColumn("left", F.expr("substring(words, 2 * at + 1, 2 * size)")).drop("words")
    both = own.join(words.withColumnRenamed("id", "other"), "other").withColumn(
        "right", F.expr("substring(words, 2 * other_at + 1, 2 * other_size)")
    )
    aligned = both.select("id", "other", *CHAIN, "kind", "left", "right").mapInArrow(
        _align, f"id bigint, other bigint, {numbers}, kind int, gained double"
    )
    gained = [F.sum(F.when(F.col("kind") == i, F.col("gained")).otherwise(0)).cast("int").alias(n) for i, n in enumerate(("before", "between", "after"))]
    whole = aligned.groupBy("id", "other", *CHAIN).agg(*gained)
    return whole.select(
        "id", F.expr("start - before AS start"), F.expr("stop + after AS stop"), "other",
        F.expr("other_start - before AS other_start"), F.expr("other_stop + after AS other_stop"),
        F.expr("exact + before + between + after AS matched"),
    ).where(F.col("matched") >= shortest)
