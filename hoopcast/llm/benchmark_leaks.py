"""Find passages of test items in documents, also when they were edited.

Test items and documents are compared by word n-grams first: a passage of a
document that shares an n-gram with an item, however common, is aligned with it
word by word, unless it holds too few of the item's words to reach the score
asked for.  The score is the share of the item's words that the alignment finds
again, less its changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.alignment import local_scores
from hoopcast.llm.stored import broadcast_if_small, stored
from hoopcast.llm.words import ngram_keys, split_words, text_slices

SEED = 4
PART = 64
PASSAGE = 192
STRIDE = 96
FILTER_BITS = 22
MARKS = 4096
TOGETHER = 512


def _short(keys: np.ndarray) -> np.ndarray:
    """32-bit word keys; 0 and 1 are left for padding."""
    return np.maximum((keys >> np.uint64(32)).astype(np.uint32), np.uint32(2))


def _item_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Items cut into parts of at most ``PART`` words, each with its n-grams."""
    for batch, texts in text_slices(batches):
        ids = batch.column("item_id").to_pylist()
        rows = []
        for item, text in zip(ids, texts):
            words = split_words([text])
            if words.key.size < SEED:
                continue
            first, grams = ngram_keys(words, SEED)
            for part, span in enumerate(np.array_split(np.arange(words.key.size), -(-words.key.size // PART))):
                own = np.unique(grams[(first >= span[0]) & (first <= span[-1])]).view(np.int64)
                rows.append((item, part, len(span), _short(words.key[span]).tobytes(), own))
        if rows:
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field("item_id").type), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32()),
                 pa.array(columns[3], pa.binary()), pa.array(columns[4], pa.list_(pa.int64()))],
                names=["item_id", "part", "size", "item_words", "grams"],
            )


def _passages(known):
    """Overlapping passages of the documents that hold an n-gram in the broadcast filter ``known``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            words = split_words(texts)
            first, grams = ngram_keys(words, SEED)
            hit = np.flatnonzero(known.value[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
            if not hit.size:
                continue
            heads = np.searchsorted(words.text, np.arange(len(texts) + 1))
            text = words.text[first[hit]]
            place = first[hit] - heads[text]
            found: dict[tuple[int, int], list[int]] = {}
            for row, at, gram in zip(text.tolist(), place.tolist(), grams[hit].view(np.int64).tolist()):
                for passage in range(max(0, (at - PASSAGE + SEED - 1) // STRIDE + 1), at // STRIDE + 1):
                    found.setdefault((row, passage), []).append(gram)
            short = _short(words.key)
            spans = [(heads[r] + p * STRIDE, min(heads[r] + p * STRIDE + PASSAGE, heads[r + 1])) for r, p in found]
            rows = pa.array([r for r, _ in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), pa.array([words.start[a] for a, _ in spans], pa.int32()), pa.array([words.stop[b - 1] for _, b in spans], pa.int32()),
                 pa.array([short[a:b].tobytes() for a, b in spans], pa.binary()), pa.array([sorted(set(g)) for g in found.values()], pa.list_(pa.int64()))],
                names=["id", "start", "stop", "words", "grams"],
            )

    return scan


def words_found(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """At least as many words of each ``left`` as stand anywhere in its ``right``; no alignment scores more."""
    marked = np.zeros((len(right), MARKS), bool)
    marked[np.repeat(np.arange(len(right)), [len(w) for w in right]), np.concatenate(right) % MARKS] = True
    owner = np.repeat(np.arange(len(left)), [len(w) for w in left])
    return np.bincount(owner[marked[owner, np.concatenate(left) % MARKS]], minlength=len(left))


def _align(least: float):
    """Scores of the pairs that reach ``least``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(at, TOGETHER)
                left, right = ([np.frombuffer(w, np.uint32) for w in batch.column(c).to_pylist()] for c in ("item_words", "words"))
                size = np.array([len(w) for w in left])
                able = np.flatnonzero(words_found(left, right) >= least * size - 1e-9)
                scores = local_scores([left[i] for i in able], [right[i] for i in able]) / size[able]
                own = batch.select(["id", "item_id", "start", "stop"]).take(pa.array(able))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(scores)], names=["id", "item_id", "start", "stop", "score"])

    return align


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents of ``docs`` (id, text) that hold a test item of ``items`` (item_id, text).

    Returns id, item_id, score and the character span (start, stop) of the
    passage that holds the best alignment: one row for each document and item
    with a score of at least ``least``.  A long item counts as found when one
    of its parts of up to 64 words is.  Case and punctuation do not count.
    Null texts, and items of fewer than four words, are never found; repeated
    rows are reported once.

    The filter over the items' n-grams has a fixed size whatever their number;
    what passes it by chance falls out in the join.
    """
    id_type, item_type = (f.schema[c].dataType.simpleString() for f, c in ((docs, "id"), (items, "item_id")))
    parts = stored(
        items.select("item_id", "text").mapInArrow(_item_parts, f"item_id {item_type}, part int, size int, item_words binary, grams array<bigint>"),
        "item_parts",
    )
    grams = parts.select("item_id", "part", F.explode("grams").alias("gram"))
    slots = grams.select(F.shiftrightunsigned("gram", 64 - FILTER_BITS).alias("slot")).distinct().toArrow()
    table = np.zeros(1 << FILTER_BITS, bool)
    table[slots.column("slot").to_numpy()] = True
    known = docs.sparkSession.sparkContext.broadcast(table)
    passages = stored(
        docs.select("id", "text").mapInArrow(_passages(known), f"id {id_type}, start int, stop int, words binary, grams array<bigint>"),
        "passages",
    )
    hits = passages.select("id", "start", F.explode("grams").alias("gram"))
    pairs = hits.join(grams, "gram").select("id", "start", "item_id", "part").distinct()
    words = broadcast_if_small(parts.drop("grams", "size"), 50_000)
    joined = pairs.join(passages.drop("grams"), ["id", "start"]).join(words, ["item_id", "part"])
    scored = joined.mapInArrow(_align(least), f"id {id_type}, item_id {item_type}, start int, stop int, score double").where(F.col("score") >= least)
    best = scored.groupBy("id", "item_id").agg(F.max(F.struct("score", -F.col("start"), "stop")).alias("best"))
    return best.select("id", "item_id", "best.score", (-F.col("best.col2")).alias("start"), "best.stop")
