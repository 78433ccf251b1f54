"""Groups of documents whose texts are copies or nearly so.

Texts are bags of five-word shingles.  Weighted signatures are cut into bands,
and texts that share a band are compared exactly, each with one member of the
bucket at a time, so a bucket costs as many comparisons as it has members.
Further rounds compare members of those groups in a bucket that are not
connected yet, each group with a randomly drawn other one.  A bucket is tried
again as long as the last round changed a group in it.

Texts of buckets that still hold several groups are then compared completely:
two texts that are alike share one of their rarest shingles, so only texts that
meet in such a shingle, and have enough shingles left after it, are pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.components import connected_groups
from hoopcast.llm.darts import cell_keys, signatures
from hoopcast.llm.stored import broadcast_if_small, stored
from hoopcast.llm.words import Words, mix, ngram_keys, split_words, text_slices

SHINGLE = 5
TURNS = 4
DOUBT = 0.15
SLOT_BITS = 22
TILE = 1024
PAIRS_TOGETHER = 1 << 21
_ODD = np.uint64(0x8EBC6AF09C88C6E3)


def _shingles(words: Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of every shingle; a text of fewer words has one of all its words."""
    first, keys = ngram_keys(words, SHINGLE)
    owner = words.text[first]
    counts = np.bincount(words.text, minlength=texts)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if short.size:
        heads = np.searchsorted(words.text, short)
        whole = [mix(np.cumsum(mix(words.key[h : h + c] + np.arange(c, dtype=np.uint64)), dtype=np.uint64))[-1] for h, c in zip(heads, counts[short])]
        owner, keys = np.concatenate((owner, short)), np.concatenate((keys, np.array(whole, np.uint64)))
    return owner, keys


def _text_keys(words: Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit keys of each text's sequence of words."""
    heads = np.searchsorted(words.text, np.arange(texts + 1))
    place = (np.arange(words.key.size) - heads[words.text]).astype(np.uint64)
    sums = []
    for odd in (np.uint64(1), _ODD):
        total = np.zeros(words.key.size + 1, np.uint64)
        np.cumsum(mix(mix(words.key * odd) + place), out=total[1:])
        sums.append(total[heads[1:]] - total[heads[:-1]])
    return sums[0], sums[1]


def _sign(bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            words = split_words(texts)
            owner, keys = _shingles(words, len(texts))
            found = signatures(owner, keys, len(texts), bands * rows).reshape(len(texts), bands, rows)
            buckets = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(texts), bands))
            for i in range(rows):
                buckets = mix(buckets * _ODD + found[:, :, i])
            blank = np.bincount(words.text, minlength=len(texts)) == 0
            first, second = _text_keys(words, len(texts))
            ends = np.arange(0, buckets.size + 1, bands, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(first.view(np.int64), mask=blank), pa.array(second.view(np.int64), mask=blank),
                 pa.ListArray.from_arrays(ends, buckets.ravel().view(np.int64)), pa.array([(f.ravel() >> np.uint64(56)).astype(np.uint8).tobytes() for f in found])],
                names=["id", "key1", "key2", "buckets", "signature"],
            )

    return sign


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text as distinct numbers, a repeat counting as another one."""
    for batch, texts in text_slices(batches):
        owner, keys = _shingles(split_words(texts), len(texts))
        cells = (cell_keys(owner, keys) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        order = np.argsort(owner, kind="stable")
        ends = np.searchsorted(owner[order], np.arange(len(texts) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, cells[order])], names=["id", "cells"])


def _likely(least: float):
    """Pairs (a, b, from, to) whose signatures agree in at least a share ``least`` of their coordinates."""

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("left", "right"))
                yield batch.select(["a", "b", "from", "to"]).filter(pa.array((left == right).mean(1) >= least))

    return agree


def _alike(pairs: DataFrame, cells: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``pairs`` (a, b, ...) whose weighted Jaccard similarity is at least ``similarity``."""
    pairs = broadcast_if_small(stored(pairs, "pairs"))
    left = cells.join(pairs, cells.id == pairs.a).select(*pairs.columns, F.col("cells").alias("left"))
    right = cells.join(pairs, cells.id == pairs.b).select("a", "b", F.col("cells").alias("right"))
    both = left.join(right, ["a", "b"]).withColumn("total", F.size("left") + F.size("right"))
    sized = both.where(F.least(F.size("left"), F.size("right")) >= similarity * F.greatest(F.size("left"), F.size("right")))
    common = sized.withColumn("common", F.size(F.array_intersect("left", "right")))
    return common.where(F.col("common") >= similarity * (F.col("total") - F.col("common"))).select(*pairs.columns)


def _draw_pairs(named: DataFrame, turns: list[int], least: float) -> DataFrame:
    """Pair a member of every group in a bucket with one of another group there, once for each turn.

    In each turn the members and the group they all meet are drawn by hash; in
    turn 0 all meet the smallest id, often the text that the others were copied from.
    """
    drawn = named.withColumn("turn", F.explode(F.lit(turns)))
    one = F.struct(F.when(F.col("turn") > 0, F.xxhash64("text_id", "turn")).otherwise(F.col("text_id")).alias("at"), "text_id", "group", "signature")
    chosen = drawn.groupBy("bucket", "turn", "group").agg(F.min(one).alias("one"))
    heads = chosen.groupBy("bucket", "turn").agg(F.min("one").alias("head"))
    pairs = chosen.join(heads, ["bucket", "turn"]).where("group <> head.group").select(
        F.greatest("one.text_id", "head.text_id").alias("a"), F.least("one.text_id", "head.text_id").alias("b"),
        F.greatest("group", "head.group").alias("from"), F.least("group", "head.group").alias("to"),
        F.col("one.signature").alias("left"), F.col("head.signature").alias("right"),
    )
    return pairs.mapInArrow(_likely(least), "a bigint, b bigint, from bigint, to bigint").distinct()


def _slots(cells: np.ndarray) -> np.ndarray:
    return (cells.view(np.uint32) >> np.uint32(32 - SLOT_BITS)).astype(np.int64)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall into each slot of a table of fixed size."""
    total = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        total += np.bincount(_slots(batch.column("cells").flatten().to_numpy()), minlength=total.size)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])


def _rarest(counts, similarity: float):
    """The rarest shingles of each text, as many as it takes to share one with every text that is alike.

    ``left`` is the number of its shingles from there on, in an order that is
    the same for all texts.  Shingles that no other text holds are left out.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("cells")
            cells, size = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            owner, count = np.repeat(np.arange(size.size), size), counts.value[_slots(cells)]
            order = np.lexsort((cells, count, owner))
            at = np.arange(cells.size) - np.repeat(np.cumsum(size) - size, size)
            needed = np.ceil(similarity * size - 1e-9)
            kept = np.flatnonzero((at <= (size - needed)[owner]) & (count[order] > 1))
            row = owner[kept]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row)) for c in ("id", "group")), pa.array(cells[order][kept]),
                 pa.array(size[row].astype(np.int32)), pa.array((size[row] - at[kept]).astype(np.int32))],
                names=["id", "group", "cell", "size", "left"],
            )

    return pick


def _meet(similarity: float):
    """Pairs of texts of different groups in each tile that can still be alike."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("texts")
            ids, group, size, left, upper = (texts.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(5))
            row = np.repeat(np.arange(batch.num_rows), np.diff(texts.offsets.to_numpy()))
            same = batch.column("same").to_numpy(zero_copy_only=False)[row]
            ones, others = np.flatnonzero(upper), np.flatnonzero(~upper | same)
            first = np.searchsorted(row[others], row[ones])
            many = np.searchsorted(row[others], row[ones], side="right") - first
            cuts = np.flatnonzero(np.diff(np.cumsum(many) // PAIRS_TOGETHER)) + 1
            for some in np.split(np.arange(ones.size), cuts):
                turn = np.arange(many[some].sum()) - np.repeat(np.cumsum(many[some]) - many[some], many[some])
                a, b = np.repeat(ones[some], many[some]), others[np.repeat(first[some], many[some]) + turn]
                common = similarity / (1 + similarity) * (size[a] + size[b]) - 1e-9
                kept = (group[a] != group[b]) & (np.minimum(left[a], left[b]) >= common)
                a, b = a[kept], b[kept]
                pairs = [np.maximum(ids[a], ids[b]), np.minimum(ids[a], ids[b]), np.maximum(group[a], group[b]), np.minimum(group[a], group[b])]
                yield pa.RecordBatch.from_arrays([pa.array(p) for p in pairs], names=["a", "b", "from", "to"])

    return meet


def _pairs_left(texts: DataFrame, cells: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b, from, to) of ``texts`` (id, group) of different groups, with all that are alike among them.

    A shingle that many texts hold is cut into tiles of texts, so that its pairs spread over all tasks.
    """
    own = cells.join(broadcast_if_small(texts), "id").select("id", "group", "cells")
    slots = own.mapInArrow(_count_slots, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << SLOT_BITS, np.int64)
    table[slots.column("slot").to_numpy()] = slots.column("n").to_numpy()
    counts = texts.sparkSession.sparkContext.broadcast(table)
    rare = stored(own.mapInArrow(_rarest(counts, similarity), "id bigint, group bigint, cell int, size int, left int"), "rare_shingles")
    shared = rare.groupBy("cell").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    tiled = (
        rare.join(shared.select("cell", F.ceil(F.col("n") / TILE).cast("int").alias("tiles")), "cell")
        .withColumn("own", F.expr("cast(pmod(xxhash64(id), tiles) AS int)")).withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
    )
    tiles = tiled.groupBy("cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list(F.struct("id", "group", "size", "left", (F.col("own") <= F.col("other")).alias("upper"))).alias("texts")
    )
    return tiles.select((F.col("i") == F.col("j")).alias("same"), "texts").mapInArrow(_meet(similarity), "a bigint, b bigint, from bigint, to bigint").distinct()


def group_near_copies(docs: DataFrame, similarity: float = 0.8, bands: int = 24, rows: int = 4) -> DataFrame:
    """Put every document of ``docs`` (id bigint, text) into a group of near copies.

    Returns id and group, the smallest id of the group: one row per input row.
    Two texts are near copies when their bags of five-word shingles have a
    weighted Jaccard similarity of at least ``similarity``, and groups are
    closed under that relation.  Case and punctuation do not count.  A text
    without a word is in no one else's group; a row with a null id has a null
    group.  Rows that repeat an id are in the group of their smallest copy.

    At the defaults a pair of similarity 0.8 shares no band with a probability
    of 3 in a million.  All pairs that share one are settled exactly.
    """
    docs = docs.select("id", "text")
    signed = stored(docs.mapInArrow(_sign(bands, rows), "id bigint, key1 bigint, key2 bigint, buckets array<bigint>, signature binary"), "signatures")
    worded = signed.where("id IS NOT NULL AND key1 IS NOT NULL")
    texts = stored(worded.groupBy("key1", "key2").agg(F.min("id").alias("text_id"), F.first("buckets").alias("buckets"), F.first("signature").alias("signature")), "texts")
    members = texts.select("text_id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared.select("bucket"), "bucket"), "bucket_members")
    wanted = broadcast_if_small(stored(members.select(F.col("text_id").alias("id")).distinct(), "compared"))
    cells = stored(docs.join(wanted, "id", "left_semi").mapInArrow(_cells, "id bigint, cells array<int>"), "shingles")

    signed_members = members.join(texts.select("text_id", "signature"), "text_id")
    named = stored(signed_members.select("bucket", "text_id", "signature", F.col("text_id").alias("group")), "open_buckets")
    groups, turn = None, 0
    while True:
        turns = list(range(turn, turn + TURNS)) if turn else [0]
        turn += len(turns)
        found = stored(_alike(_draw_pairs(named, turns, similarity - DOUBT), cells, similarity), "near_pairs")
        if groups is not None and found.isEmpty():
            break
        links = found.select(F.col("from").alias("a"), F.col("to").alias("b"))
        first = groups is None
        groups = connected_groups(links if first else links.unionByName(groups.toDF("a", "b")))
        renamed = named.join(groups.toDF("old", "new"), F.col("group") == F.col("old"), "left").select(
            "bucket", "text_id", "signature", F.coalesce("new", "group").alias("group"), (F.col("new").isNotNull() | F.lit(first)).alias("changed")
        )
        left = renamed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max("changed").alias("again"))
        named = stored(renamed.drop("changed").join(left.where("low < high AND again").select("bucket"), "bucket"), "open_buckets")

    named = members.join(groups.withColumnRenamed("id", "text_id"), "text_id", "left").select("bucket", "text_id", F.coalesce("group", "text_id").alias("group"))
    several = named.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    unsettled = stored(named.join(several, "bucket").select(F.col("text_id").alias("id"), "group").distinct(), "unsettled_texts")
    if not unsettled.isEmpty():
        found = _alike(_pairs_left(unsettled, cells, similarity), cells, similarity)
        groups = connected_groups(found.select(F.col("from").alias("a"), F.col("to").alias("b")).unionByName(groups.toDF("a", "b")))

    copies = texts.select("key1", "key2", "text_id").join(groups.withColumnRenamed("id", "text_id"), "text_id", "left")
    named = copies.select("key1", "key2", F.coalesce("group", "text_id").alias("group"))
    return signed.select("id", "key1", "key2").join(named, ["key1", "key2"], "left").select(
        "id", F.when(F.col("id").isNotNull(), F.coalesce("group", "id")).alias("group")
    )
