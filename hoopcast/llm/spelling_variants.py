"""Group the spelling variants of a vocabulary: words one edit apart, followed to their commonest form.

Two words within one edit share the first half of either word or what follows
it.  Words are therefore dealt by both halves, and each task gets sorted lists
of words that begin alike (or, read backwards, end alike).  In a sorted list,
words that share a prefix stand side by side, as the lengths of the prefixes
common to neighbours tell.  One row of the edit matrix, cut to the three
diagonals that one edit can reach, serves all words below a prefix, and once
the row exceeds one edit the whole stretch is skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.stored import broadcast_if_small, stored
from hoopcast.llm.words import codes, text_slices

# Runs of Latin letters, U+00C0 to U+00FF included, as UTF-8 bytes.
RUN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")

HELD_WORDS = 300_000
CHUNK = 1 << 16
GROUP_ROWS = 1 << 16


def count_words(docs: DataFrame, letters: int = 7, least: int = 2) -> DataFrame:
    """Words (word, n) of at least ``letters`` letters that occur ``least`` times or more in ``docs`` (text).

    A word is a longest run of letters A to Z and U+00C0 to U+00FF; only A to Z
    are put in lower case.  Each task adds up its own words first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def batch() -> pa.RecordBatch:
            words = {word: n for word, n in held.items() if len(word) >= letters and len(word.decode()) >= letters}
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.binary()).cast(pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

        for _, texts in text_slices(batches):
            held.update(RUN.findall("\n".join(texts).encode().lower()))
            if len(held) > HELD_WORDS:
                yield batch()
        yield batch()

    counted = docs.select("text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def common_prefixes(letters: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For every word, how many letters it shares with the word before it (0 for the first)."""
    shared = np.zeros(length.size, np.int64)
    same, depth = np.arange(1, length.size), 0
    while same.size:
        same = same[np.minimum(length[same], length[same - 1]) > depth]
        same = same[letters[start[same] + depth] == letters[start[same - 1] + depth]]
        depth += 1
        shared[same] = depth
    return shared


def one_edit_apart(words: list[str], half: np.ndarray, group: np.ndarray, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking word, other word) of one group that are exactly one edit apart, by their places.

    ``words`` are sorted within each group, whose words all share their first
    ``half`` letters; ``group`` never falls, and ``asks`` marks the words whose
    neighbours are wanted.
    """
    length = np.fromiter(map(len, words), np.int64, len(words))
    start = np.cumsum(length) - length
    letters = np.append(codes("".join(words)), np.zeros(2, np.uint32))
    shared = common_prefixes(letters, start, length)
    shared[np.flatnonzero(np.diff(group, prepend=group[0] - 1))] = -1
    waiting = np.flatnonzero(asks)
    waiting = waiting[np.argsort(half[waiting], kind="stable")]
    low_of, high_of = np.searchsorted(group, group[waiting]), np.searchsorted(group, group[waiting], side="right")
    depths = half[waiting]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    who = low = high = np.zeros(0, np.int64)
    row = np.zeros((3, 0), np.int8)
    depth, taken = int(depths[0]) if waiting.size else 0, 0
    while who.size or taken < waiting.size:
        more = slice(taken, np.searchsorted(depths, depth, side="right"))
        taken = more.stop
        who, low, high = np.append(who, waiting[more]), np.append(low, low_of[more]), np.append(high, high_of[more])
        fresh = np.repeat(np.array([[1 if depth else 2], [0], [1]], np.int8), more.stop - more.start, axis=1)
        row = np.hstack((row, fresh))

        ends = np.flatnonzero(length[low] == depth)
        place = length[who[ends]] - depth + 1
        ends, place = ends[(place >= 0) & (place <= 2)], place[(place >= 0) & (place <= 2)]
        near = ends[row[place, ends] == 1]
        found.append((who[near], low[near]))
        low = low + (length[low] == depth)

        heads = np.flatnonzero(shared <= depth)
        before = np.searchsorted(heads, low)
        count = np.where(low < high, np.searchsorted(heads, high) - before, 0)
        own = np.repeat(np.arange(who.size), count)
        nth = np.arange(own.size) - np.repeat(np.cumsum(count) - count, count) + before[own]
        after = np.append(heads, length.size)[nth + 1]
        who, low, high = who[own], heads[nth], np.minimum(after, high[own])
        letter, at = letters[start[low] + depth], start[who] + depth
        p0, p1, p2 = row[:, own]
        n0 = np.minimum(p0 + (letters[at - 1] != letter), p1 + 1)
        n1 = np.minimum(np.minimum(p1 + (letters[at] != letter), p2 + 1), n0 + 1)
        n2 = np.minimum(p2 + (letters[np.minimum(at + 1, letters.size - 1)] != letter), n1 + 1)
        depth += 1
        live = (np.minimum(np.minimum(n0, n1), n2) <= 1) & (length[who] + 1 >= depth)
        who, low, high, row = who[live], low[live], high[live], np.stack((n0, n1, n2)).astype(np.int8)[:, live]
        if not who.size and taken < waiting.size:
            depth = int(depths[taken])
    return np.concatenate([a for a, _ in found] or [who]), np.concatenate([b for _, b in found] or [who])


def _dealt(words: DataFrame) -> DataFrame:
    """Rows (backward, half, part, word, n, listed, asks): every word under each half by which a near word can look for it.

    A word asks by its first half, and by the rest read backwards.  Groups of
    more than ``GROUP_ROWS`` rows are dealt into parts; those who ask go to all.
    """
    size = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
    extra = F.when(F.col("backward"), 1).otherwise(0)
    halves = F.array_distinct(F.transform(F.array(size - 1, size, size + 1), lambda x: F.floor((x + extra) / 2).cast("int")))
    rows = rows.withColumns({"own": F.floor((size + extra) / 2).cast("int"), "half": F.explode(halves)}).where(F.col("half") <= size)
    rows = rows.withColumn("word", F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")))
    rows = rows.withColumn("key", F.xxhash64("backward", "half", F.expr("substring(word, 1, half)")))
    large = stored(rows.groupBy("key").count().where(F.col("count") > GROUP_ROWS), "common_halves")
    parts = broadcast_if_small(large.select("key", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts")))
    rows = rows.join(parts, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumns({"home": F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"), "asks": F.col("half") == F.col("own")})
    rows = rows.withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("home"))))
    return rows.select("key", "backward", "half", "part", "word", "n", (F.col("part") == F.col("home")).alias("listed"), "asks")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near, near_n) of ``words`` (word, n) with exactly one letter inserted, deleted or replaced.

    Words must be distinct.  Each pair is returned once in either direction.
    """

    def compare(table: pa.Table, group: np.ndarray) -> pa.RecordBatch:
        names, half, backward = table.column("word").to_pylist(), table.column("half").to_numpy().astype(np.int64), table.column("backward").to_numpy()
        one, other = one_edit_apart(names, half, group, table.column("asks").to_numpy())
        listed = table.column("listed").to_numpy()[other]
        one, other = one[listed], other[listed]
        found = []
        for a, b, turned in zip(one.tolist(), other.tolist(), backward[one].tolist()):
            word, near = names[a], names[b]
            if turned:
                word, near = word[::-1], near[::-1]
                first = len(word) // 2
                if word[:first] == near[:first]:
                    word = None  # found by the first half too
            found.append((word, near))
        counts = table.column("n").to_numpy()[other]
        kept = np.array([word is not None for word, _ in found], bool)
        pairs = [pair for pair in found if pair[0] is not None]
        return pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in pairs], pa.string()), pa.array([n for _, n in pairs], pa.string()), pa.array(counts[kept], pa.int64())],
            names=["word", "near", "near_n"],
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def whole_groups(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, size
            table = pa.Table.from_batches(held).combine_chunks()
            key, half, part = (table.column(c).to_numpy() for c in ("key", "half", "part"))
            new = np.append(True, (key[1:] != key[:-1]) | (part[1:] != part[:-1]))
            heads = np.flatnonzero(new)
            wide = np.flatnonzero(half[heads] > 2 * half[0] + 8)  # long words by themselves, as each letter is a step
            stop = heads[wide[0]] if wide.size else (table.num_rows if last else heads[-1])
            if stop:
                yield compare(table.slice(0, stop), np.cumsum(new[:stop]))
            held, size = table.slice(stop).to_batches(), table.num_rows - stop
            if size and (last or (wide.size and size >= CHUNK)):
                yield from whole_groups(last)

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
            if size >= CHUNK:
                yield from whole_groups(False)
        if size:
            yield from whole_groups(True)

    dealt = _dealt(words).repartition("key", "part").sortWithinPartitions("backward", "half", "key", "part", "word")
    return dealt.mapInArrow(search, "word string, near string, near_n bigint")


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The commoner form of every word of ``words`` (word, n), and the form at the end of that chain.

    The form of a word is its near word (one letter inserted, deleted or
    replaced) with the largest count, the smallest in code-point order among
    equals, if that count is at least ``ratio`` times the word's own; else null.

    Returns word, form, root (the last form when forms are followed; the word
    itself without one), n, n_near (how many near words it has) and form_n.
    Repeated words are added up; rows with a null word or count are left out.
    """
    table = words.where("word IS NOT NULL AND n IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n"))
    table = stored(table, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near")))
    near = near_words(table).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    chosen = -F.col("best.less") >= ratio * F.col("n")
    found = stored(
        table.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    # Counts grow by ``ratio`` along a chain, so the leaps, twice as long each time, soon reach its end.
    steps = stored(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = broadcast_if_small(steps.select(F.col("word").alias("root"), F.col("root").alias("next")))
        if steps.join(ahead, "root", "left_semi").isEmpty():
            break
        steps = stored(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    roots = broadcast_if_small(steps)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
