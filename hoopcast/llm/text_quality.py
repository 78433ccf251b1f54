"""Judge texts by how well a language model of trusted text predicts them.

The model is an interpolated modified Kneser-Ney model of character 4-grams.
Its counts are taken from all trusted texts, and its probabilities come from
joins between the count tables of neighbouring orders.  A word that repeats the
one before it is read as a single mark, so that endless repetition, which the
characters alone would make look likely, is as rare to the model as it is in
trusted text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.stored import broadcast_if_small, stored
from hoopcast.llm.words import codes, split_words, text_slices

ORDER = 4
BITS = 12
REPEAT = 1
EDGE = 2
SHARD = 4_000_000


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of every character with the three before it; a key holds ``BITS`` of each code point."""
    chars = codes("".join(t + "\n" for t in texts)).astype(np.int64) & ((1 << BITS) - 1)
    heads = np.cumsum([0] + [len(t) + 1 for t in texts])
    words = split_words(texts)
    start, stop = words.start + heads[words.text], words.stop + heads[words.text]
    again = np.flatnonzero((words.key[1:] == words.key[:-1]) & (words.text[1:] == words.text[:-1])) + 1
    chars[heads[1:] - 1] = EDGE
    chars[start[again]] = REPEAT
    change = np.zeros(chars.size + 1, np.int64)
    np.add.at(change, start[again] + 1, 1)
    np.add.at(change, stop[again], -1)
    kept = np.cumsum(change[:-1]) == 0
    text = np.repeat(np.arange(len(texts)), np.diff(heads))[kept]
    chars = np.concatenate((np.full(ORDER - 1, EDGE), chars[kept]))
    keys = np.zeros(text.size, np.int64)
    for i in range(ORDER):
        keys = keys << BITS | chars[i : i + text.size]
    return text, keys


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for _, texts in text_slices(batches):
        more, number = np.unique(grams(texts)[1], return_counts=True)
        keys, place = np.unique(np.concatenate((keys, more)), return_inverse=True)
        counts = np.bincount(place, np.concatenate((counts, number))).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["gram", "n"])


def _discounts(counts: DataFrame) -> list[float]:
    """What to take off counts of one, two, and three or more."""
    seen = {r["n"]: r["grams"] for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("grams")).collect()}
    n = [float(seen.get(i, 0)) or 0.5 for i in range(1, 5)]
    share = n[0] / (n[0] + 2 * n[1])
    return [min(max(i - (i + 1) * share * n[i] / n[i - 1], 0.1 * i), 0.9 * i) for i in (1, 2, 3)]


def fit_model(trusted: DataFrame) -> list[DataFrame]:
    """Probabilities learned from every text of ``trusted`` (text), one table for each order from 1.

    Each has gram, logp (of its last character after the others) and, as
    ``context`` rows with a null logp, the weight ``rest`` of shorter contexts.
    """
    counts = [stored(trusted.select("text").dropna().mapInArrow(_count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")), "grams")]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << BITS * order) - 1)
        counts.insert(0, stored(counts[0].groupBy(shorter.alias("gram")).agg(F.count("*").alias("n")), "grams"))
    tables, lower = [], None
    for table in counts:
        once, twice, more = _discounts(table)
        off = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        context = F.shiftright("gram", BITS).alias("context")
        rest = table.groupBy(context).agg(F.sum("n").alias("total"), (F.sum(off) / F.sum("n")).alias("rest"))
        joined = table.withColumn("off", off).withColumn("context", context).join(rest, "context")
        if lower is None:
            below = F.lit(1.0 / (1 << BITS))
        else:
            joined = joined.withColumn("shorter", F.col("gram").bitwiseAND((1 << BITS * len(tables)) - 1)).join(lower, "shorter")
            below = F.col("p")
        found = stored(joined.select("gram", ((F.col("n") - F.col("off")) / F.col("total") + F.col("rest") * below).alias("q")), "chances")
        tables.append(found.select("gram", F.log("q").alias("logp"), F.lit(None).cast("double").alias("rest")).unionByName(
            rest.select(F.col("context").alias("gram"), F.lit(None).cast("double").alias("logp"), F.log("rest").alias("rest"))))
        lower = found.select(F.col("gram").alias("shorter"), F.col("q").alias("p"))
    return tables


def _sorted_table(table: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    rows = table.where(F.col(value).isNotNull()).select("gram", value).toArrow()
    keys, values = rows.column("gram").to_numpy(), rows.column(value).to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order].astype(np.float32)


def _look_up(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(found, value) of every key."""
    if not table[0].size:
        return np.zeros(keys.size, bool), np.zeros(keys.size, np.float32)
    at = np.minimum(np.searchsorted(table[0], keys), table[0].size - 1)
    return table[0][at] == keys, table[1][at]


def log_chances(keys: np.ndarray, model: list[tuple]) -> np.ndarray:
    """Log-probability of every gram: that of its longest ending the model knows, times the weights passed."""
    total = np.zeros(keys.size)
    left = np.arange(keys.size)
    for order in range(len(model), 0, -1):
        chances, rests = model[order - 1]
        now = keys[left] & ((1 << BITS * order) - 1)
        known, value = _look_up(now, chances)
        total[left[known]] += value[known]
        left, now = left[~known], now[~known]
        passed, weight = _look_up(now >> BITS, rests)
        total[left[passed]] += weight[passed]
    total[left] -= BITS * np.log(2)
    return total


def perplexities(docs: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Perplexity per character of every text of ``docs`` (id, lang, text): (id, lang, perplexity), null without text.

    The table of the highest order is cut into shards of about ``SHARD`` grams
    by their key; each is broadcast to one pass that scores the characters that
    belong to it, and the sums of all passes are added.  Rows alike in id, lang
    and text are added up together and taken apart again.
    """
    spark = docs.sparkSession
    low = [(_sorted_table(t, "logp"), _sorted_table(t, "rest")) for t in tables[:-1]]
    rests = _sorted_table(tables[-1], "rest")
    shards = -(-max(tables[-1].where("logp IS NOT NULL").count(), 1) // SHARD)
    kind = docs.schema["id"].dataType.simpleString()
    passes = []
    for shard in range(shards):
        own = _sorted_table(tables[-1].where(F.pmod("gram", F.lit(shards)) == shard), "logp")
        shared = spark.sparkContext.broadcast([*low, (own, rests)])

        def score(batches: Iterator[pa.RecordBatch], shard: int = shard, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch, texts in text_slices(batches):
                text, keys = grams(texts)
                mine = keys % shards == shard
                sums = np.bincount(text[mine], log_chances(keys[mine], shared.value), len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("id", "lang", "key")), pa.array(sums), pa.array(np.bincount(text, minlength=len(texts)) * np.array([t != "" for t in texts]))],
                    names=["id", "lang", "key", "logp", "chars"],
                )

        keyed = docs.select("id", "lang", F.xxhash64("text").alias("key"), "text")
        passes.append(keyed.mapInArrow(score, f"id {kind}, lang string, key bigint, logp double, chars bigint"))
    summed = passes[0]
    if shards > 1:
        alike = reduce(DataFrame.unionByName, passes).groupBy("id", "lang", "key").agg(
            F.sum("logp").alias("logp"), F.max("chars").alias("chars"), (F.count("*") / shards).cast("int").alias("rows"))
        summed = alike.select("id", "lang", (F.col("logp") / F.col("rows")).alias("logp"), "chars", F.explode(F.sequence(F.lit(1), "rows")))
    return summed.select("id", "lang", F.when(F.col("chars") > 0, F.exp(-F.col("logp") / F.col("chars"))).alias("perplexity"))


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, margin: float = 0.25) -> DataFrame:
    """Whether each text of ``docs`` (id, lang, text) reads like the ``trusted`` ones (id).

    Returns id, lang, perplexity, most and kept.  A text is kept when its
    perplexity is at most ``most``: the ``quantile`` of the trusted texts of its
    language, raised by ``margin``.  A language without trusted texts, or a null
    one, takes the quantile of all.  Null and empty texts have a null perplexity
    and are not kept.  One row per input row, repeated and null ids included.
    """
    ids = broadcast_if_small(stored(trusted.select("id").dropna().distinct(), "trusted"))
    tables = fit_model(docs.join(ids, "id", "left_semi"))
    scored = stored(perplexities(docs, tables), "perplexities")
    known = scored.join(ids, "id", "left_semi")
    level = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)) * (1 + margin)
    by_lang = broadcast_if_small(stored(known.where("lang IS NOT NULL").groupBy("lang").agg(level.alias("own")), "levels"))
    overall = known.agg(level.alias("overall")).first()["overall"]
    limited = scored.join(by_lang, "lang", "left").withColumn("most", F.coalesce("own", F.lit(overall).cast("double")))
    return limited.select("id", "lang", "perplexity", "most", F.coalesce(F.col("perplexity") <= F.col("most"), F.lit(False)).alias("kept"))
