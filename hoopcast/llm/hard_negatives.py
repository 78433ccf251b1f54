"""Hard negatives: rows of other labels that score close to an anchor's positives.

Every vector is stored with one-bit codes.  A random rotation spreads its length
over all coordinates, their signs are the code, and the inner product of the
vector with its own code vector is kept beside it.  What the code leaves over
is rotated and coded again, a few times, and the length of the last rest is kept.
Popcounts of a code with the bit planes of an anchor estimate the inner product;
by Cauchy and Schwarz the rest adds at most its length times the anchor's.  Only
candidates whose interval can still matter are scored on the vectors themselves,
which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.llm.nearest_vectors import _matrix
from hoopcast.llm.stored import stored
from hoopcast.storage import job_dir

LEVELS = 4
PLANES = 7
TILE = 4096
GROUP = 64
SLACK = 1e-7


def rotations(width: int, levels: int = LEVELS, seed: int = 11) -> np.ndarray:
    """One random rotation of ``width`` dimensions for each level of codes."""
    draw = np.random.default_rng(seed)
    return np.stack([np.linalg.qr(draw.standard_normal((width, width)))[0] for _ in range(levels)])


def encode(points: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, alignments, length of the rest) of every row of ``points``.

    Codes are sign bits in 64-bit words, one run of words for each level.
    """
    rest, width = points, points.shape[1]
    codes, aligned = [], []
    for turn in turns:
        turned = rest @ turn
        signs = turned > 0
        code = np.where(signs, 1.0, -1.0) / np.sqrt(width)
        along = (turned * code).sum(1)
        padded = np.zeros((len(points), -(-width // 64) * 64), np.uint8)
        padded[:, :width] = signs
        codes.append(np.packbits(padded, axis=1, bitorder="little").view("<u8"))
        aligned.append(along)
        rest = (turned - along[:, None] * code) @ turn.T
    return np.hstack(codes), np.stack(aligned, 1), np.sqrt((rest**2).sum(1))


class Anchors(NamedTuple):
    """A block of anchors with their rotated bit planes."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    planes: np.ndarray  # anchor, level, plane, word
    low: np.ndarray  # anchor, level: value of a coordinate without any bit
    step: np.ndarray  # anchor, level: value of the lowest plane
    total: np.ndarray  # anchor, level: sum of all coordinates as the planes give them
    off: np.ndarray  # anchor: largest distance between a rotated anchor and its planes
    length: np.ndarray


def plane_anchors(ids: np.ndarray, labels: np.ndarray, points: np.ndarray, turns: np.ndarray) -> Anchors:
    """Cut the coordinates of every anchor, in each rotation, into ``PLANES`` planes of bits."""
    width = points.shape[1]
    turned = np.einsum("ad,ldk->alk", points, turns)
    low = turned.min(2)
    step = np.maximum(turned.max(2) - low, 1e-300) / ((1 << PLANES) - 1)
    whole = np.rint((turned - low[..., None]) / step[..., None]).astype(np.int64)
    near = low[..., None] + step[..., None] * whole
    bits = np.zeros((*whole.shape[:2], PLANES, -(-width // 64) * 64), np.uint8)
    bits[..., :width] = (whole[:, :, None, :] >> np.arange(PLANES)[:, None]) & 1
    planes = np.packbits(bits, axis=3, bitorder="little").view("<u8")
    off = np.sqrt(((turned - near) ** 2).sum(2)).max(1)
    return Anchors(ids, labels, points, planes, low, step, near.sum(2), off, np.sqrt((points**2).sum(1)))


def intervals(anchors: Anchors, some: slice, codes: np.ndarray, aligned: np.ndarray, rest: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(estimate, half width) of the inner products of ``some`` anchors with coded vectors."""
    levels = aligned.shape[1]
    words = codes.shape[1] // levels
    estimate = np.zeros((len(anchors.ids[some]), len(codes)))
    for level in range(levels):
        own = codes[:, level * words : (level + 1) * words]
        set_bits = np.bitwise_count(own).sum(1)
        weighted = np.zeros(estimate.shape, np.int64)
        for plane in range(PLANES):
            shared = np.bitwise_count(anchors.planes[some, level, plane][:, None, :] & own)
            weighted += shared.sum(2, dtype=np.int64) << plane
        positive = anchors.low[some, level, None] * set_bits + anchors.step[some, level, None] * weighted
        estimate += aligned[:, level] * (2 * positive - anchors.total[some, level, None]) / np.sqrt(width)
    half = anchors.length[some, None] * rest + anchors.off[some, None] * np.abs(aligned).sum(1)
    return estimate, half * (1 + SLACK) + SLACK * (1 + np.abs(estimate))


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of every row, ties to smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    sorted_rows = rows[order]
    heads = np.flatnonzero(np.append(True, sorted_rows[1:] != sorted_rows[:-1])) if rows.size else np.zeros(0, np.int64)
    rank = np.arange(rows.size) - np.repeat(heads, np.diff(np.append(heads, rows.size)))
    return order[rank < k]


def _searcher(shared, k: int, same_label: bool, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Best ``k`` candidates of one partition for every range of scores asked for.

    ``shared`` holds the anchors and, for each range, its anchor's place, its
    least and its greatest score.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, owner, least, most = shared.value
        bar = least.copy()
        groups = []
        for first in range(0, len(anchors.ids), GROUP):
            some = slice(first, min(first + GROUP, len(anchors.ids)))
            asked = slice(*np.searchsorted(owner, (some.start, some.stop)))
            if asked.stop > asked.start:
                groups.append((some, asked, owner[asked] - first))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))] * len(groups)
        for whole in batches:
            for at in range(0, whole.num_rows, TILE):
                batch = whole.slice(at, TILE)
                ids, labels, rest = (batch.column(c).to_numpy() for c in ("id", "label", "rest"))
                points = _matrix(batch.column("vector"), width)
                codes = batch.column("codes").flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
                aligned = batch.column("aligned").flatten().to_numpy().reshape(len(ids), -1)
                for g, (some, asked, local) in enumerate(groups):
                    estimate, half = intervals(anchors, some, codes, aligned, rest, width)
                    allowed = ((anchors.labels[some, None] == labels) == same_label) & (anchors.ids[some, None] != ids)
                    high, low = np.where(allowed, estimate + half, -np.inf)[local], (estimate - half)[local]
                    wanted = allowed[local] & (high >= bar[asked, None]) & (low <= most[asked, None])
                    heads = np.flatnonzero(np.diff(local, prepend=-1))
                    row, column = np.nonzero(np.logical_or.reduceat(wanted, heads))
                    row = local[heads][row]
                    scores = np.full(estimate.shape, np.nan)
                    scores[row, column] = np.einsum("ij,ij->i", anchors.points[some][row], points[column])
                    own = scores[local]
                    query, column = np.nonzero(wanted & (own >= bar[asked, None]) & (own <= most[asked, None]))
                    if query.size:
                        rows, names, values = (np.concatenate(x) for x in zip(found[g], (query, ids[column], own[query, column])))
                        kept = _best(rows, names, values, k)
                        found[g] = rows, names, values = rows[kept], names[kept], values[kept]
                        lowest = np.full(local.size, np.inf)
                        np.minimum.at(lowest, rows, values)
                        bar[asked] = np.where(np.bincount(rows, minlength=local.size) == k, lowest, bar[asked])
        for (_, asked, _), (rows, names, values) in zip(groups, found):
            if rows.size:
                yield pa.RecordBatch.from_arrays([pa.array(rows + asked.start), pa.array(names), pa.array(values)], names=["range", "id", "score"])

    return search


def mine_hard_negatives(
    vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, anchor_block: int = 8192
) -> DataFrame:
    """Rows of other labels whose score lies between ``least`` and ``most`` percent of a positive's.

    ``vectors`` has id (bigint), label (bigint or int) and vector
    (array<double>); scores are inner products, exact for whole components as
    long as they stay below 2**53.  ``is_anchor`` is a condition on id.  The
    positives of an anchor are its ``positives`` highest-scoring other rows of
    the same label; for each of them the ``negatives`` highest-scoring rows
    within the bounds are returned, all if there are fewer.  Ties go to the
    smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Rows with a null id, label or vector, or with a null or
    non-finite component, take no part; shorter vectors count as filled up with
    zeros.  No row meets one of its own id.  Repeated rows are candidates and
    positives of their own; an anchor repeated with the same label and vector
    counts once.

    Anchors are handled in blocks of about ``anchor_block``, each with two
    passes over the stored codes, so memory does not grow with the table.
    """
    spark = vectors.sparkSession
    sound = "id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    points = vectors.select("id", F.col("label").cast("bigint").alias("label"), "vector").where(F.expr(f"coalesce({sound}, false)"))
    width = max(points.agg(F.max(F.size("vector"))).first()[0] or 1, 1)
    turns = rotations(width)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, aligned, rest = encode(_matrix(batch.column("vector"), width), turns)
            lists = [pa.ListArray.from_arrays(np.arange(0, c.size + 1, c.shape[1], dtype=np.int32), c.ravel()) for c in (codes.view(np.int64), aligned)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists, pa.array(rest)], names=["id", "label", "vector", "codes", "aligned", "rest"])

    schema = "id bigint, label bigint, vector array<double>, codes array<bigint>, aligned array<double>, rest double"
    table = stored(points.mapInArrow(code, schema), "vector_codes")
    anchors = stored(table.where(is_anchor).select("id", "label", "vector").distinct(), "anchors")
    blocks = -(-anchors.count() // anchor_block)
    out = f"{job_dir(spark, 'hard_negatives')}/found"
    result = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score double, negative_score double"

    def search(block: Anchors, owner: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best rows (range, id, score, rank) of every range of scores."""
        shared = spark.sparkContext.broadcast((block, owner, low, high))
        found = table.mapInArrow(_searcher(shared, k, same_label, width), "range bigint, id bigint, score double")
        order = Window.partitionBy("range").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    written = False
    for i in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("id", "label", "vector"), F.lit(blocks)) == i).toArrow()
        if not part.num_rows:
            continue
        block = plane_anchors(part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"), width), turns)
        every = np.arange(part.num_rows)
        near = search(block, every, np.full(every.size, -np.inf), np.full(every.size, np.inf), positives, True).toPandas()
        if near.empty:
            continue
        near = near.sort_values(["range", "rank"], ignore_index=True)
        owner, score = near["range"].to_numpy(), near["score"].to_numpy()
        far = search(block, owner, score * least / 100, score * most / 100, negatives, False)
        pairs = spark.createDataFrame(
            near.assign(range=near.index, anchor_id=block.ids[owner]).rename(columns={"id": "positive_id", "score": "positive_score"}).drop(columns="rank")
        )
        named = far.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(F.broadcast(pairs), "range")
        named.select(*[c.split()[0] for c in result.split(", ")]).write.mode("append").parquet(out)
        written = True
    return spark.read.schema(result).parquet(out) if written else spark.createDataFrame([], result)
