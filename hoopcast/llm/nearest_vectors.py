"""Exact search for the highest inner products with a table of pivot distances.

Every vector's distances to a fixed set of pivots are computed once.  By the
triangle inequality the largest difference between a query's and a candidate's
distance to one pivot bounds their own distance from below, and so their inner
product from above.  Candidates are evaluated in the order of that bound until
it falls below the k-th score found, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.llm.stored import stored
from hoopcast.storage import job_dir

SLACK = 1e-9
FIRST_LOOK = 64


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _choose_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """The origin, then again and again the point farthest from those chosen."""
    chosen = [np.zeros(points.shape[1])]
    far = _distances(points, np.array(chosen))[:, 0]
    while len(chosen) < count and far.size and far.max() > 0:
        chosen.append(points[far.argmax()])
        far = np.minimum(far, _distances(points, chosen[-1][None])[:, 0])
    return np.array(chosen)


def _searcher(block, width: int, k: int, number: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Best ``k`` candidates of one partition for each query of the broadcast ``block``, counted from ``number``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, query_far = block.value
        query_squares = (queries**2).sum(1)
        best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in query_ids]
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            points = _matrix(batch.column("vector"), width)
            far = np.ascontiguousarray(_matrix(batch.column("far"), query_far.shape[1]).T)
            squares = (points**2).sum(1)
            for i, query in enumerate(queries):
                gap = np.abs(far - query_far[i][:, None]).max(0)
                total = squares + query_squares[i]
                bound = (total * (1 + SLACK) - gap**2 * (1 - SLACK)) / 2 + SLACK
                bound[ids == query_ids[i]] = -np.inf
                scores, names = best[i]
                step = FIRST_LOOK
                left = np.flatnonzero(bound > -np.inf)
                while left.size:
                    if scores.size == k:
                        left = left[bound[left] >= scores[-1]]
                    if step < left.size:
                        order = np.argpartition(-bound[left], step)
                        now, left = left[order[:step]], left[order[step:]]
                    else:
                        now, left = left, left[:0]
                    scores = np.concatenate((scores, points[now] @ query))
                    names = np.concatenate((names, ids[now]))
                    order = np.lexsort((names, -scores))[:k]
                    scores, names = scores[order], names[order]
                    step *= 16
                best[i] = scores, names
        sizes = [s.size for s, _ in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(sizes)) + number, sizes)), pa.array(np.repeat(query_ids, sizes)),
                 pa.array(np.concatenate([n for _, n in best])), pa.array(np.concatenate([s for s, _ in best]))],
                names=["query", "query_id", "id", "score"],
            )

    return search


def highest_products(vectors: DataFrame, is_query, k: int = 5, pivots: int = 24, query_block: int = 32_768) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has id (bigint) and vector (array<double>); ``is_query`` is a
    condition on id.  Returns query_id, rank (from 1), id, score (double); ties
    go to the smaller id, and a query with fewer candidates has fewer rows.
    Rows with a null id, a null vector, or a null or non-finite component take
    no part.  Shorter vectors count as filled up with zeros.  Repeated rows are
    candidates of their own, but a query never meets rows that carry its id.  A
    query repeated with the same vector counts once; different vectors of one id
    are searched each by itself.

    Queries are broadcast in blocks of about ``query_block`` vectors; each
    block is one pass over the stored table of pivot distances.  Pivots are
    chosen from 32 times their number of vectors.  Scores are exact while they
    are whole numbers below 2**53.
    """
    spark = vectors.sparkSession
    sound = "id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    points = vectors.select("id", "vector").where(F.expr(f"coalesce({sound}, false)"))
    width = points.agg(F.max(F.size("vector"))).first()[0] or 1
    some = points.orderBy(F.xxhash64("vector"), "id").limit(32 * pivots).select("vector").toArrow()
    marks = _choose_pivots(_matrix(some.column("vector"), width), pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_matrix(batch.column("vector"), width), marks)
            lists = pa.ListArray.from_arrays(np.arange(0, far.size + 1, len(marks), dtype=np.int32), far.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["id", "vector", "far"])

    table = stored(points.mapInArrow(measure, "id bigint, vector array<double>, far array<double>"), "pivot_distances")
    queries = table.where(is_query).select("id", "vector", "far").distinct()
    blocks = -(-queries.count() // query_block)
    out = f"{job_dir(spark, 'highest_products')}/found"
    schema, number = "query bigint, query_id bigint, id bigint, score double", 0
    for i in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == i).toArrow()
        if not part.num_rows:
            continue
        block = spark.sparkContext.broadcast(
            (part.column("id").to_numpy(), _matrix(part.column("vector"), width), _matrix(part.column("far"), len(marks)))
        )
        table.mapInArrow(_searcher(block, width, k, number), schema).write.mode("append").parquet(out)
        block.unpersist()
        number += part.num_rows
    found = spark.read.schema(schema).parquet(out) if blocks else spark.createDataFrame([], schema)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
