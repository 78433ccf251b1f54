"""Distributed sums of per-row NumPy blocks.

Tasks reduce their Arrow batches to one vector of partial sums each.  The
vectors are added in a tree: every level adds up to ``FAN_IN`` of them in one
task, until at most ``FAN_IN`` are left for the driver.  What reaches the driver
therefore depends on the feature count alone, however many tasks there were.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Vectors that one task, or the driver, adds up.
FAN_IN = 16
# Target bytes of feature data per task in the per-pass sums.
TARGET_PARTITION_BYTES = 32 << 20


def right_sized(rows: DataFrame, n_rows: int, width: int) -> DataFrame:
    """``rows`` coalesced to about ``TARGET_PARTITION_BYTES`` of doubles per partition.

    Iterative fits pass over the same rows many times; each pass pays a fixed
    cost per task, so tiny partitions are merged (without a shuffle), but never
    to fewer than the session can run at once.
    """
    want = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows * max(width, 1) * 8 // TARGET_PARTITION_BYTES))
    have = rows.rdd.getNumPartitions()
    return rows.coalesce(want) if want < have else rows


def _add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = None
    for frame in frames:
        for vector in frame["v"]:
            vector = np.frombuffer(vector)
            total = vector.copy() if total is None else total + vector
    if total is not None:
        yield pd.DataFrame({"v": [total.tobytes()]})


def sum_blocks(rows: DataFrame, size: int, block: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """Sum ``block(batch)`` (a vector of ``size`` numbers) over all batches of ``rows``."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += block(batch)
        yield pd.DataFrame({"v": [total.tobytes()]})

    tasks = rows.rdd.getNumPartitions()
    sums = rows.mapInPandas(partial, "v binary")
    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        sums = sums.repartition(tasks).mapInPandas(_add, "v binary")
    return sum((np.frombuffer(v) for v in sums.toArrow().column("v").to_pylist()), np.zeros(size))
