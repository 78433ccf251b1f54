"""Pack pieces of known length into as few sequences of fixed capacity as possible.

Only the number of pieces of each length matters for the plan.  A configuration
is a set of lengths that fits one sequence.  The fractional problem, covering
all counts with the fewest configurations, is solved by multiplicative weights:
lengths that are covered less get a higher price, and a knapsack table finds the
configurations of the highest total price.  The solution is rounded down to
whole sequences, and the pieces left go to the fullest sequence that has room.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.llm.stored import stored

ROUNDS = 60
STEP = 0.2
NEAR_BEST = 0.98
ROUNDINGS = (0.3, 0.5, 0.8, 1.0)


def best_fills(price: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Highest total price of lengths that fit into 0..``capacity``, and the first length taken there (0: none)."""
    value = np.zeros(capacity + 1)
    taken = np.zeros(capacity + 1, np.int64)
    falling = lengths[::-1]
    worth = price[falling]
    starts = falling.size - np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        usable = falling[starts[room] :]
        value[room] = value[room - 1]
        taken[room] = -1
        if usable.size:
            totals = value[room - usable] + worth[starts[room] :]
            i = int(totals.argmax())
            if totals[i] > value[room] + 1e-12:
                value[room], taken[room] = totals[i], usable[i]
    return value, taken


def _fill(taken: np.ndarray, room: int) -> list[int]:
    chosen = []
    while room > 0:
        if taken[room] > 0:
            chosen.append(int(taken[room]))
            room -= int(taken[room])
        else:
            room -= 1
    return chosen


def fractional_cover(counts: np.ndarray) -> Counter:
    """Configurations and how often to use each, fractionally, to cover ``counts`` (by length, from 0)."""
    capacity = counts.size - 1
    lengths = np.flatnonzero(counts)
    covered = np.zeros(counts.size)
    use: Counter = Counter()
    for _ in range(ROUNDS):
        price = np.zeros(counts.size)
        price[lengths] = lengths / capacity * np.exp(covered[lengths].min() - covered[lengths])
        value, taken = best_fills(price, lengths, capacity)
        through = price[lengths] + value[capacity - lengths]
        added, found = np.zeros(counts.size), []
        for length in map(int, lengths[through >= NEAR_BEST * value[capacity]]):
            config = tuple(sorted([length, *_fill(taken, capacity - length)], reverse=True))
            parts = Counter(config)
            amount = min(counts[x] / n for x, n in parts.items()) / len(parts)
            found.append((config, amount))
            for x, n in parts.items():
                added[x] += amount * n / counts[x]
        scale = STEP / added.max()
        covered += added * scale
        for config, amount in found:
            use[config] += amount * scale
    typical = np.average(covered, weights=counts * np.arange(counts.size))
    return Counter({config: amount / typical for config, amount in use.items()})


def _best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Place the pieces left, longest first, each into the fullest sequence with room for it."""
    capacity = left.size - 1
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in map(int, np.flatnonzero(left)[::-1]):
        number = int(left[length])
        while number:
            room = min((r for r in rooms if r >= length), default=None)
            if room is None:
                each = min(capacity // length, number)
                config, copies, room = (length,) * each, number // each, capacity - each * length
                number -= copies * each
            else:
                config, free = rooms[room].pop()
                copies = min(free, number)
                if free > copies:
                    rooms[room].append((config, free - copies))
                elif not rooms[room]:
                    del rooms[room]
                config, room = (*config, length), room - length
                number -= copies
            rooms.setdefault(room, []).append((config, copies))
    return [entry for entries in rooms.values() for entry in entries]


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Configurations and how many sequences use each, placing exactly ``counts`` pieces of every length.

    The fractional solution is rounded down after keeping different parts of
    it; the rounding that needs the fewest sequences is returned.
    """
    capacity = counts.size - 1
    if not counts.any():
        return []
    shares = fractional_cover(counts).most_common()
    plans = []
    for kept in ROUNDINGS:
        left, plan = counts.copy(), []
        for config, share in shares:
            parts = Counter(config)
            copies = min(int(share * kept), *(int(left[x]) // n for x, n in parts.items()))
            if copies and sum(config) >= capacity - 1:
                plan.append((config, copies))
                for x, n in parts.items():
                    left[x] -= copies * n
        plans.append(plan + _best_fit(left))
    return min(plans, key=lambda plan: sum(copies for _, copies in plan))


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length, which run of its pieces goes to which sequences at which offset."""
    rows, used, sequence = [], Counter(), 0
    for config, copies in plan:
        offset = 0
        for length in config:
            rows.append((length, used[length], sequence, offset))
            used[length] += copies
            offset += length
        sequence += copies
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def pack_pieces(pieces: DataFrame, capacity: int = 1024, part_rows: int = 1 << 18) -> DataFrame:
    """Add sequence_id and offset to every row of ``pieces``, by its ``length`` (1 to ``capacity``).

    Each sequence is filled from offset 0 without gaps.  All other columns pass
    through; sequence_id and offset of the input are replaced.  Rows with a
    null length, or one that does not fit, get a null sequence_id and offset.

    Pieces of one length are numbered within parts of about ``part_rows`` at
    most, so that a length shared by many pieces is not numbered by one task;
    only the count of each length reaches the driver.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = [F.col(f"`{c}`") for c in pieces.columns]
    order = F.xxhash64(*names)
    salted = stored(
        pieces.select(F.struct(*names).alias("row"), "length", order.alias("order")), "pieces"
    )
    salted = salted.withColumn("part", F.pmod("order", F.lit(max(64, -(-salted.count() // part_rows)))))
    fits = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    parts = salted.where(fits).groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    slots = _slots(plan_sequences(counts))
    shared = salted.sparkSession.sparkContext.broadcast(
        {int(n): (g["first"].to_numpy(), g["sequence"].to_numpy(), g["offset"].to_numpy()) for n, g in slots.groupby("length")}
    )

    @F.pandas_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        numbers = number.to_numpy()
        for value, rows in length.groupby(length.to_numpy()).indices.items():
            first, starts, offsets = shared.value[int(value)]
            slot = np.searchsorted(first, numbers[rows], side="right") - 1
            sequence[rows] = starts[slot] + numbers[rows] - first[slot]
            offset[rows] = offsets[slot]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("order"))
    numbered = salted.where(fits).withColumn("number", within - 1).join(before, ["length", "part"])
    packed = numbered.withColumn("place", place("length", F.col("number") + F.col("before"))).select("row.*", "place.sequence_id", "place.offset")
    none = F.lit(None).cast("bigint")
    return packed.unionByName(salted.where(~fits).select("row.*", none.alias("sequence_id"), none.alias("offset")))
