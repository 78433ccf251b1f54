"""Recent form kept current while box documents arrive as a stream.

The state of a school's season is the list of its games so far, a few dozen at
most.  New games are put in their place by date, so a game that is stored late
corrects the form of the games after it; only rows that are new or changed are
written.  Form is worked out as in ``hoopcast.operators.form``, so the result
does not depend on how arrivals fall into batches.

Spark keeps the state and the files already read in the checkpoint.  Every
batch is stored under its own number, so a batch that is repeated after a
failure replaces itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hoopcast import schemas
from hoopcast.operators.box import attach_game_type, box_rejects, box_totals_from_parsed, parse_box_documents
from hoopcast.operators.form import FORM_COLUMNS
from hoopcast.streaming.logs import read_log, write_batch

STATE = "paths array<string>, days array<int>, regular array<boolean>, stats array<double>"
FORM_SCHEMA = "season int, date date, schoolid string, " + ", ".join(f"{c} double" for c in schemas.BOX_STATS)
EPOCH = np.datetime64("1970-01-01")


def season_form(days: np.ndarray, regular: np.ndarray, stats: np.ndarray, n: int) -> dict[int, np.ndarray]:
    """Form before every day with a game, by day number, for one school's season."""
    order = np.lexsort((*stats.T[::-1], days))
    order = order[regular[order]]
    past, found = days[order], {}
    for day in np.unique(days):
        before = np.searchsorted(past, day)
        if before >= n:
            last = stats[order[before - n : before]]
            known = ~np.isnan(last)
            found[int(day)] = np.where(known.any(0), np.where(known, last, 0).sum(0) / np.maximum(known.sum(0), 1), np.nan)
    return found


def _updater(n: int):
    width = len(schemas.BOX_STATS)

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        paths, days, regular, stats = [], np.zeros(0, np.int64), np.zeros(0, bool), np.zeros((0, width))
        if state.exists:
            kept = state.get
            paths, days, regular = list(kept[0]), np.array(kept[1], np.int64), np.array(kept[2], bool)
            stats = np.array(kept[3], float).reshape(-1, width)
        earlier = season_form(days, regular, stats, n)
        new = pd.concat(list(frames), ignore_index=True)
        old = ~np.isin(np.array(paths, object), new["path"].unique()) if paths else np.zeros(0, bool)
        paths = [p for p, keep in zip(paths, old) if keep] + new["path"].tolist()
        days = np.append(days[old], new["day"].to_numpy(np.int64))
        regular = np.append(regular[old], new["regular"].to_numpy(bool))
        stats = np.vstack((stats[old], new[schemas.BOX_STATS].to_numpy(float)))
        state.update((paths, days.tolist(), regular.tolist(), stats.ravel().tolist()))
        form = season_form(days, regular, stats, n)
        changed = [day for day, means in form.items() if day not in earlier or not np.array_equal(means, earlier[day], equal_nan=True)]
        if not changed:
            return
        rows = pd.DataFrame([form[day] for day in changed], columns=schemas.BOX_STATS, dtype=float)
        rows.insert(0, "season", key[0])
        rows.insert(1, "date", [(EPOCH + np.timedelta64(day, "D")).item() for day in changed])
        rows.insert(2, "schoolid", key[1])
        yield rows

    return update


def run_form_stream(spark: SparkSession, source: str, games: DataFrame, state: str, n: int = 5, max_files_per_trigger: int | None = None) -> None:
    """Take in every document file in ``source`` not yet seen, then stop; call again for later files.

    ``games`` is the stored schedule, which tells regular games from tournament
    ones.  Malformed documents go to a reject list.  A path that arrives again
    replaces its earlier rows of the same schools.
    """
    if n < 1:
        raise ValueError("n must be at least 1")

    def parsed() -> DataFrame:
        reader = spark.readStream.schema(schemas.BOX_DOCUMENTS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        return parse_box_documents(reader.parquet(source))

    stats = attach_game_type(box_totals_from_parsed(parsed()), games, keep_path=True)
    rows = stats.select(
        "season", "schoolid", "path", F.datediff("date", F.lit("1970-01-01").cast("date")).alias("day"),
        (F.col("type").isNull() | (F.col("type") != schemas.TOURNAMENT)).alias("regular"), *schemas.BOX_STATS)
    form = rows.groupBy("season", "schoolid").applyInPandasWithState(_updater(n), FORM_SCHEMA, STATE, "update", GroupStateTimeout.NoTimeout)
    for name, stream in (("form", form), ("rejects", box_rejects(parsed()))):
        writer = stream.writeStream.outputMode("update" if name == "form" else "append").option("checkpointLocation", f"{state}/{name}_checkpoint")
        query = writer.foreachBatch(lambda batch, number, log=f"{state}/{name}": write_batch(batch, log, number)).trigger(availableNow=True).start()
        query.awaitTermination()


def stream_form(spark: SparkSession, state: str) -> DataFrame:
    """Current form of every team game: the latest version of each row."""
    log = read_log(spark, f"{state}/form", FORM_SCHEMA)
    latest = log.groupBy("season", "date", "schoolid").agg(F.max_by(F.struct(*schemas.BOX_STATS), "batch_id").alias("form"))
    return latest.select("season", "date", "schoolid", "form.*").select(*FORM_COLUMNS)


def stream_form_rejects(spark: SparkSession, state: str) -> DataFrame:
    """(path, reason) of every malformed document seen so far."""
    return read_log(spark, f"{state}/rejects", "path string, reason string").select("path", "reason").distinct()
