"""Box-score files in one zip archive per season folder.

A crawl leaves thousands of small files, which file systems and readers handle
badly.  Every document becomes a member of the archive of its folder; the time
it was stored, to the microsecond, is kept as the member's comment.  Archives
are written as a stream and read in slices, so neither needs a whole season in
memory and a large archive is read by several tasks.
"""

from __future__ import annotations

import uuid
import zipfile
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.functions.columns import path_folder
from hoopcast.sources.tables import finish_version, latest_version, new_version
from hoopcast.storage import file_system

# Archive bytes that one task reads.
SLICE_BYTES = 32 << 20
BATCH_DOCUMENTS = 1000


def _member(path: str, at: pd.Timestamp) -> zipfile.ZipInfo:
    member = zipfile.ZipInfo(path, (max(at.year, 1980), *at.timetuple()[1:6]))
    member.comment = at.isoformat().encode()
    member.compress_type = zipfile.ZIP_DEFLATED
    return member


def _write_archive(path: str, rows: Iterator) -> int:
    """Write one archive of ``rows`` (path, text, stored_at); it takes its name once it is whole."""
    system, final = file_system(path)
    folder = final.rpartition("/")[0]
    part, documents = f"{folder}/_{uuid.uuid4().hex}", 0
    system.create_dir(folder, recursive=True)
    with system.open_output_stream(part) as out, zipfile.ZipFile(out, "w") as archive:
        for row in rows:
            archive.writestr(_member(row.path, row.stored_at), row.text.encode())
            documents += 1
    system.move(part, final)
    return documents


def write_archives(docs: DataFrame, root: str) -> str:
    """Write ``docs`` (path, text, stored_at) below ``root``, one archive for each first segment of a path.

    The archives form a new version of ``root`` that replaces the earlier one
    once all are written; its folder is returned.  Paths must be unique and no
    column null.  A season's archive is written by one task, document after
    document; a repeated task writes the same archive again under a name of its
    own before it takes the place of the first.
    """
    spark = docs.sparkSession
    target = new_version(spark, root)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame.itertuples(index=False))
        done = [(folder, _write_archive(f"{target}/{quote(folder, safe='')}.zip", own)) for folder, own in groupby(rows, key=attrgetter("folder"))]
        yield pd.DataFrame(done, columns=["folder", "documents"])

    rows = docs.select(path_folder("path").alias("folder"), "path", "text", F.col("stored_at").cast("timestamp_ntz").alias("stored_at"))
    written = rows.repartition("folder").sortWithinPartitions("folder", "path").mapInPandas(write, "folder string, documents bigint")
    written.agg(F.sum("documents")).collect()
    finish_version(spark, target)
    return target


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every document (folder, path, text, stored_at) of the archives last written below ``root``."""
    schema = "path string, text string, stored_at timestamp_ntz"
    target = latest_version(spark, root)
    system, place = file_system(target)
    files = [f for f in system.get_file_info(FileSelector(place)) if f.base_name.endswith(".zip")]
    slices = [(f"{target}/{f.base_name}", i, n) for f in files for n in [-(-f.size // SLICE_BYTES)] for i in range(n)]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, first, step in frame.itertuples(index=False):
                own, at = file_system(name)
                with own.open_input_file(at) as data, zipfile.ZipFile(data) as archive:
                    members = archive.infolist()
                    members = members[first * len(members) // step : (first + 1) * len(members) // step]
                    for start in range(0, len(members), BATCH_DOCUMENTS):
                        some = members[start : start + BATCH_DOCUMENTS]
                        yield pd.DataFrame({
                            "path": [m.filename for m in some], "text": [archive.read(m).decode() for m in some], "stored_at": pd.to_datetime([m.comment.decode() for m in some], format="ISO8601")})

    if not slices:
        found = spark.createDataFrame([], schema)
    else:
        found = spark.createDataFrame(slices, "name string, first int, step int").repartition(len(slices), "name", "first").mapInPandas(read, schema)
    return found.select(path_folder("path").alias("folder"), "path", "text", "stored_at")
