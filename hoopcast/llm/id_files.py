"""Token ids in binary files, each id in as few bits as the vocabulary needs.

A file is written in one pass and read at any place:

* blocks of up to ``BLOCK_IDS`` ids, packed with the lowest bit first, each
  block filled up to a whole byte (16-bit ids are thus plain little-endian
  numbers that NumPy can map);
* for each block its first id's number and its byte offset, then for each
  document its first id's number, all as little-endian unsigned 64-bit numbers;
* a footer: the bits of an id, the number of blocks, documents and ids, and
  ``MAGIC``.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.llm.stored import stored
from hoopcast.llm.word_ids import WordIds
from hoopcast.llm.words import text_slices
from hoopcast.storage import job_dir

MAGIC = b"IDBLOCKS"
FOOTER = struct.Struct("<QQQQ8s")
BLOCK_IDS = 1 << 16
END_ID = 2
READ_IDS = 1 << 22


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each (1 to 32), filled up to a whole byte."""
    single = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(single[:, :bits], bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from number ``first`` on of what ``pack_ids`` returned."""
    start, stop = first * bits, (first + count) * bits
    single = np.unpackbits(np.frombuffer(data, np.uint8)[start // 8 : -(-stop // 8)], bitorder="little")
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = single[start % 8 : start % 8 + stop - start].reshape(count, bits)
    return np.packbits(wide, bitorder="little").view("<u4")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that ``path`` names, and the path within it."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme == "file":
        path = "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(path)


class IdWriter:
    """Writes one file; ``add`` takes the ids of one document after another."""

    def __init__(self, path: str, bits: int):
        system, place = _open(path)
        system.create_dir(os.path.dirname(place), recursive=True)
        self.out = system.open_output_stream(place)
        self.bits, self.ids, self.waiting, self.held = bits, 0, [], 0
        self.blocks: list[tuple[int, int]] = []
        self.documents: list[int] = []

    def add(self, ids: np.ndarray) -> int:
        """Append a document; returns the number of its first id."""
        first = self.ids
        self.documents.append(first)
        self.ids += ids.size
        self.waiting.append(ids)
        self.held += ids.size
        if self.held >= BLOCK_IDS:
            self._write_blocks(BLOCK_IDS)
        return first

    def _write_blocks(self, least: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        at = 0
        while ids.size - at >= least and at < ids.size:
            block = ids[at : at + BLOCK_IDS]
            self.blocks.append((self.ids - ids.size + at, self.out.tell()))
            self.out.write(pack_ids(block, self.bits))
            at += block.size
        self.waiting, self.held = [ids[at:]], ids.size - at

    def close(self) -> None:
        """Write what is left, the tables and the footer."""
        self._write_blocks(1)
        self.out.write(np.array(self.blocks, "<u8").tobytes())
        self.out.write(np.array(self.documents, "<u8").tobytes())
        self.out.write(FOOTER.pack(self.bits, len(self.blocks), len(self.documents), self.ids, MAGIC))
        self.out.close()


class IdFile:
    """Ids of one file, read where asked for: ``file[start:stop]`` or ``file.document(n)``."""

    def __init__(self, path: str):
        system, place = _open(path)
        self.data = system.open_input_file(place)
        end = self.data.size() - FOOTER.size
        if end < 0:
            raise ValueError(f"{path} is no file of packed ids")
        self.bits, blocks, documents, self.ids, magic = FOOTER.unpack(self.data.read_at(FOOTER.size, end))
        if magic != MAGIC:
            raise ValueError(f"{path} is no file of packed ids")
        table = np.frombuffer(self.data.read_at(8 * (2 * blocks + documents), end - 8 * (2 * blocks + documents)), "<u8").astype(np.int64)
        self.first, self.offset = np.append(table[: 2 * blocks : 2], self.ids), np.append(table[1 : 2 * blocks : 2], end - 8 * (2 * blocks + documents))
        self.documents = np.append(table[2 * blocks :], self.ids)

    def __getitem__(self, span: slice) -> np.ndarray:
        start, stop, _ = span.indices(self.ids)
        if stop <= start:
            return np.zeros(0, np.uint32)
        low, high = np.searchsorted(self.first, start, side="right") - 1, np.searchsorted(self.first, stop)
        data = self.data.read_at(int(self.offset[high] - self.offset[low]), int(self.offset[low]))
        parts = []
        for block in range(low, high):
            at, until = max(start, self.first[block]), min(stop, self.first[block + 1])
            inside = data[self.offset[block] - self.offset[low] : self.offset[block + 1] - self.offset[low]]
            parts.append(unpack_ids(inside, self.bits, int(at - self.first[block]), int(until - at)))
        return np.concatenate(parts)

    def document(self, number: int) -> np.ndarray:
        """Ids of the document at place ``number`` of the file."""
        return self[self.documents[number] : self.documents[number + 1]]


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def write_id_files(docs: DataFrame, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the token ids of ``docs`` (id, text) to binary files in ascending order of id.

    Every text is encoded whole and ended by id 2; a null text counts as empty.
    Returns the stored index, one row per input row: id, file, part (files in
    order), first (number of its first id in the file) and length.  Null ids
    come first; repeated ids lie side by side, ordered by a hash of their text.

    ``tokenizer`` is a tokenizer file that every executor can open and that
    drops white space, by default ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names.  ``folder`` is a new folder that all executors share,
    by default one below the session's shared folder.  Each task writes one
    file under a name of its own and the index lists only files of finished
    tasks, so a task that is lost and repeated leaves at most a file that no
    row names.  The size of a file follows the size of Spark's shuffle partitions.
    """
    target = (folder or job_dir(docs.sparkSession, "id_files")).rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        part, out, coder = TaskContext.get().partitionId(), None, _word_ids(path)
        name = f"{target}/part-{part:06d}-{uuid.uuid4().hex}.ids"
        for batch, texts in text_slices(batches):
            out = out or IdWriter(name, (coder.tokenizer.get_vocab_size() - 1).bit_length())
            coded = [np.append(np.frombuffer(coder.encode(text), "<u4"), np.uint32(END_ID)) for text in texts]
            first = [out.add(ids) for ids in coded]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([name] * len(texts)), pa.array([part] * len(texts), pa.int32()),
                 pa.array(first, pa.int64()), pa.array([ids.size for ids in coded], pa.int64())],
                names=["id", "file", "part", "first", "length"],
            )
        if out:
            out.close()

    kind = docs.schema["id"].dataType.simpleString()
    ordered = docs.select("id", "text", F.xxhash64("text").alias("tie")).repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    index = ordered.select("id", "text").mapInArrow(write, f"id {kind}, file string, part int, first bigint, length bigint")
    return stored(index, "id_index")


def read_id_files(index: DataFrame) -> DataFrame:
    """Read the documents that ``index`` lists back from their files.

    Returns id, start (ids of all documents before it, over all files of the
    index), length and ids (little-endian unsigned 32-bit numbers).  Any rows of
    the index of ``write_id_files`` can be read, as each names its own place;
    ``start`` then counts the rows that are read.
    """
    sizes = index.groupBy("part", "file").agg(F.sum("length").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    placed = index.join(before, "file").withColumn("start", F.col("before") + F.coalesce(F.sum("length").over(own), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, data = None, None
        for batch in batches:
            files = batch.column("file").to_pylist()
            first, length = (batch.column(c).to_numpy() for c in ("first", "length"))
            at = 0
            while at < len(files):
                stop = at + 1
                while stop < len(files) and files[stop] == files[at] and first[stop] == first[stop - 1] + length[stop - 1] and first[stop] - first[at] < READ_IDS:
                    stop += 1
                if files[at] != name:
                    name, data = files[at], IdFile(files[at])
                ids = data[int(first[at]) : int(first[stop - 1] + length[stop - 1])]
                ends = np.append(0, np.cumsum(length[at:stop]) * 4).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), stop - at, [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                own = batch.slice(at, stop - at)
                yield pa.RecordBatch.from_arrays([own.column("id"), own.column("start"), own.column("length"), packed], names=["id", "start", "length", "ids"])
                at = stop

    kind = index.schema["id"].dataType.simpleString()
    return placed.select("id", "file", "first", "length", "start").mapInArrow(read, f"id {kind}, start bigint, length bigint, ids binary")
