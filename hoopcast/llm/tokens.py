"""Token ids of whole texts, cut into pieces of bounded length."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from hoopcast.llm.words import text_slices

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_ID = 2


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary stored at ``path`` as one ``base64 rank`` pair per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024, id_bytes: int = 4) -> DataFrame:
    """Token ids of every text of ``docs`` (id, text), ended by id 2 and cut to ``capacity``.

    Returns id, piece (from 0), start (ids of the text before the piece),
    length, ids (little-endian unsigned numbers of ``id_bytes`` bytes; 2 are
    enough for a vocabulary of up to 65,536 tokens).  Only a longer text is
    cut, into full pieces after a first one that takes the remainder.  A null
    text counts as empty, so every row has at least one piece; repeated rows
    have pieces of their own.  ``vocabulary`` is a rank file that every
    executor can open, by default ``byte_bpe_50k.tiktoken`` in the folder that
    TOKENIZER_DIR names.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        for batch, texts in text_slices(batches):
            coded = [
                np.append(encoding.encode_to_numpy(t, allowed_special="all" if END_OF_TEXT in t else set(), disallowed_special=()), np.uint32(END_ID))
                for t in texts
            ]
            sizes = np.array([c.size for c in coded])
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(texts)), counts)
            piece = np.arange(row.size) - np.repeat(np.cumsum(counts) - counts, counts)
            first = sizes - (counts - 1) * capacity
            start = np.where(piece > 0, first[row] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first[row])
            ends = np.concatenate(([0], np.cumsum(length) * id_bytes)).astype(np.int32)
            data = pa.py_buffer(np.concatenate(coded).astype(f"<u{id_bytes}"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                 pa.Array.from_buffers(pa.binary(), row.size, [None, pa.py_buffer(ends), data])],
                names=["id", "piece", "start", "length", "ids"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(cut, f"id {kind}, piece int, start bigint, length bigint, ids binary")
