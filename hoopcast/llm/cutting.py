"""Cut passages out of documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.words import split_words


def cut_words(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the words ``start`` to ``stop`` of each row of ``spans`` (id, start, stop) from ``docs`` (id, text).

    Returns id and text for every document with a span.  Overlapping spans are
    joined; what follows a span's last word up to the next word goes with it.
    """
    kind = docs.schema["id"].dataType.simpleString()
    cuts = spans.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, holes in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                words = split_words([text])
                kept, at = [], 0
                for hole in holes:
                    if hole["stop"] <= at or hole["start"] >= words.start.size:
                        continue
                    first = words.start[at] if at else 0
                    if hole["start"] > at or (not at and hole["start"] == 0):
                        kept.append(text[first : words.start[max(hole["start"], at)]])
                    at = hole["stop"]
                if at < words.start.size:
                    kept.append(text[words.start[at] if at else 0 :])
                texts.append("".join(kept))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], names=["id", "text"])

    return docs.select("id", "text").join(cuts, "id").where("text IS NOT NULL").mapInArrow(cut, f"id {kind}, text string")
