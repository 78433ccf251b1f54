"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes the documents that the stage before it kept, works on all of
them, and returns documents of the same columns; the last one returns where
each piece of each document lies in the training sequences, with its token ids.
Columns other than doc_id, text and lang pass through unread.  Rows with a null
doc_id cannot be told apart and are dropped by the first stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.llm.benchmark_leaks import find_leaks
from hoopcast.llm.cutting import cut_words
from hoopcast.llm.language_mix import UNKNOWN, fit_languages, identify_languages
from hoopcast.llm.near_copies import group_near_copies
from hoopcast.llm.packing import pack_pieces
from hoopcast.llm.passages import repeated_passages
from hoopcast.llm.stored import settled, stored
from hoopcast.llm.tokens import token_pieces
from hoopcast.sources.tables import read_table


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), "text")


def _columns(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs``, known as ``docs`` in a join, with those named in ``changed`` replaced."""
    return [changed[c].alias(c) if c in changed else F.col(f"docs.`{c}`") for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is found: null texts and those without a letter.

    Fills a missing ``lang``.  Without any labelled document there is no model
    and every document goes.
    """
    model = fit_languages(docs)
    found = identify_languages(_texts(docs), model).where(F.col("lang") != UNKNOWN)
    named = found.where("id IS NOT NULL").select("id", "lang").dropDuplicates(["id"]).alias("found")
    joined = docs.alias("docs").join(named, F.col("docs.doc_id") == F.col("found.id"))
    return joined.select(_columns(docs, lang=F.coalesce("docs.lang", "found.lang")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = settled(lambda: group_near_copies(_texts(docs)), "groups")
    kept = groups.where(F.col("id") == F.col("group")).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document left without a word goes.

    ``n_chars`` is brought up to date where the documents have it.
    """
    spans = settled(lambda: repeated_passages(_texts(docs)), "repeated_passages")
    joined = docs.alias("docs").join(cut_words(_texts(docs), spans).alias("cut"), F.col("docs.doc_id") == F.col("cut.id"), "left")
    uncut = F.col("cut.text").isNull()
    changed = {"text": F.coalesce("cut.text", "docs.text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(uncut, F.col("docs.n_chars")).otherwise(F.length("cut.text")).cast(docs.schema["n_chars"].dataType)
    return joined.where(uncut | F.col("cut.text").rlike(r"[\p{L}\p{N}]")).select(_columns(docs, **changed))


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, exactly or edited."""
    leaks = settled(lambda: find_leaks(_texts(docs), read_table(spark, sf_dir, "benchmark")), "leaks")
    return docs.join(leaks.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents, two bytes each, into sequences of 1024."""
    return pack_pieces(token_pieces(_texts(docs), id_bytes=2)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaked_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``, storing what each returns."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
