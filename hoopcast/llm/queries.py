"""Jobs over a folder of tables: each reads its table whole and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.llm.benchmark_leaks import find_leaks
from hoopcast.llm.id_files import read_id_files, write_id_files
from hoopcast.llm.language_mix import fit_languages, identify_languages
from hoopcast.llm.near_copies import group_near_copies
from hoopcast.llm.nearest_vectors import highest_products
from hoopcast.llm.packing import pack_pieces
from hoopcast.llm.passages import repeated_passages
from hoopcast.llm.sharding import assign_shards
from hoopcast.llm.text_quality import judge_quality
from hoopcast.llm.tokens import token_pieces
from hoopcast.llm.toxicity import fit_examples, score_toxicity
from hoopcast.llm.url_rules import judge_urls
from hoopcast.sources.tables import read_table

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

SHARD_BYTES = 32 << 20


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in five, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def stored_texts(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """The documents as id and text, with the columns ``more``; any other column of the table stays behind."""
    return read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text", *more)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings most like every fiftieth one, by whole-number inner product."""
    table = read_table(spark, folder, "embeddings")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.where(sound).select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    found = highest_products(vectors, F.col("id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl may keep each stored page, by the host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select(F.col("page_id").alias("id"), "url")
    return judge_urls(pages, rules).withColumnRenamed("id", "page_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from the documents not held out."""
    docs = stored_texts(spark, folder, "lang")
    model = fit_languages(docs.where(~held_out(F.col("id"))))
    found = identify_languages(docs, model)
    return found.select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), F.col("lang").alias("lang_pred"),
        F.col("share").alias("score"), "languages", "shares",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to; one document of each is kept."""
    docs = stored_texts(spark, folder)
    found = group_near_copies(docs)
    return found.select(F.col("id").alias("doc_id"), F.col("group").alias("group_id"), (F.col("id") == F.col("group")).alias("kept"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences of 1024 tokens."""
    docs = stored_texts(spark, folder)
    pieces = token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces).withColumnRenamed("id", "doc_id")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, exactly or edited."""
    docs = stored_texts(spark, folder)
    found = find_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that a document repeats from an earlier one."""
    docs = stored_texts(spark, folder)
    found = repeated_passages(docs)
    return found.withColumnRenamed("id", "doc_id").withColumnRenamed("other", "other_doc_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of at most 32 MiB of text that every document is stored in."""
    docs = stored_texts(spark, folder)
    return assign_shards(docs, SHARD_BYTES).withColumnRenamed("id", "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from the labelled documents not held out."""
    docs = stored_texts(spark, folder)
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), "toxic").where(~held_out(F.col("id")))
    found = score_toxicity(docs, fit_examples(docs, labels))
    return found.select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every document reads like the documents labelled as good."""
    docs = stored_texts(spark, folder, "lang")
    good = read_table(spark, folder, "labels").where("quality = 1").select(F.col("doc_id").alias("id"))
    return judge_quality(docs, good).withColumnRenamed("id", "doc_id")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the token ids of every document lie in the training files, and their checksum as read back."""
    docs = stored_texts(spark, folder)
    found = read_id_files(write_id_files(docs))
    return found.select(F.col("id").alias("doc_id"), "start", F.col("length").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
