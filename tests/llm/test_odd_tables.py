"""Every job over tables with columns of clashing names, repeated and null ids, a very long text, and no rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hoopcast.llm import queries
from tests.llm.texts import prose, text

JOBS = [
    queries.similar_embeddings, queries.benchmark_passages, queries.packed_documents, queries.document_passages, queries.document_toxicity,
    queries.document_shards, queries.document_copies, queries.document_quality, queries.page_verdicts, queries.document_languages,
    queries.encoded_documents, corpus_pipeline.run,
]
ONE_ROW_EACH = {"document_toxicity", "document_shards", "document_copies", "document_quality", "document_languages", "encoded_documents"}
CLASHING = ["id", "text2", "_found", "_cut", "group", "length", "key", "found", "docs"]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Made-up tables: one folder with odd rows, one with empty tables."""
    docs = [(i, text(i, 60), "ab"[i % 2], "s", 1) for i in range(1, 31)] + [(1, text(1, 60), "b", "s", 1)] * 2
    docs += [(40, None, None, None, None), (41, "", "a", "s", 0), (42, " ".join(prose(1, 700) * 1000), "a", "s", 1), (None, text(50, 60), "a", "s", 1)]
    tables = {
        "documents": (docs, "doc_id bigint, text string, lang string, source string, n_chars int"),
        "embeddings": ([(i, [0.1 * i, 1.0], i % 3) for i in (0, 0, 50, 51, 52)] + [(None, [1.0, 1.0], 1), (53, None, 1)], "vec_id bigint, embedding array<float>, label int"),
        "pages": ([(1, "http://a.net/x"), (1, None), (None, "http://example.net/en/")], "page_id bigint, url string"),
        "benchmark": ([(1, text(3, 60)), (1, None)], "item_id int, text string"),
        "labels": ([(i, 1, int(i % 4 == 0)) for i in range(1, 20)] + [(1, None, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int"),
    }
    out = {}
    for kind in ("odd", "empty"):
        out[kind] = str(tmp_path_factory.mktemp(kind))
        for name, (rows, schema) in tables.items():
            frame = spark.createDataFrame(rows if kind == "odd" else [], schema)
            frame.select("*", *[F.lit("x").alias(c) for c in CLASHING]).write.parquet(f"{out[kind]}/{name}.parquet")
    return out | {"rows": len(docs)}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_odd_and_empty_tables(spark, folders, job):
    found = job(spark, folders["odd"]).collect()
    assert found
    if job.__name__ in ONE_ROW_EACH:
        assert len(found) == folders["rows"]
    assert job(spark, folders["empty"]).collect() == []


def test_repeated_queries_keep_their_ranks(spark, folders):
    found = queries.similar_embeddings(spark, folders["odd"]).where("query_id = 0").orderBy("rank").collect()
    assert [r["rank"] for r in found] == [1, 2, 3] and [r.vec_id for r in found] == [50, 51, 52]
