import corpus_pipeline
from tests.llm.texts import edited, prose, text


def test_stages_take_effect_and_keep_the_rest(spark, scratch):
    item = prose(700, 30)
    docs = {i: prose(i, 200) for i in range(20)}
    docs[4] = edited(docs[3], 60)
    docs[6] = docs[5][:90] + prose(60, 150)
    docs[8] = docs[8] + item
    rows = [(i, " ".join(w), "aa" if i % 5 else None, "s", 1, "x") for i, w in docs.items()]
    rows += [(50, None, None, None, None, None), (51, "...", "aa", "s", 3, "x"), (2, " ".join(docs[2]), "aa", "s", 1, "x"), (None, text(99, 50), "aa", "s", 1, "x")]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, `id.group` string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    ids = []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before, kept = kept, stage(spark, kept, scratch)
        kept.write.parquet(f"{scratch}/{i}")
        kept = spark.read.parquet(f"{scratch}/{i}")
        assert i == 4 or kept.columns == before.columns
        ids.append({r.doc_id for r in kept.select("doc_id").collect()})
        if name == "repeated passages":
            texts = {r.doc_id: r.text for r in kept.collect()}
            assert texts[6].split() == docs[6][90:] and texts[5].split() == docs[5]
    everyone = set(range(20))
    assert ids == [everyone, everyone - {4}, everyone - {4}, everyone - {4, 8}, everyone - {4, 8}]
    assert kept.count() == corpus_pipeline.run(spark, scratch).count()
