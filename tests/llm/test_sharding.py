from hoopcast.llm.sharding import assign_shards, shard_directory, write_shards
from tests.llm.texts import text


def test_every_shard_fits_whatever_repeats(spark, scratch):
    rows = [(i, text(i, 20 + i % 50)) for i in range(500)]
    hot = [(7, "the same row")] * 700 + [(i, "a common text") for i in range(1000, 1400)] + [(9, text(i, 30)) for i in range(300)]
    odd = [(2000, None), (2001, ""), (None, "no id"), (2002, "long " * 2000)]
    docs = spark.createDataFrame([(*r, "s") for r in rows + hot + odd], "id bigint, text string, shard string")
    found = assign_shards(docs, 4000).toPandas()
    assert len(found) == len(rows + hot + odd)
    shards = found.groupby("shard")["bytes"].agg(["sum", "max"])
    assert (shards["sum"][shards["max"] <= 4000] <= 4000).all()
    assert found["bytes"].sum() == sum(len((t or "").encode()) for _, t in rows + hot + odd)
    unique = docs.limit(500)
    write_shards(unique, assign_shards(unique, 4000), f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 500


def test_only_buckets_over_the_limit_are_split(spark):
    sizes = spark.createDataFrame([(0, 5), (1 << 62, 5), (-1, 3), (-(1 << 63), 3)], "hash bigint, bytes bigint")
    found = {(r.depth, r.prefix, r.bytes) for r in shard_directory(sizes, 6).collect()}
    assert found == {(1, 1, 6), (2, 0, 5), (2, 1, 5)}
    assert shard_directory(sizes.limit(0), 6).collect() == []
