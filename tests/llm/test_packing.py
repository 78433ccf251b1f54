import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from hoopcast.llm.packing import pack_pieces, plan_sequences
from hoopcast.llm.tokens import token_pieces
from tests.llm.texts import text


def fewest_by_best_fit(counts):
    free = []
    for length in np.repeat(np.arange(counts.size), counts)[::-1]:
        room = min((r for r in free if r >= length), default=None)
        if room is None:
            free.append(counts.size - 1 - length)
        else:
            free[free.index(room)] -= length
    return len(free)


def test_plans_place_every_piece_and_need_few_sequences():
    draw = np.random.default_rng(4)
    for low, high, pieces in ((1, 64, 1500), (20, 40, 700), (33, 64, 90), (5, 6, 1000), (1, 2, 1)):
        counts = np.bincount(draw.integers(low, high + 1, pieces), minlength=65)
        plan = plan_sequences(counts)
        assert all(sum(config) <= 64 for config, _ in plan)
        assert np.array_equal(sum(np.bincount(c, minlength=65) * n for c, n in plan), counts)
        assert sum(n for _, n in plan) <= 1.01 * fewest_by_best_fit(counts) + 1


def test_round_trip_of_token_ids(spark):
    texts = [text(i, 40 * i) for i in range(12)] + [None, "", " ", "it's 12,5 €\n\n漢字", "a" * 5000, "<|endoftext|> inside"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(0, texts[0], 1, "x")] * 300
    pieces = token_pieces(spark.createDataFrame(rows, "id bigint, text string, piece int, ids string"), capacity=128)
    packed = pack_pieces(pieces.selectExpr("*", "crc32(ids) AS _part"), capacity=128).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, t in enumerate(texts[1:], 1):
        own = packed[packed["id"] == i].sort_values("piece")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own["ids"]])
        assert ids.tolist() == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert own["start"].tolist() == [0, *np.cumsum(own["length"])[:-1]]
        assert (own["length"][1:] == 128).all()
        assert [zlib.crc32(x) for x in own["ids"]] == own["_part"].tolist()
    assert (packed["id"] == 0).sum() == 301
    for _, row in packed.sort_values("offset").groupby("sequence_id"):
        assert row["offset"].tolist() == [0, *np.cumsum(row["length"])[:-1]]
        assert row["length"].sum() <= 128


def test_lengths_that_do_not_fit(spark):
    rows = spark.createDataFrame([(1, 5), (2, None), (3, 0), (4, 11), (5, 10)], "id bigint, length bigint")
    found = {r.id: (r.sequence_id is None, r.offset) for r in pack_pieces(rows, capacity=10).collect()}
    assert found == {1: (False, 0), 2: (True, None), 3: (True, None), 4: (True, None), 5: (False, 0)}
    assert pack_pieces(rows.limit(0)).collect() == []
