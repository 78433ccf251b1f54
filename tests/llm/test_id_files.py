import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from hoopcast.llm.id_files import BLOCK_IDS, IdFile, IdWriter, pack_ids, read_id_files, unpack_ids, write_id_files
from hoopcast.llm.word_ids import WordIds
from tests.llm.texts import text


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_width_is_packed_and_read_at_any_place():
    draw = np.random.default_rng(2)
    for bits in range(1, 33):
        ids = draw.integers(0, 1 << bits, 77, dtype=np.uint64).astype(np.uint32)
        data = pack_ids(ids, bits)
        assert len(data) == -(-77 * bits // 8)
        for first, count in ((0, 77), (13, 5), (76, 1), (40, 0)):
            assert unpack_ids(data, bits, first, count).tolist() == ids[first : first + count].tolist()


def test_a_file_gives_back_documents_and_spans_across_blocks(scratch):
    draw = np.random.default_rng(3)
    documents = [draw.integers(0, 1 << 15, n, dtype=np.uint32) for n in (3, 0, BLOCK_IDS, 1, 2 * BLOCK_IDS + 7, 50)]
    writer = IdWriter(f"file://{scratch}/own/x.ids", 15)
    starts = [writer.add(ids) for ids in documents]
    writer.close()
    found = IdFile(f"{scratch}/own/x.ids")
    every = np.concatenate(documents)
    assert found.ids == every.size and found.documents.tolist() == [*starts, every.size]
    assert all(np.array_equal(found.document(n), ids) for n, ids in enumerate(documents))
    for start, stop in ((0, every.size), (BLOCK_IDS - 2, BLOCK_IDS + 9), (5, 5), (every.size - 1, every.size + 4)):
        assert np.array_equal(found[start:stop], every[start:stop])


def test_other_files_are_refused(scratch):
    for content in (b"", b"x" * 100):
        with open(f"{scratch}/other", "wb") as out:
            out.write(content)
        with pytest.raises(ValueError):
            IdFile(f"{scratch}/other")


def test_words_encoded_once_give_the_ids_of_whole_texts(vocabulary):
    coder, tokenizer = WordIds(vocabulary), Tokenizer.from_file(vocabulary)
    draw = random.Random(5)
    signs = list("aZé'’.,!? \n\t0½Σİ́ ŉßœ漢-_<|>s")
    texts = ["".join(draw.choices(signs, k=draw.randint(1, 30))) for _ in range(20_000)]
    texts += ["it's O'Neill's 'tis", "a<|endoftext|>b", "12,5 € 漢字 ﬁ", "́a", ""]
    for own in texts:
        assert np.frombuffer(coder.encode(own), "<u4").tolist() == tokenizer.encode(own, add_special_tokens=False).ids


def test_round_trip_in_order_of_id(spark, vocabulary):
    texts = [text(i, 30 * i) for i in range(20)] + [None, "", " ", "é " * 200_000]
    rows = [(1000 - i, t, 1, "x", 0) for i, t in enumerate(texts)] + [(7, texts[3], 2, "y", 0)] * 200 + [(None, "no id", 2, "y", 0)]
    docs = spark.createDataFrame(rows, "id bigint, text string, part int, file string, length int")
    found = sorted(read_id_files(write_id_files(docs)).collect(), key=lambda r: r.start)
    assert [r.id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in found] == [0, *np.cumsum([r.length for r in found])[:-1]]
    tokenizer = Tokenizer.from_file(vocabulary)
    wanted = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in rows}
    assert all(np.frombuffer(r.ids, "<u4").tolist() == wanted[r.id] and r.length == len(wanted[r.id]) for r in found)


def test_no_documents(spark):
    assert read_id_files(write_id_files(spark.createDataFrame([], "id bigint, text string"))).collect() == []
