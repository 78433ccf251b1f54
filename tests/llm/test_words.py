import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopcast.llm.words import ngram_keys, split_words, text_slices


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("aZ9 ,.\néÉß\t", max_size=30), max_size=6))
def test_words_are_the_runs_of_letters_and_digits(texts):
    found = split_words(texts)
    expected = [(i, m.start(), m.end(), m.group().lower()) for i, t in enumerate(texts) for m in re.finditer(r"[^\W_]+", t)]
    assert list(zip(found.text, found.start, found.stop)) == [e[:3] for e in expected]
    keys = dict(zip([e[3] for e in expected], found.key.tolist()))
    assert [keys[e[3]] for e in expected] == found.key.tolist()
    assert len(set(keys.values())) == len(keys)


def test_ideographs_are_words_of_their_own():
    found = split_words(["ab漢字cd"])
    assert list(zip(found.start, found.stop)) == [(0, 2), (2, 3), (3, 4), (4, 6)]


def test_ngrams_stay_within_a_text():
    words = split_words(["one two three", "four", "one two three four"])
    first, keys = ngram_keys(words, 3)
    assert first.tolist() == [0, 4, 5]
    assert keys[0] == keys[1] != keys[2]


def test_slices_hold_every_row_whatever_its_length():
    import pyarrow as pa

    texts = ["a" * 300_000, None, "b" * 900_000, "", "c" * 10, "d" * 400_000]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(texts)], names=["id", "text"])
    slices = list(text_slices([batch]))
    assert [i for b, _ in slices for i in b.column("id").to_pylist()] == list(range(6))
    assert [t for _, ts in slices for t in ts] == [t or "" for t in texts]
    assert all(np.sum([len(t) for t in ts]) <= 1 << 19 or len(ts) == 1 for _, ts in slices)
