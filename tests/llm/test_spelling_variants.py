import random

import numpy as np

from hoopcast.llm import spelling_variants
from hoopcast.llm.spelling_variants import common_prefixes, count_words, group_variants


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return out - {word}


def brute_force(counts, letters, ratio=10):
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in edits(word, letters) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
        rows[word] = len(near)
    out = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        out.append((word, form, root, n, rows[word], form and counts[form]))
    return sorted(out)


def made_up_words(seed, size, letters, longest):
    draw = random.Random(seed)
    words = {"".join(draw.choices(letters, k=draw.randint(1, longest))) for _ in range(size)}
    return {w: int(10 ** draw.uniform(0, 5)) for w in words}


def test_equals_brute_force(spark, monkeypatch):
    for seed, (letters, longest, size) in enumerate((("ab", 9, 700), ("aé漢z", 6, 900), ("abcdefgh", 5, 3000))):
        counts = made_up_words(seed, size, letters, longest)
        counts["a" * 5000], counts["a" * 5001], counts["b" + "a" * 5000] = 7, 70, 7000
        frame = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 3, "x"), ("q", None, "x")], "word string, n bigint, key string")
        assert sorted(tuple(r) for r in group_variants(frame).collect()) == brute_force(counts, letters + "b")


def test_common_halves_are_dealt_into_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "GROUP_ROWS", 20)
    counts = {f"common{w}": n for w, n in made_up_words(9, 800, "abc", 6).items()}
    frame = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert sorted(tuple(r) for r in group_variants(frame).collect()) == brute_force(counts, "abcomn")


def test_shared_prefixes():
    words = ["a", "ab", "abc", "abd", "b", "b"]
    length = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode(), np.uint8)
    assert common_prefixes(letters, np.cumsum(length) - length, length).tolist() == [0, 1, 2, 2, 0, 1]


def test_words_are_whole_runs_of_latin_letters(spark):
    rows = [("Straße STRASSE straße", 1), ("Éclair éclair Éclair", 1), ("short_underscore 7letters", 1), (None, 1), ("", 1), ("letters underscore漢letters", 1)]
    found = count_words(spark.createDataFrame(rows, "text string, n int"), letters=6, least=2)
    assert {r.word: r.n for r in found.collect()} == {"straße": 2, "Éclair": 2, "letters": 3, "underscore": 2}


def test_no_words(spark):
    assert group_variants(count_words(spark.createDataFrame([], "text string"))).collect() == []
