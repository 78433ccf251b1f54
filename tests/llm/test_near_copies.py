from collections import Counter

import numpy as np

from hoopcast.llm.components import connected_groups
from hoopcast.llm.darts import signatures
from hoopcast.llm.near_copies import group_near_copies
from tests.llm.texts import edited, prose, text


def brute_force(rows, least=0.8):
    """Smallest id of each group of texts whose bags of five-word shingles are alike."""
    bags = {i: Counter(zip(*(t.lower().split()[k:] for k in range(5)))) if len(t.split()) >= 5 else Counter([tuple(t.lower().split())]) for i, t in rows}
    group = {i: i for i in bags}
    for i in sorted(bags):
        for j in bags:
            if j < i and (bags[i] & bags[j]).total() >= least * (bags[i] | bags[j]).total():
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_equals_comparing_all_pairs(spark):
    rows = [(i, text(i, 120)) for i in range(20)]
    rows += [(100 + i, text(i % 4, 120)) for i in range(40)]
    rows += [(200 + i, " ".join(edited(prose(i % 5, 120), 30 + 13 * (i % 4)))) for i in range(20)]
    rows += [(300, "two words"), (301, "Two words"), (302, "other words"), (303, "a b c d e " * 50), (304, "a b c d e " * 20)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "id bigint, text string, group string")
    assert {r.id: r.group for r in group_near_copies(docs).collect()} == brute_force(rows)


def test_finds_copies_among_many_texts_of_one_template(spark):
    template = prose(50, 100)
    rows = [(i, " ".join(template + prose(1000 + i // 2, 2) + prose(2000 + i, 12))) for i in range(400)]
    expected = brute_force(rows)
    assert len(set(expected.values())) == 200
    assert {r.id: r.group for r in group_near_copies(spark.createDataFrame(rows, "id bigint, text string")).collect()} == expected


def test_texts_without_words_and_rows_without_ids(spark):
    rows = [(1, None), (2, None), (3, ""), (4, "... !"), (5, "same text"), (5, "same text"), (None, "same text"), (6, "same text")]
    found = group_near_copies(spark.createDataFrame(rows, "id bigint, text string")).collect()
    assert sorted((r.id or 0, r.group or 0) for r in found) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (5, 5), (6, 5)]
    assert group_near_copies(spark.createDataFrame([], "id bigint, text string")).collect() == []


def test_signatures_agree_as_often_as_sets_are_alike():
    draw = np.random.default_rng(0)
    keys = draw.integers(1, 1 << 60, 300).astype(np.uint64)
    sets = [keys[:200], keys[100:300], np.repeat(keys[:50], 3), keys[:50], keys[:1]]
    owner = np.repeat(np.arange(5), [len(s) for s in sets])
    found = signatures(owner, np.concatenate(sets), 6, 4000)
    alike = [(found[a] == found[b]).mean() for a, b in ((0, 1), (2, 3), (3, 4))]
    assert np.allclose(alike, [1 / 3, 1 / 3, 1 / 50], atol=0.03)
    assert (found[:5] > 0).all() and (found[5] == 0).all()


def test_groups_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 400)] + [(500, 500), (60, 30), (7, 6)]
    found = {r.id: r.group for r in connected_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {i: 100 for i in range(101, 400)}
