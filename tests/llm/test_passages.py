import numpy as np
import pytest

from hoopcast.llm.alignment import local_scores
from hoopcast.llm.benchmark_leaks import find_leaks
from hoopcast.llm.cutting import cut_words
from hoopcast.llm.passages import best_chains, repeated_passages
from tests.llm.texts import edited, prose, text


def plain_alignment(a, b):
    scores = np.zeros((len(a) + 1, len(b) + 1))
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            scores[i, j] = max(0, scores[i - 1, j - 1] + (1 if x == y else -0.5), scores[i - 1, j] - 0.5, scores[i, j - 1] - 0.5)
    return scores.max()


def test_alignment_equals_the_cell_by_cell_table():
    draw = np.random.default_rng(2)
    left, right = ([draw.integers(2, 7, draw.integers(0, 25)).astype(np.uint32) for _ in range(60)] for _ in range(2))
    assert np.allclose(local_scores(left, right), [plain_alignment(a, b) for a, b in zip(left, right)])


def test_finds_items_copied_and_edited(spark):
    items = [(i, text(1000 + i, 30)) for i in range(8)] + [(8, text(2000, 150)), (9, "three short words"), (10, None), (10, "")]
    docs = [(i, text(i, 400)) for i in range(30)]
    hidden = {1: prose(1000, 30), 2: edited(prose(1001, 30), 7), 3: [w.upper() + "," for w in prose(1002, 30)], 4: edited(prose(2000, 150), 9), 5: prose(1003, 8)}
    for i, words in hidden.items():
        own = prose(i, 400)
        docs[i] = (i, " ".join(own[:130] + words + own[130:]))
    docs += [(100, None), (101, ""), (1, docs[1][1])]
    found = find_leaks(spark.createDataFrame([(*d, 0) for d in docs], "id bigint, text string, score int"), spark.createDataFrame(items, "item_id int, text string"))
    rows = {(r.id, r.item_id): r for r in found.collect()}
    assert set(rows) == {(1, 0), (2, 1), (3, 2), (4, 8)}
    assert rows[1, 0].score == 1
    assert " ".join(prose(1000, 30)) in docs[1][1][rows[1, 0].start : rows[1, 0].stop]


def test_finds_an_edited_item_however_many_documents_hold_it(spark):
    item = prose(1000, 12)
    changed = item[:4] + ["changed"] + item[5:8] + ["altered"] + item[9:]
    docs = spark.createDataFrame([(i, " ".join(prose(i, 40) + changed + prose(100 + i, 40))) for i in range(30)], "id bigint, text string")
    found = find_leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id int, text string"))
    assert {r.id: r.score for r in found.collect()} == dict.fromkeys(range(30), 0.75)


def test_no_leaks_in_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, text(1, 50))], f"{c} bigint, text string") for c in ("id", "item_id"))
    assert find_leaks(docs.limit(0), items).collect() == []
    assert find_leaks(docs, items.limit(0)).collect() == []


@pytest.fixture()
def copied(spark):
    shared, longer = prose(900, 60), prose(901, 200)
    docs = {i: prose(i, 300) for i in range(12)}
    docs[3][100:100] = shared
    docs[5][20:20] = shared
    docs[7][250:250] = edited(shared, 15)
    docs[2], docs[9] = longer, longer[:100] + prose(902, 10) + longer[100:]
    docs[11] = prose(11, 300)[:100] + shared[:25] + prose(11, 300)[100:]
    return docs


def test_finds_repeated_passages_and_leaves_the_first(spark, copied):
    rows = [(i, " ".join(w), "x") for i, w in copied.items()] + [(50, None, "x"), (51, "", "x"), (None, " ".join(copied[3]), "x"), (5, " ".join(copied[5]), "x")]
    found = repeated_passages(spark.createDataFrame(rows, "id bigint, text string, start string"))
    spans = {(r.id, r.other): (r.start, r.stop, r.other_start, r.other_stop) for r in found.collect()}
    assert spans[5, 3] == (20, 80, 100, 160)
    assert spans[9, 2] == (0, 210, 0, 200)
    assert {i for i, _ in spans} == {5, 7, 9}
    start, stop = min(s[0] for k, s in spans.items() if k[0] == 7), max(s[1] for k, s in spans.items() if k[0] == 7)
    assert 250 <= start <= 265 and 295 <= stop <= 310
    assert repeated_passages(spark.createDataFrame([], "id bigint, text string")).collect() == []


def test_an_edited_passage_is_one_chain_after_a_longer_one():
    long, parts = np.arange(0, 150, 10), [np.arange(0, 15, 7) + i for i in (300, 322, 344)]
    place = np.concatenate([long, *parts])
    other = np.concatenate([long, *(p - 2 * i for i, p in enumerate(parts))])
    found = {(c.start, c.stop, c.other_start, c.other_stop) for c in best_chains(place, other)}
    assert found == {(0, 146, 0, 146), (300, 364, 300, 360)}


def test_cutting_joins_overlapping_spans(spark):
    docs = spark.createDataFrame([(i, "One two, three. Four five! Six seven.") for i in range(5)], "id bigint, text string")
    spans = spark.createDataFrame([(0, 0, 2), (1, 1, 3), (1, 2, 4), (1, 5, 6), (2, 5, 99), (3, 0, 99)], "id bigint, start int, stop int")
    found = dict(tuple(r) for r in cut_words(docs, spans).collect())
    assert found == {0: "three. Four five! Six seven.", 1: "One five! seven.", 2: "One two, three. Four five! ", 3: ""}


def test_a_passage_is_found_though_its_parts_stood_elsewhere(spark):
    shared = prose(900, 60)
    docs = {i: prose(i, 200) for i in range(1, 9)}
    for i, words in {1: shared[:30], 2: shared[30:], 3: shared, 4: shared, 5: shared[:30], 6: shared[30:], 7: shared}.items():
        docs[i][90:90] = words
    found = repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "id bigint, text string")).collect()
    assert {r.id for r in found} == {4, 7} and all((r.other, r.start, r.stop) == (3, 90, 150) for r in found)


def test_long_passages_of_texts_put_together_from_parts(spark):
    """Against all runs of 60 words: what an earlier text holds is reported, and hardly anything else."""
    draw = np.random.default_rng(6)
    parts = [prose(5000 + i, 20) for i in range(40)]
    docs = []
    for i in range(60):
        words = prose(i, 30)
        for _ in range(3):
            at = draw.integers(0, 36)
            words += sum(parts[at : at + draw.integers(1, 5)], []) + prose(300 + 3 * i + len(words), 25)
        docs.append(words)
    seen, repeated = set(), []
    for words in docs:
        runs = [" ".join(words[a : a + 60]) for a in range(len(words) - 59)]
        repeated.append({a + k for a, run in enumerate(runs) if run in seen for k in range(60)})
        seen.update(runs)
    found = repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "id bigint, text string")).collect()
    covered = [set().union(*(range(r.start, r.stop) for r in found if r.id == i)) for i in range(60)]
    wanted = sum(map(len, repeated))
    assert wanted > 1000 and sum(len(a & b) for a, b in zip(repeated, covered)) >= 0.97 * wanted
