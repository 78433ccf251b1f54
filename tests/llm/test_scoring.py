import numpy as np

from hoopcast.llm.language_mix import fit_languages, identify_languages
from hoopcast.llm.text_quality import BITS, fit_model, judge_quality
from hoopcast.llm.toxicity import ALIKE, alike_examples, fit_examples, index_words, nearest_examples, score_toxicity
from tests.llm.texts import prose

# Made-up languages with syllables of their own.
NORTH, SOUTH = ["ka", "lo", "mi", "ren", "tu", "sha"], ["vor", "bel", "dis", "an", "per", "gol"]


def written(seed, words, syllables):
    return " ".join(prose(seed, words, syllables))


def test_languages_of_pure_mixed_and_empty_texts(spark):
    learn = [("n", written(i, 80, NORTH)) for i in range(20)] + [("s", written(i, 80, SOUTH)) for i in range(20)] + [(None, "x y"), ("n", None)]
    model = fit_languages(spark.createDataFrame(learn, "lang string, text string"))
    rows = [(1, written(90, 50, NORTH)), (2, written(91, 50, SOUTH)), (3, written(92, 90, NORTH) + " " + written(93, 30, SOUTH)), (4, None), (5, "12 ... !"), (6, "Kalo"), (6, "Kalo")]
    found = identify_languages(spark.createDataFrame([(*r, "zz") for r in rows], "id bigint, text string, lang string"), model).collect()
    by_id = {r.id: r for r in found}
    assert len(found) == 7
    assert {i: r.lang for i, r in by_id.items()} == {1: "n", 2: "s", 3: "n", 4: "und", 5: "und", 6: "n"}
    assert by_id[1].languages == ["n"] and by_id[3].languages == ["n", "s"]
    assert abs(by_id[3].share - 0.75) < 0.03 and by_id[4].share == 0
    none = fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert {r.lang for r in identify_languages(spark.createDataFrame(rows, "id bigint, text string"), none).collect()} == {"und"}


def test_probabilities_of_each_context_sum_to_one(spark):
    texts = spark.createDataFrame([(written(i, 60, NORTH),) for i in range(30)], "text string")
    for order, table in enumerate(fit_model(texts)[1:], 2):
        rows = table.toPandas()
        rest = dict(zip(rows.gram[rows.rest.notna()], np.exp(rows.rest.dropna())))
        lower = fit_lower if order > 2 else None
        chances = rows[rows.logp.notna()]
        own = np.exp(chances.logp)
        if lower is not None:
            seen = own - chances.gram.floordiv(1 << BITS).map(rest) * (chances.gram % (1 << BITS * (order - 1))).map(lower)
            total = seen.groupby(chances.gram // (1 << BITS)).sum()
            assert np.allclose(total + total.index.map(rest), 1)
        fit_lower = dict(zip(chances.gram, own))


def test_keeps_text_like_the_trusted_and_drops_junk(spark):
    good = [(i, "n", written(i, 80, NORTH)) for i in range(60)]
    junk = [(100, "n", "@@## " * 40), (101, "n", " | ".join(prose(5, 40, SOUTH)).upper()), (102, "n", "kalo " * 80), (103, "n", None), (104, "n", "")]
    new = [(200 + i, lang, written(500 + i, 80, NORTH)) for i, lang in enumerate(["n", None, "zz"])]
    docs = spark.createDataFrame([(*r, 1.0) for r in good + junk + new], "id bigint, lang string, text string, perplexity double")
    trusted = spark.createDataFrame([(i,) for i in range(60)] + [(0,), (None,)], "id bigint")
    found = {r.id: r.kept for r in judge_quality(docs, trusted).collect()}
    assert not any(found[i] for i, _, _ in junk)
    assert all(found[i] for i, _, _ in new) and sum(found[i] for i in range(60)) >= 58
    assert not any(r.kept for r in judge_quality(docs, trusted.limit(0)).collect())


def labelled_rows():
    """Made-up insults mark the toxic rows."""
    bad = ["grumpf", "blarg", "snotkin"]
    rows = []
    for i in range(240):
        words = prose(i, 60)
        if i % 4 == 0:
            words[10 + i % 30] = bad[i % 3]
            words[5] = bad[(i // 4) % 3]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_toxicity_on_texts_not_learned_from(spark):
    rows = labelled_rows()
    known = spark.createDataFrame(rows[:160] + [(900, None, 1), (901, "x", None), (902, "not stored", 0)], "id bigint, text string, toxic int")
    index = fit_examples(known.where("id < 902"), known, surprise=5.0)
    odd = [(500, None, 0), (501, "", 0), (502, "Blarg!", 1), (502, "Blarg!", 1)]
    found = score_toxicity(spark.createDataFrame(rows[160:] + odd, "id bigint, text string, score int"), index).collect()
    assert len(found) == 84 and all(0 <= r.score <= 1 for r in found)
    score = {r.id: r.score for r in found}
    assert np.mean([(score[i] >= 0.5) == y for i, _, y in rows[160:] + odd]) > 0.97
    assert all(e % 4 == 0 for r in found if r.id == 502 for e in r.evidence)


def test_nearest_examples_equal_brute_force(spark):
    known = spark.createDataFrame(labelled_rows(), "id bigint, text string, toxic int")
    index = fit_examples(known, known, surprise=0.5)
    vectors = np.zeros((index.ids.size, index.terms.size))
    vectors[index.row, np.repeat(np.arange(index.terms.size), index.edge[:, -1] - index.edge[:, 0])] = index.weight
    draw = np.random.default_rng(5)
    for _ in range(30):
        term = np.sort(draw.choice(index.terms.size, 6, replace=False))
        weight = draw.random(6) / 3
        scores = np.round(vectors[:, term] @ weight, 9)
        order = [i for i in np.lexsort((np.arange(scores.size), -scores))[:8] if scores[i] > 0]
        assert nearest_examples(index, term, weight, 8)[0].tolist() == order


def test_copy_of_an_example_is_found_whatever_its_words(spark):
    # Made-up labels: every toxic text has words of its own, so none of them tells toxic texts.
    rows = [(i, f"{written(i, 30, NORTH)} " + " ".join(f"w{i}x{j}" for j in range(30)), int(i < 20)) for i in range(80)]
    known = spark.createDataFrame(rows, "id bigint, text string, toxic int")
    index = fit_examples(known, known)
    assert not index.terms.size
    edited = [(100 + i, text.replace(f"w{i}x3 ", "").upper()) for i, text, _ in rows]
    other = [(200, written(900, 60, SOUTH)), (201, "")]
    found = {r.id: r for r in score_toxicity(spark.createDataFrame([(i, t) for i, t, _ in rows] + edited + other, "id bigint, text string"), index).collect()}
    for i, _, toxic in rows:
        for r in (found[i], found[100 + i]):
            assert r.evidence[0] == i and (r.score >= 0.5) == (toxic == 1)
    assert not found[200].evidence and found[200].score == found[201].score < 0.5


def test_alike_examples_equal_brute_force():
    draw = np.random.default_rng(8)
    sets = [np.unique((draw.random(40) ** 2 * 90).astype(np.uint64)) for _ in range(60)]
    sets += [np.unique(np.append(s[3:], draw.integers(90, 99, 3).astype(np.uint64))) for s in sets[:20]] + [sets[0], np.zeros(0, np.uint64)]
    counts = [draw.integers(1, 4, s.size) for s in sets]
    index = index_words(np.append(0, np.cumsum([s.size for s in sets])), np.concatenate(sets), np.concatenate(counts))
    rarity = np.full(120, np.log(1 + len(sets)))
    rarity[index.terms.astype(int)] = np.log((1 + len(sets)) / np.bincount(np.concatenate(sets).astype(int))[index.terms.astype(int)])

    def vector(keys, held):
        out = np.zeros(120)
        out[keys.astype(int)] = (1 + np.log(held)) * rarity[keys.astype(int)]
        return out / max(np.sqrt((out**2).sum()), 1e-9)

    vectors = np.array([vector(s, c) for s, c in zip(sets, counts)])
    for keys, held in [*zip(sets, counts), (np.array([1, 2, 3, 110, 111], np.uint64), np.ones(5))]:
        scores = np.round(vectors @ vector(keys, held), 9)
        want = [i for i in np.lexsort((np.arange(scores.size), -scores))[:8] if scores[i] >= ALIKE]
        assert alike_examples(index, keys, held)[0].tolist() == want


def test_toxicity_without_examples(spark):
    none = spark.createDataFrame([], "id bigint, text string, toxic int")
    index = fit_examples(none, none)
    found = score_toxicity(spark.createDataFrame([(1, "some text")], "id bigint, text string"), index).collect()
    assert 0 <= found[0].score < 0.5
