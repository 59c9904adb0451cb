"""Operators on documents against plain versions of the same rules, on small rows made up here."""

import random
import re

import pytest

from gridweather.llm.components import connected_components
from gridweather.llm.jaccard import jaccard_components, keep_one_of_each
from gridweather.llm.language import fit_languages, identify_languages, keep_identified
from gridweather.llm.line_dedup import remove_repeated_lines

DOC = "doc_id long, text string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


def shingles(text, n):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + n]) for k in range(max(1, len(found) - n + 1))} if found else set()


def brute_components(texts, n, similarity):
    sets = {i: shingles(t, n) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-12 and sets[b]]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_components_of_chains_and_repeated_links(spark):
    links = [(k, k + 1) for k in range(20)] + [(k, k + 1) for k in range(20)] + [(50, 49), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**{k: 0 for k in range(21)}, 49: 49, 50: 49}


@pytest.mark.parametrize(("n", "similarity"), [(4, 0.85), (5, 0.8)])
def test_similar_documents_as_by_comparing_all_pairs(spark, n, similarity):
    rng = random.Random(n)
    texts = {}
    for base in range(12):
        text = words(rng, rng.choice([3, 8, 40, 200])).split()
        for _ in range(rng.randint(1, 12)):
            copy = list(text)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = "changed"
            texts[len(texts)] = " ".join(copy)
    odd = {900: None, 901: "", 902: " \t\n", 903: "One two", 904: "one TWO", 905: "É é", 906: "é é", 907: "x " * 30_000, 908: "x\n" * 30_000}
    texts |= odd
    rows = [*texts.items(), (903, "One two"), (None, "one two"), (None, None)]
    found = jaccard_components(spark.createDataFrame(rows, DOC).repartition(5), n, similarity).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == brute_components(texts, n, similarity)
    assert {r["component_id"] for r in found if r["doc_id"] is None} == {None}


def test_one_of_each_group_stays_with_all_columns(spark):
    text = words(random.Random(1), 50)
    rows = [(3, text, 1), (2, text, 2), (2, text, 2), (9, "other", 3), (None, text, 4), (8, None, 5)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, nth int"))
    assert kept.columns == ["doc_id", "text", "nth"]
    assert sorted(kept.collect(), key=str) == sorted([(2, text, 2), (9, "other", 3), (None, text, 4), (8, None, 5)], key=str)


def test_shared_passages_go_and_the_rest_stays(spark):
    rng = random.Random(5)
    long, block = words(rng, 60), [words(rng, 6) for _ in range(30)]
    own = {k: [words(rng, 7) for _ in range(8)] for k in range(6)}
    texts = {k: "\n".join([*own[k][:4], *([long] if k != 2 else []), *own[k][4:]]) for k in own}
    texts[10], texts[11] = "\n".join([own[0][0], *block, "end"]), "\n".join(["start", "more", *block])
    texts[20], texts[21], texts[22] = None, "", "short\nshort\nshort"
    rows = [(k, t, "x") for k, t in texts.items()] + [(None, long, "y")]
    out = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, hash string").repartition(4), removed="gone")
    assert out.columns == ["doc_id", "text", "hash", "gone"]
    found = {r["doc_id"]: r for r in out.collect()}
    assert found[0]["text"] == texts[0] and found[None]["text"] == long
    for k in (1, 3, 4, 5):
        assert found[k]["text"] == "\n".join(own[k]) and found[k]["gone"] == 1
    assert found[2]["text"] == texts[2] and found[20]["text"] is None and found[21]["text"] == ""
    assert found[10]["text"] == texts[10]
    assert found[11]["text"] == "start\nmore", "a shifted passage is found up to its ends"


def test_every_shared_passage_of_enough_words_goes(spark):
    rng = random.Random(9)
    texts, own = {}, {}
    for k in range(0, 120, 2):
        shared = [words(rng, rng.randint(13, 30)) for _ in range(rng.choice([4, 6, 10]))] + [words(rng, 3)]
        for doc in (k, k + 1):
            before, after = ([words(rng, rng.randint(5, 40)) for _ in range(rng.randint(0, 5))] for _ in range(2))
            texts[doc], own[doc] = "\n".join([*before, *shared, *after]), "\n".join([*before, *after])
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(spark.createDataFrame([*texts.items()], DOC).repartition(4)).collect()}
    assert found == {k: own[k] if k % 2 else texts[k] for k in texts}


def test_short_passages_go_whole_and_a_repeated_line_stays_once(spark):
    rng = random.Random(10)
    texts = {}
    for k in range(0, 200, 2):
        shared = [words(rng, 4) for _ in range(9)]
        for doc in (k, k + 1):
            texts[doc] = "\n".join([words(rng, 5), *shared, words(rng, 5)])
    line = words(rng, 30)
    texts[500] = "\n".join([line] * 9)
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(spark.createDataFrame([*texts.items()], DOC)).collect()}
    left = [found[k].count("\n") + 1 for k in range(1, 200, 2)]
    assert set(left) <= {2, 11} and left.count(2) > 60, "all of a passage goes, or nothing where no chunk lies in it"
    assert found[500] == f"{line}\n{line}", "the first copy stays whole"


def test_equal_rows_are_one_document(spark):
    text = words(random.Random(6), 80)
    out = remove_repeated_lines(spark.createDataFrame([(1, text), (1, text), (2, text)], DOC)).collect()
    assert sorted(out) == [(1, text), (1, text), (2, "")]


def made_up(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


LETTERS = {"one": "aeionrst", "two": "abdegklmu", "ru": "абвгдежзик"}


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(7)
    labelled = [(k, made_up(rng, LETTERS[lang], 60), lang) for k in range(60) for lang in LETTERS]
    model = fit_languages(spark.createDataFrame([*labelled, (1, None, "one"), (2, "text", None)], DOC + ", lang string"))
    assert model.langs == ["one", "ru", "two"]
    mixed = made_up(rng, LETTERS["one"], 40) + ". " + made_up(rng, LETTERS["two"], 25)
    tests = [(k, made_up(rng, LETTERS[lang], 30)) for k, lang in enumerate(list(LETTERS) * 20)]
    out = identify_languages(spark.createDataFrame([*tests, (100, mixed), (101, None), (102, ""), (103, "12 !! 3"), (104, mixed * 300)], DOC), model).collect()
    got = {r["doc_id"]: r for r in out}
    assert [got[k]["lang_pred"] for k, _ in tests] == list(LETTERS) * 20
    assert all(0 <= r["score"] <= 1 for r in out)
    assert [got[k]["lang_pred"] for k in (100, 101, 102, 103, 104)] == ["one", "und", "und", "und", "one"]
    first, second = got[100]["spans"]
    assert (first["lang"], second["lang"]) == ("one", "two") and first["start"] == 0 and second["end"] == len(mixed)
    assert abs(second["start"] - mixed.index(". ")) < 15


def test_long_texts_are_scored_part_by_part(spark, monkeypatch):
    rng = random.Random(12)
    model = fit_languages(spark.createDataFrame([(k, made_up(rng, LETTERS[lang], 60), lang) for k in range(20) for lang in LETTERS], DOC + ", lang string"))
    texts = [" ".join(made_up(rng, LETTERS[rng.choice(list(LETTERS))], 30) for _ in range(n)) for n in (40, 1, 0, 3)] + [None, "...", "x" * 5000]
    label = lambda: [(a.tolist(), b.tolist(), lang.tolist(), round(sure, 9), round(fit, 9)) for a, b, lang, sure, fit in model.label(texts)]
    whole = label()
    for cells in (600, 9000):
        monkeypatch.setattr("gridweather.llm.language.CELLS", cells)
        assert label() == whole


def test_documents_without_a_language_go(spark):
    rng = random.Random(8)
    rows = [(k, made_up(rng, LETTERS["one"], 50), "one", 1.0) for k in range(9)] + [(20, "...", "one", 2.0), (21, None, None, None)]
    docs = spark.createDataFrame(rows, DOC + ", lang string, score double")
    kept = keep_identified(docs, fit_languages(docs))
    assert kept.columns == docs.columns and sorted(kept.collect()) == sorted(rows[:9])


def test_clean_texts_in_several_languages_stay(spark):
    rng = random.Random(11)
    letters = {"a": "aeionrst", "b": "bdgklmuz", "c": "абвгдежз", "d": "ийклмноп", "e": "cfhjpqvw"}
    labelled = [(100 + k, made_up(rng, letters[lang], 80), lang) for k in range(40) for lang in letters]
    model = fit_languages(spark.createDataFrame(labelled, DOC + ", lang string"))
    mixed = [(n, "\n".join(made_up(rng, letters[lang], 40) for lang in list(letters)[:n]), None) for n in (2, 3, 4, 5)]
    foreign = (9, made_up(rng, "αβγδεζηθ", 90), None)
    kept = keep_identified(spark.createDataFrame([*mixed, foreign], DOC + ", lang string"), model)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4, 5]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOC + ", lang string")
    assert jaccard_components(none).isEmpty() and remove_repeated_lines(none).isEmpty()
    assert identify_languages(none, fit_languages(none)).isEmpty()
    assert keep_identified(none, fit_languages(none)).isEmpty() and keep_one_of_each(none).isEmpty()
