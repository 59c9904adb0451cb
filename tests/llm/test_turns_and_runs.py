"""Quality rules, conversation repair and periodic runs against plain versions of the same rules. All texts are made up here."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from gridweather.llm.periodic_runs import find_runs, periodic_runs, run_report
from gridweather.llm.quality_rules import judge_quality
from gridweather.llm.turn_repair import Turn, lightest_edits, repair_conversations, repair_report

DOC = "doc_id long, text string"
TURNS = "conv_id long, turn long, role string, text string"
ODD = [None, "", " \t\n", "one", "a\x0bb\x0cc\rd", "no\x1cbreak here either", "é à ü 日本 😀 | x", "# * $ % & < >", "x " * 3000, "a b c\n" * 40]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def measures(text):
    words, text = words_of(text), text or ""
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if words_of(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_as_by_plain_loops(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(["a", "b", "the", " ", "  ", "\n", "#", "."]) + rng.choice([" ", ""]) for _ in range(rng.randint(0, 300))) for _ in range(60)]
    rows = judge_quality(spark.createDataFrame([*enumerate(texts), (0, None), (None, "a b")], DOC).repartition(3)).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        want = measures("a b" if r["doc_id"] is None else texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r["kept"] == (r["broken_rules"] == []) and not (r["base_failed"] and r["kept"])


def test_clean_texts_stay_and_junk_goes(spark):
    rng = random.Random(2)
    prose = lambda common: " ".join(rng.choice(common.split()) if rng.random() < 0.3 else "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(3, 9))) for _ in range(120))
    clean = [prose("the of and to in"), prose("der die und das ist"), prose("de la les et une"), prose("el la que con los")]
    junk = ["\n".join(f"- item{k}" for k in range(90)), clean[0].replace(" ", " | "), clean[0].replace(" ", "!! "), " ".join(map(str, range(900))), clean[0].replace(" ", "")]
    found = judge_quality(spark.createDataFrame(list(enumerate(clean + junk)), DOC)).collect()
    assert {r["doc_id"] for r in found if r["kept"]} == set(range(len(clean)))


def cheapest_by_trying(turns, inserts=3):
    best = (4 * len(turns), "D" * len(turns))

    def go(k, cost, edits, roles, left):
        nonlocal best
        if cost > best[0]:
            return
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        if left:
            for role in "ua":
                go(k, cost + 3, edits + "I", roles + role, left - 1)
        if k < len(turns):
            initial, fault = turns[k]
            go(k + 1, cost + 4, edits + "D", roles, left)
            if fault in (None, "truncated"):
                stays = cost + (3 if fault else 0)
                go(k + 1, stays, edits + "K", roles + (initial or "?"), left)
                for role in "ua":
                    go(k + 1, stays + 3, edits + "R", roles + role, left)

    go(0, 0, "", "", inserts)
    return best


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4])
def test_edits_as_by_trying_all(n):
    rng = random.Random(n)
    for _ in range(80):
        turns = [Turn(rng.choice(["s", "u", "a", "u", "a", "x", ""]), rng.choice([None, None, "blank", "duplicate", "truncated"])) for _ in range(n)]
        assert lightest_edits(turns) == cheapest_by_trying(turns)


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 0, "assistant", "Hello."), (2, 3, "user", "Hi!"), (2, 3, "user", "Hi!"),
        (3, None, None, "No role."), (3, 5, "assistant", None),
        (None, 1, "user", "Alone."), (None, 1, "user", "Alone."),
        *[(4, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(3000)],
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS + ", conversation string").repartition(4)
    found = sorted(((r["conv_id"], r["gaps"], r["duplicate"], r["blank"], r["illegal"], r["cost"], r["audit"][:6], r["repaired_sha256"]) for r in repair_report(turns).collect()), key=str)
    digest = lambda *said: hashlib.sha256("\n".join(said).encode()).hexdigest()
    alone = (None, 0, 0, 0, 0, 3, "KI", digest("user:Alone.", "assistant:"))
    assert found == sorted([
        (1, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Why?", "assistant:So.")),
        (2, 2, 1, 0, 1, 10, "IKKDI", digest("user:", "assistant:Hello.", "user:Hi!", "assistant:")),
        (3, 0, 0, 1, 1, 8, "DD", digest()),
        (4, 0, 0, 0, 0, 0, "KKKKKK", digest(*[f"{r[2]}:{r[3]}" for r in rows[10:]])),
        alone, alone,
    ], key=str)
    repaired = repair_conversations(turns)
    assert [tuple(r) for r in repaired.where("conv_id = 2").orderBy("turn").collect()] == [(2, 0, "user", ""), (2, 1, "assistant", "Hello."), (2, 2, "user", "Hi!"), (2, 3, "assistant", "")]
    assert repaired.where("conv_id = 4").count() == 3000 and repaired.where("conv_id is null").count() == 4


def runs_by_comparing(words):
    n, found = len(words), []
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if length >= max(24, 3 * q) and not any(all(words[x] == words[x + d] for x in range(i, i + length - d)) for d in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping(rng):
    words: list = []
    while len(words) < rng.choice([10, 60, 200]):
        block = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.choice([1, 2, 2, 3, 5, 9, 17, 30]))]
        words += [block[k % len(block)] for k in range(rng.randrange(1, 6 * len(block) + 30))]
    return words


def test_runs_as_by_comparing_all_periods():
    rng = random.Random(3)
    for _ in range(500):
        words = looping(rng)
        assert [tuple(r) for r in find_runs(np.array(words)).tolist()] == runs_by_comparing(words)


def test_runs_of_whole_texts(spark):
    rng = random.Random(4)
    texts = ODD + [rng.choice(["", " "]) + "".join(f"é{w}" + rng.choice([" ", "\n", " \t"]) for w in looping(rng)) for _ in range(50)] + ["loop de loop " * 50_000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(None, None, "x")], DOC + ", runs string").repartition(3)
    found = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    for k, text in enumerate(texts[:-1]):
        words = words_of(text)
        runs = [(0, 3000, 1)] if text == "x " * 3000 else runs_by_comparing(words)
        assert [tuple(r) for r in found[k]["runs"]] == runs
        gone = {x for start, length, period in runs for x in range(start + period, start + length)}
        assert found[k]["collapsed"] == " ".join(w for x, w in enumerate(words) if x not in gone)
    assert [tuple(r) for r in found[len(texts) - 1]["runs"]] == [(0, 150_000, 3)] and found[len(texts) - 1]["collapsed"] == "loop de loop"
    assert found[None]["runs"] == [] and found[None]["collapsed"] == ""
    top = {r["doc_id"]: r for r in run_report(docs).collect()}
    assert (top[8]["n_runs"], top[8]["start"], top[8]["length"], top[8]["period"], top[8]["exponent_milli"]) == (1, 0, 3000, 1, 3_000_000)
    assert top[0]["n_runs"] == 0 and top[0]["exponent_milli"] is None


def test_empty_tables_have_no_rows(spark):
    docs, turns = spark.createDataFrame([], DOC), spark.createDataFrame([], TURNS)
    assert judge_quality(docs).isEmpty() and periodic_runs(docs).isEmpty() and run_report(docs).isEmpty()
    assert repair_conversations(turns).isEmpty() and repair_report(turns).isEmpty()
