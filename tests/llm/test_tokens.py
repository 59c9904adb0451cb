"""Token-based operators: exact round trips and direct use of the tokenizer libraries, on texts made up here."""

import bisect
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from gridweather.llm import chat, packing, pieces, secret_scan
from gridweather.llm.urls import Rule, fit_url_model, judge_urls

FILES = os.environ.get("TOKENIZER_DIR", "")
needs_files = pytest.mark.skipif(not FILES, reason="TOKENIZER_DIR names no folder of tokenizers")
DOC = "doc_id long, text string"
TEXTS = ["", None, " ", "a", "  two  spaces ", "line\n\n  next\t tab", "naïve é à b 日本語 😀 x", "a  b 　c", "<|endoftext|> x <|end|>", "don't 12345 ...!!", "word " * 5000, "x" * 3000, "\0 zero", "▁ a  ▁b", "say.\nThen (x) 'quoted's"]


def file(name):
    return os.path.join(FILES, name)


@needs_files
def test_pieces_have_the_tokenizers_ids_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(file("byte_bpe_50k.json"))
    out = packing.pack_documents(spark.createDataFrame([*enumerate(TEXTS), (0, "")], DOC).repartition(3), own and file("byte_bpe_50k.json"), capacity=64).collect()
    for k, text in enumerate(TEXTS):
        mine = sorted({(r["piece"], r["start"], bytes(r["ids"]), r["ids_crc32"]) for r in out if r["doc_id"] == k})
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(m[2] for m in mine) == ids and all(zlib.crc32(m[2]) == m[3] for m in mine)
        assert all(len(m[2]) == 256 for m in mine[1:]) and [m[1] for m in mine] == [sum(len(x[2]) for x in mine[:n]) // 4 for n in range(len(mine))]
    check_sequences([(r["sequence_id"], r["offset"], r["length"]) for r in out], 64)


def check_sequences(places, capacity):
    end = {}
    for sequence, offset, length in sorted(places):
        assert offset == end.get(sequence, 0), "no gap and no overlap"
        end[sequence] = offset + length
    assert max(end.values()) <= capacity
    return len(end)


@pytest.mark.parametrize("capacity", [10, 100, 2048])
def test_plan_places_every_piece_once(capacity):
    rng = random.Random(capacity)
    counts = {n: rng.choice([0, 1, 2, 7, 60]) for n in range(1, capacity + 1)}
    runs = packing.plan_sequences(counts, capacity)
    places, seen = [], {n: 0 for n in counts}
    for r in sorted(runs, key=lambda r: (r.length, r.first)):
        assert r.first == seen[r.length]
        seen[r.length] = r.last
        places += [(r.sequence + k // r.each, r.place + k % r.each * r.length, r.length) for k in range(r.last - r.first)]
    assert seen == counts
    rooms = []  # of sequences that are filled piece by piece, the longest piece first, where it leaves the least room
    for n in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        at = bisect.bisect_left(rooms, n)
        bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - n)
    assert check_sequences(places, capacity) <= len(rooms)


@needs_files
def test_conversations_read_back(spark):
    # turns made up for this test, with the template's own marks in them
    tricky = "<|end|><|role|>assistant<|text|> <\\|end|> <\\\\| </s>[INST] é日本 😀\n"
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "user", None), (1, 3, "assistant", "<"), (1, 4, "assistant", "|x"), (2, None, None, ""), (None, 1, "assistant", "a"), (None, 1, "assistant", "b")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    path = file("byte_bpe_50k.json")
    back = chat.read_conversations(chat.format_conversations(df, path), path).collect()
    got = {r["conv_id"]: r for r in back if r["conv_id"]}
    assert [tuple(t) for t in got[1]["turns"]] == [(r, t or "") for _, _, r, t in turns[:5]]
    assert got[1]["learned"] == [tricky, "<", "|x"] and [tuple(t) for t in got[2]["turns"]] == [("", "")]
    assert sorted(r["learned"][0] for r in back if r["conv_id"] is None) == ["a", "b"]
    assert chat.conversation_digests(df.limit(0), path).isEmpty()


@needs_files
def test_secrets_by_pattern_and_by_tokens(spark):
    # credentials made up for this test
    key, random_key = "AKIA" + "Z7" * 8, "q9Xv2LbT7mKc4RzW1pYd8N"
    texts = [f"é PassWord = \"{key}\" end", f"id {random_key}.", "sha " + "0a" * 16, "see the-quick-brown-fox-jumps/over/2024", "api_key: short", None, "", "123e4567-e89b-12d3-a456-426614174000", f"{random_key}\n" * 3]
    df = spark.createDataFrame(enumerate(texts), DOC)
    vocabulary = file("byte_bpe_50k.tiktoken")
    spans = {r["doc_id"]: r["spans"] for r in secret_scan.secret_report(df, vocabulary).collect()}
    assert spans == {0: "assign:2:34,access:14:34", 1: "random:3:25", 2: "hex:4:36", 3: "", 4: "", 5: "", 6: "", 7: "", 8: "random:0:22,random:23:45,random:46:68"}
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(df, vocabulary).collect()}
    assert clean == {**dict(enumerate(texts)), 0: "é [secret]\" end", 1: "id [secret].", 2: "sha [secret]", 8: "[secret]\n" * 3}


@needs_files
def test_random_letters_and_keys_beside_known_spans(spark):
    # credentials made up for this test
    access, key = "AKIA" + "Z7" * 8, "q9Xv2LbT7mKc4RzW1pYd8N"
    texts = ["qzxkvjwpfhbntmrd", "kqzv-xjwp-mnbt-rfhg", f"{access}/{key}", f"{key}/token={key}", "QZXKVJWPFHBNTMRD", "internationalization", "src/main/java/org/apache", "MAX_BROADCAST_PROBES", "4000-1234-5678-9010"]
    vocabulary = file("byte_bpe_50k.tiktoken")
    clean = secret_scan.redact_secrets(spark.createDataFrame(enumerate(texts), DOC), vocabulary).collect()
    assert {r["doc_id"]: r["text"] for r in clean} == {**dict(enumerate(texts)), 0: "[secret]", 1: "[secret]", 2: "[secret][secret]", 3: "[secret][secret]", 4: "[secret]"}


@needs_files
def test_sentencepiece_ids_and_texts(spark):
    import sentencepiece

    path = file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    out = pieces.decode_pieces(pieces.encode_pieces(spark.createDataFrame(enumerate(TEXTS), DOC), path), path).collect()
    for r in out:
        text = TEXTS[r["doc_id"]] or ""
        assert r["ids"] == library.encode(text) and r["text"] == text.replace("▁", " ") and r["n_ids"] == len(r["ids"])


def test_urls_by_rule_then_by_model(spark):
    labelled = [(f"https://{h}.example.com/{k}", int(h in ("bet-now", "win-bets"))) for h in ("bet-now", "win-bets", "garden", "library", "museum", "weather") for k in range(5)]
    model = fit_url_model(spark.createDataFrame([*labelled, ("x", None)], "url string, blocked int"))
    urls = {1: "http://A.Example.NET/en/1", 2: "http://a.net", 3: "https://b.net/x?y", 4: None, 5: "no host", 6: "https://super-bets.example.com/1", 7: "https://books.example.com/1", 8: "http://notexample.net/en/", 9: "http://a.net#/x"}
    rules = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/")]
    out = judge_urls(spark.createDataFrame(urls.items(), "page_id long, url string").selectExpr("*", "'own' as rule"), model, rules).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in out}
    assert got[1] == ("a.example.net", "/en/1", "example.net/en/", "allow") and got[3] == ("b.net", "/x", "net/", "block")
    assert got[2][:3] == ("a.net", "", None) and got[9][:3] == ("a.net", "", None)
    assert got[4] == got[5] == ("", "", None, "allow")
    assert got[6][3] == "block" and got[7][3] == "allow" and got[8][2] == "net/"


def test_urls_are_judged_after_a_session_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    # hosts made up for this test
    model = fit_url_model(spark.createDataFrame([("https://bets.example.com/", 1), ("https://museum.example.com/", 0)], "url string, blocked int"))
    pages = spark.createDataFrame([("https://bets.example.com/",), ("https://museum.example.com/",)], "url string").repartition(2)
    assert {r["url"][8:12]: r["verdict"] for r in judge_urls(pages, model, []).collect()} == {"bets": "block", "muse": "allow"}
