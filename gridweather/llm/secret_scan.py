"""Secrets in texts: known forms by pattern, and random strings by how badly a tokenizer compresses them.

A byte-pair vocabulary holds what often occurs in texts, so a token of prose or
of a name covers several characters, and one of a random key hardly more than
one. Long strings with few characters for each token are reported unless they
are UUIDs or digests of a known length. Where letters and digits stand apart, as
in identifiers and dates, only the letters count.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.llm.batches import slices
from gridweather.llm.tokens import text_bytes

#: Kinds of spans, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Hex digits of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGESTS = (32, 40, 56, 64, 96, 128)
UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Splits text into words as the vocabulary expects.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MIN_CHARS = 16
CHARS_PER_TOKEN = 1.9
#: For lower-case letters alone: 99 in 100 random strings have fewer, nearly all words and names have more.
LETTERS_PER_TOKEN = 2.1

_RUN = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", np.uint8))
#: One of these is in every text that has an assignment.
_HINTS = ("passw", "secret", "token", "api")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


@lru_cache(maxsize=2)
def _vocabulary(path: str):
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, f)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_identifier(text: str) -> bool:
    """Whether a string has the form of an identifier: runs of letters and of digits apart, of three characters or more on average."""
    parts = _WORDS.findall(text)
    mixed = any(re.search("[0-9]", x) and re.search("[A-Za-z]", x) for x in re.split(r"[+/_=-]+", text))
    return not mixed and sum(map(len, parts)) >= 3 * len(parts)


def is_random(text: str, vocabulary) -> bool:
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", text) and len(text) in DIGESTS or UUID.fullmatch(text):
        return False
    if is_identifier(text):
        words = [x.lower() for x in _WORDS.findall(text) if x.isalpha()]
        return sum(map(len, words)) < LETTERS_PER_TOKEN * sum(len(vocabulary.encode_ordinary(f" {x}")) for x in words)
    return len(text) < CHARS_PER_TOKEN * len(vocabulary.encode_ordinary(text))


def _in_text(text: str) -> list[tuple[int, int, int]]:
    """Spans of assignments: (start, number of the kind, end)."""
    return [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]


def _in_run(run: str, at: int, assigned: list[tuple[int, int, int]], vocabulary) -> list[tuple[int, int, int]]:
    """Spans in a run of letters, digits and ``+/_=-`` that begins at ``at``; what lies outside known ones and ``assigned`` is tested for random strings."""
    known = [(m.start() + at, 1, m.end() + at) for m in ACCESS.finditer(run) if m.end() - m.start() >= 18]
    known += [(m.start() + at, 2, m.end() + at) for m in HEX.finditer(run) if m.end() - m.start() >= 16]
    found, begin, last = list(known), at, at + len(run)
    for a, _, b in [*sorted(s for s in [*known, *assigned] if s[0] < last and s[2] > at), (last, 3, last)]:
        if a - begin >= MIN_CHARS and is_random(run[begin - at : a - at], vocabulary):
            found.append((begin, 3, a))
        begin = max(begin, b)
    return found


def spans_of(column: pa.Array, vocabulary) -> Iterator[list[tuple[int, int, int]]]:
    """For each text, its spans (start, number of the kind, end) in code points, sorted; a random string in another span isn't reported."""
    raw, texts = text_bytes(column)
    run, border = _RUN[raw], np.zeros(len(raw) + 1, bool)
    border[texts] = True
    outside = np.concatenate([[True], ~run, [True]])
    start, end = np.flatnonzero(run & (outside[:-2] | border[:-1])), np.flatnonzero(run & (outside[2:] | border[1:])) + 1
    long = end - start >= MIN_CHARS
    start, end = start[long], end[long]
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    first = np.searchsorted(start, texts)
    for k, text in enumerate(column.to_pylist()):
        lower = (text or "").lower()
        found = _in_text(text) if any(hint in lower for hint in _HINTS) else []
        assigned = list(found)
        for a, b in zip(start[first[k] : first[k + 1]].tolist(), end[first[k] : first[k + 1]].tolist(), strict=True):
            found += _in_run(raw[a:b].tobytes().decode(), int(points[a] - points[texts[k]]), assigned, vocabulary)
        yield sorted(found)


def find_secrets(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (doc_id, text); a null text has no spans.

    spans holds (kind, start, end) in code points, sorted by start and then kind
    as in KINDS. ``vocabulary`` is the path of a byte-pair rank file that every
    executor has.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(vocabulary)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches):
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found] for found in spans_of(batch.column("text"), words)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>")


def redact_secrets(docs: DataFrame, vocabulary: str, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret in text; all rows and columns stay, and null texts stay null."""

    def redact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(vocabulary)
        for batch in slices(batches):
            column = batch.column("text")
            texts = column.to_pylist()
            for k, found in enumerate(spans_of(column, words)):
                parts, at = [], 0
                for a, _, b in found:
                    if b > at:
                        parts += [texts[k][at:a], mark] if a >= at else []
                        at = b
                if found:
                    texts[k] = "".join([*parts, texts[k][at:]])
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, column.type))

    return docs.mapInArrow(redact, docs.schema)


def secret_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row for each document: how many secrets of the known kinds, a digest of where they are, and all spans.

    Spans are written kind:start:end, joined by commas. base_sha256 is over those of all kinds but random.
    """
    known = F.filter("spans", lambda s: s["kind"] != "random")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs, vocabulary).select(
        "doc_id", *[count(k) for k in KINDS[:3]], F.sha2(written(known), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), count("random")
    )
