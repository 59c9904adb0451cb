"""Language identification of whole texts, down to spans of mixed-language text.

Words are runs of letters. Unicode script ranges narrow the languages that a
word can be in; letter trigrams give each word a score for each of those; a
Viterbi pass with a penalty for switching languages labels the words, so that
short ambiguous words follow their neighbours while a longer passage in another
language becomes a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridweather.llm.batches import slices

#: First code point of each script's main ranges; a range ends where the next begins.
SCRIPTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic", 0x0780: "other",
    0x0900: "devanagari", 0x0980: "bengali", 0x0A00: "other", 0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "other",
    0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "other", 0x3130: "hangul", 0x3190: "other", 0x3400: "han",
    0xA000: "other", 0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "latin", 0xFB07: "other",
}
BUCKETS = 1 << 16
#: A language uses a script if this share of its letters is in it.
SCRIPT_SHARE = 0.02
#: What a change of language between two words costs, in natural logarithms of probability.
SWITCH_PENALTY = 12.0
#: Characters times languages that are scored at once; longer texts are scored part by part.
CELLS = 10_000_000


@cache
def _letters() -> np.ndarray:
    """0 for code points that aren't letters, else 1 + the number of their script."""
    names = sorted(set(SCRIPTS.values()))
    starts = np.array(sorted(SCRIPTS))
    script = np.array([names.index(SCRIPTS[s]) + 1 for s in starts.tolist()], np.uint8)[np.searchsorted(starts, np.arange(0x110000), "right") - 1]
    return np.where(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000), script, 0).astype(np.uint8)


def _points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of texts set one after another: script and trigram of each code point, and where each word starts and ends.

    Lower case is taken letter by letter, so that places in the text stay as they are.
    """
    joined = "\0".join(["", *(t or "" for t in texts), ""])
    lower = joined.lower()
    if len(lower) != len(joined):
        lower = "".join(x if len(x := c.lower()) == 1 else c for c in joined)
    code = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    script = _letters()[code]
    code = np.where(script > 0, code, 32).astype(np.uint32)
    gram = np.zeros(len(code), np.uint32)
    gram[1:-1] = (code[:-2] * np.uint32(0x9E3779B1) + code[1:-1]) * np.uint32(0x85EBCA77) + code[2:]
    gram = (gram * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    edge = np.flatnonzero((script[1:] > 0) != (script[:-1] > 0)) + 1
    return script, gram, edge[::2], edge[1::2]


@dataclass
class LanguageModel:
    """Log probabilities of trigrams for each language, and which scripts each uses."""

    langs: list[str]
    gram: np.ndarray  # BUCKETS x languages
    script: np.ndarray  # scripts + 1 x languages, 0 or a large negative number
    switch_penalty: float = SWITCH_PENALTY

    def label(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float, float]]:
        """For each text: start and end of its words, the number of each word's language, how sure the labels are, and how well they fit (both 0 to 1).

        A word fits if its trigrams are likelier in its language than by chance; the share of letters in such words counts.
        """
        if len(texts) > 1 and sum(len(t or "") for t in texts) * len(self.langs) > CELLS:
            for part in (texts[: len(texts) // 2], texts[len(texts) // 2 :]):
                yield from self.label(part)
            return
        script, gram, start, end = _points(texts)
        sizes = np.array([len(t or "") for t in texts], np.int64)
        first = 1 + np.concatenate([[0], np.cumsum(sizes + 1)])
        word = np.searchsorted(start, first)
        if not len(start):
            for _ in texts:
                yield start, end, start, 0.0, 0.0
            return
        edges = np.unique(np.searchsorted(start, np.append(np.arange(0, len(gram), max(1, CELLS // len(self.langs))), len(gram))))
        parts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        scores = lambda part: self._scores(script, gram, start[part], end[part])
        if len(parts) == 1:
            known = scores(parts[0])
            scores = lambda part: known
        label = self._best_path([lambda part=part: scores(part)[1] for part in parts], word)
        sure, fits = np.zeros(len(start)), np.zeros(len(start), bool)
        for part in parts:
            likely, score = scores(part)
            mine, length = (np.arange(len(score)), label[part]), end[part] - start[part]
            chance = np.exp(np.clip(score - score.max(1, keepdims=True), -50, 0) / np.maximum(1, length)[:, None] ** 0.5)
            sure[part] = chance[mine] / chance.sum(1) * (script[start[part]] > 0)
            fits[part] = likely[mine] > -np.log(BUCKETS) * length
        for k, at in enumerate(first[:-1]):
            mine = slice(word[k], word[k + 1])
            length = (end[mine] - start[mine]).astype(float)
            share = lambda x: float((x[mine] * length).sum() / max(1.0, length.sum()))
            yield start[mine] - at, end[mine] - at, label[mine], share(sure), share(fits)

    def _scores(self, script: np.ndarray, gram: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of neighbouring words in each language, without and with what their script says."""
        own = slice(start[0], end[-1])
        total = np.concatenate([np.zeros((1, len(self.langs))), np.cumsum(self.gram[gram[own]] * (script[own] > 0)[:, None], axis=0, dtype=np.float64)])
        likely = total[end - start[0]] - total[start - start[0]]
        return likely, likely + self.script[script[start]]

    def _best_path(self, parts: list, word: np.ndarray) -> np.ndarray:
        """The best language of each word; all texts advance together, the longest first.

        ``parts`` give the scores of one part of the words after the other; several parts are all of one text.
        """
        count = np.diff(word)
        order = np.argsort(-count, kind="stable")
        best = np.zeros((len(order), len(self.langs)))
        own = np.arange(len(self.langs), dtype=np.int16 if len(self.langs) > 127 else np.int8)
        steps = []
        for part in parts:
            score = part()
            begin, size = (word[:-1][order], count[order]) if len(parts) == 1 else (np.zeros(1, np.int64), np.array([len(score)]))
            come = np.zeros(score.shape, own.dtype)
            alive = np.searchsorted(-size, -np.arange(1, size.max(initial=0) + 1), "right")
            for k, n in enumerate(alive.tolist()):
                now = best[:n]
                top = now.argmax(1)
                moved = now[np.arange(n), top][:, None] - self.switch_penalty
                come[begin[:n] + k] = np.where(moved > now, top[:, None], own)
                best[:n] = np.maximum(now, moved) + score[begin[:n] + k]
            steps.append((begin, alive, come))
        last, labels = best.argmax(1), []
        for begin, alive, come in reversed(steps):
            label = np.zeros(len(come), np.int64)
            for k in range(len(alive) - 1, -1, -1):
                n = alive[k]
                at = begin[:n] + k
                label[at] = last[:n]
                last[:n] = come[at, last[:n]]
            labels.append(label)
        return np.concatenate(labels[::-1])


def fit_languages(docs: DataFrame, switch_penalty: float = SWITCH_PENALTY) -> LanguageModel:
    """Count trigrams and scripts over all rows of ``docs`` (text, lang) that have both.

    The counts come to the driver added up: at most BUCKETS for each language, however many rows there are.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in slices(batches):
            by: dict[str, list[str]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                by.setdefault(lang, []).append(text)
            for lang, texts in by.items():
                script, gram, _, _ = _points(texts)
                grams, scripts = seen.setdefault(lang, (np.zeros(BUCKETS, np.int64), np.zeros(len(SCRIPTS) + 1, np.int64)))
                grams += np.bincount(gram[script > 0], minlength=BUCKETS)
                scripts += np.bincount(script[script > 0], minlength=len(scripts))
        for lang, (grams, scripts) in seen.items():
            n = np.concatenate([grams, scripts])
            at = np.flatnonzero(n)
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(n[at])], ["lang", "slot", "n"])

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    rows = known.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique().tolist()) or ["und"]
    n = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(langs)))
    n[rows["slot"].to_numpy(int), [langs.index(x) for x in rows["lang"]]] = rows["n"]
    grams, scripts = n[:BUCKETS], n[BUCKETS:]
    used = scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(0))
    return LanguageModel(langs, np.log((grams + 0.1) / (grams.sum(0) + 0.1 * BUCKETS)).astype(np.float32), np.where(used | ~used.any(1, keepdims=True), 0.0, -1e6), switch_penalty)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, lang_pred, score, fit and spans for each row of ``docs``, repeated rows included.

    lang_pred is the language that labels most letters, ``und`` for a null text
    or one without letters. score is the mean certainty of the words' labels,
    times the share of letters in lang_pred: from 0 to 1. fit is the share of
    letters in words that fit their own label, whatever other words are. spans are the longest
    runs of words in one language (start, end, lang), in code points.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        spans_of = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
        for batch in slices(batches, 1_000_000):
            langs, scores, fits, spans = [], [], [], []
            for start, end, lang, sure, fit in model.label(batch.column("text").to_pylist()):
                fits.append(fit)
                if not len(start):
                    langs.append("und"), scores.append(0.0), spans.append([])
                    continue
                letters = np.bincount(lang, end - start, len(model.langs))
                top = int(letters.argmax())
                cut = np.flatnonzero(np.diff(lang, prepend=-1))
                stop = end[np.append(cut[1:], len(lang)) - 1]
                langs.append(model.langs[top])
                scores.append(min(1.0, sure * letters[top] / letters.sum()))
                spans.append([{"start": a, "end": b, "lang": model.langs[x]} for a, b, x in zip(start[cut].tolist(), stop.tolist(), lang[cut].tolist(), strict=True)])
            columns = [*(batch.column(c) for c in keep), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(fits, pa.float64()), pa.array(spans, spans_of)]
            yield pa.record_batch(columns, [*keep, "lang_pred", "score", "fit", "spans"])

    read = [*keep, *(["text"] if "text" not in keep else [])]
    schema = StructType([*(docs.schema[c] for c in keep), *StructType.fromDDL("lang_pred string, score double, fit double, spans array<struct<start:int,end:int,lang:string>>").fields])
    return docs.select(*read).mapInArrow(label, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.3) -> DataFrame:
    """Rows of ``docs`` whose text is in known languages, one or several, with the main one in lang; columns stay as they are.

    Of its letters, a share of ``least`` or more must be in words that fit their own language.
    """
    apart = lambda c: c if c == "text" else f"own_{c}"  # from the columns that the model adds
    found = identify_languages(docs.select(*[F.col(c).alias(apart(c)) for c in docs.columns]), model, tuple(map(apart, docs.columns)))
    sure = found.where((F.col("lang_pred") != "und") & (F.col("fit") >= least))
    return sure.select(*[F.col("lang_pred" if c == "lang" else apart(c)).alias(c) for c in docs.columns])
