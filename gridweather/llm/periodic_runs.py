"""Stretches of text that repeat the same words over and over, such as a model's or a crawler's loops.

A dictionary of basic factors gives every stretch of 2, 4, 8 ... words a name that
equal stretches of the same text share; stretches that stand there once get none, so
ordinary text soon leaves the work. Where a stretch of F words comes again within F
words, the distance is the smallest period there. The places of such a stretch form
arithmetic progressions, and neighbouring places with the same distance make up one
run. Each period is asked for at one length only, so no run is found twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.llm.batches import slices
from gridweather.llm.tokens import text_bytes

#: A run has so many words at least, and so many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: The shortest factor asked for periods; with up to as many words, these lie in every run of that size.
_FIRST = 16
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Words:
    """Where the words of all texts of a column lie in its bytes; a word is a run without ASCII white space."""

    def __init__(self, column: pa.Array):
        self.raw, self.texts = text_bytes(column)
        solid = np.concatenate([[False], ~_SPACE[self.raw], [False]])
        edge = solid[1:] != solid[:-1]
        edge[self.texts] |= solid[1:][self.texts] & solid[:-1][self.texts]  # a word ends with its text
        opens, closes = edge & solid[1:], edge & solid[:-1]
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes)
        #: The first word of each text, and the number of all words.
        self.first = np.searchsorted(self.start, self.texts)
        self.text = np.repeat(np.arange(len(column)), np.diff(self.first))

    def numbers(self) -> np.ndarray:
        """One number for each word, the same for equal words of the same text and for no others."""
        edges = np.concatenate([[0], np.cumsum(self.end - self.start)])
        solid = np.ascontiguousarray(self.raw[~_SPACE[self.raw]])
        words = pa.LargeStringArray.from_buffers(len(self.start), pa.py_buffer(edges), pa.py_buffer(solid)).dictionary_encode()
        return self.text * max(1, len(words.dictionary)) + words.indices.to_numpy()

    def joined(self, kept: np.ndarray) -> pa.Array:
        """The ``kept`` words of each text with one space in between."""
        number = np.flatnonzero(kept)
        more = np.flatnonzero(np.diff(self.text[number]) == 0)  # words that another one of the text follows
        stays = np.zeros(len(self.raw) + 1, np.int8)
        stays[self.start[number]] += 1
        np.subtract.at(stays, self.end[number], 1)
        stays = np.cumsum(stays[:-1], dtype=np.int8).astype(bool)
        raw = self.raw.copy()
        after = self.end[number[more]]
        raw[after], stays[after] = 32, True
        edges = np.concatenate([[0], np.cumsum(stays)])[self.texts]
        return pa.LargeStringArray.from_buffers(len(self.texts) - 1, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(raw[stays])))


def _repeated(at: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and new names of those factors whose key stands twice or more, sorted by name and then place."""
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[1:] == key[:-1]
    twice = same[1:] | same[:-1]
    return at[twice], np.cumsum(~same[:-1][twice]) - 1


def find_runs(numbers: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in a sequence of numbers, sorted by start and then period."""
    found = [np.zeros((0, 3), np.int64)]
    at, name = _repeated(np.arange(len(numbers)), numbers)
    size = 1
    while len(at):
        if size >= _FIRST:
            distance = np.where(name[1:] == name[:-1], at[1:] - at[:-1], 0)
            near = (distance > (size // 2 if size > _FIRST else 0)) & (distance <= size)
            place, period = at[:-1][near], distance[near]
            order = np.argsort(place)
            place, period = place[order], period[order]
            breaks = np.flatnonzero((np.diff(place) != 1) | (np.diff(period) != 0)) + 1
            if len(place):
                first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(place)]]) - 1
                found.append(np.stack([place[first], place[last] - place[first] + size + period[first], period[first]], axis=1))
        named = np.full(len(numbers) + size, -1)
        named[at] = name
        at = np.sort(at)
        at = at[named[at + size] >= 0]
        at, name = _repeated(at, named[at] * (len(numbers) + 1) + named[at + size])
        size *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of ``docs`` (doc_id, text), over the whole text.

    runs holds (start, length, period) in words, sorted by start and then period:
    stretches of 24 words or more that keep their smallest period three times or
    more and can't be made longer. collapsed has the first period of each run and
    all words outside runs, joined by single spaces. A null text, or one without
    words, has no runs and collapses to an empty one; repeated rows stay.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            start, length, period = find_runs(words.numbers()).T
            inside = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(inside, start + period, 1)
            np.subtract.at(inside, start + length, 1)
            edges = np.searchsorted(start, words.first).astype(np.int32)
            own = start - words.first[words.text[start]]
            runs = pa.ListArray.from_arrays(pa.array(edges), pa.StructArray.from_arrays([pa.array(own), pa.array(length), pa.array(period)], fields=list(run)))
            collapsed = words.joined(np.cumsum(inside[:-1]) == 0).cast(pa.string())
            yield pa.record_batch([batch.column("doc_id"), runs, collapsed], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row for each document: how many runs it has, the one with most periods, and digests of all runs and of what stays.

    Of runs with equally many periods the first counts, then the one with the
    shorter period. exponent_milli is its length in thousandths of its period.
    """
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    top = F.aggregate("runs", none, lambda best, run: F.when(more(best, run), run).otherwise(best))
    written = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = periodic_runs(docs).select("*", top.alias("top"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).alias("exponent_milli"),
        F.sha2(written, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
