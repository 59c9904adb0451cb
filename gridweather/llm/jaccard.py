"""Exact Jaccard join of documents on word shingles, grouped into connected components.

1. Every text becomes a set of hashed shingles. Texts with equal sets collapse
   to one representative, so a group of copies of any size is one row.
2. Sets as similar as asked for share one of several pairs of minimum hashes
   but for one time in 1e9; only sets that share a pair meet in a task. Several
   keys that gather the same documents count once, and a large group is dealt
   out in blocks, each pair of which is a task.
3. Within a task a signature tree finds the links: leaves hold a few documents,
   nodes the OR of their token bitmaps and the range of their set sizes. Two
   nodes are compared further only if the overlap that their bitmaps and sizes
   allow at most could still reach the similarity. Leaves compare exact counts.
4. A task returns links to the smallest document of each local component, never
   all pairs; components are then joined across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweather.llm.batches import fresh, groups, slices
from gridweather.llm.components import connected_components
from gridweather.llm.shingles import band_keys, bands_needed, mix, shingle_set
from gridweather.session import ensure_checkpoint_dir

LEAF = 32
BLOCK_DOCS = 1024
BLOCK_SHINGLES = 500_000


class SignatureTree:
    """Nodes over documents sorted by set size; level 0 holds the leaves."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        at = np.arange(0, len(sizes), LEAF)
        level = (np.bitwise_or.reduceat(bits, at, axis=0), np.minimum.reduceat(sizes, at), np.maximum.reduceat(sizes, at))
        self.levels = [level]
        while len(level[1]) > 1:
            at = np.arange(0, len(level[1]), 2)
            level = tuple(f.reduceat(x, at, axis=0) for f, x in zip((np.bitwise_or, np.minimum, np.maximum), level, strict=True))
            self.levels.append(level)

    def links(self, similarity: Fraction) -> Iterator[tuple[int, np.ndarray]]:
        """(document, documents from it on that are as similar), by dual traversal from the root."""
        num, den = similarity.numerator, similarity.denominator

        def possible(overlap, total):
            return overlap * (num + den) >= num * total  # the same as overlap / (total - overlap) >= num / den

        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, i, j = stack.pop()
            bits, low, high = self.levels[level]
            most = min(int(np.bitwise_count(bits[i] & bits[j]).sum()), int(high[i]), int(high[j]))
            if not possible(most, int(low[i]) + int(low[j])) or min(high[i], high[j]) * den < num * max(low[i], low[j]):
                continue
            if level:
                n = len(self.levels[level - 1][1])
                stack += [(level - 1, a, b) for a in (2 * i, 2 * i + 1) for b in (2 * j, 2 * j + 1) if a <= b and b < n]
                continue
            other = slice(j * LEAF, (j + 1) * LEAF)
            for a in range(i * LEAF, min((i + 1) * LEAF, len(self.sizes))):
                overlap = np.bitwise_count(self.bits[a] & self.bits[other]).sum(1, dtype=np.int64)
                found = np.flatnonzero(possible(overlap, self.sizes[a] + self.sizes[other])) + j * LEAF
                if len(found):
                    yield a, found


def local_links(ids: np.ndarray, sets: list[np.ndarray], similarity: Fraction) -> list[tuple[int, int]]:
    """(document, smallest document of its component) for all documents that link within one task."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[k] for k in order]
    sizes = np.array([len(s) for s in sets], np.int64)
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1  # a token of one document alone is in no overlap
    width = int(shared[-1]) + 1
    if not width:
        return []
    bits = np.zeros((len(sets), -(-width // 64) * 8), np.uint8)
    end = 0
    for row, size in enumerate(sizes):
        mine = token[end : end + size]
        end += size
        flags = np.zeros(width, bool)
        flags[shared[mine[times[mine] > 1]]] = True
        packed = np.packbits(flags)
        bits[row, : len(packed)] = packed
    above = np.arange(len(sets))

    def top(x: int) -> int:
        while above[x] != x:
            above[x] = above[above[x]]
            x = above[x]
        return x

    for a, found in SignatureTree(bits.view(np.uint64), sizes).links(similarity):
        tops = {top(x) for x in np.unique(above[found]).tolist()} | {top(a)}
        best = min(tops, key=lambda x: ids[x])
        for x in tops:
            above[x] = best
    return [(int(ids[x]), int(ids[t])) for x in range(len(ids)) if (t := top(x)) != x]


def jaccard_components(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Two documents link when the Jaccard similarity of their shingle sets is
    ``similarity`` or more; component_id is the smallest doc_id that links
    reach. Words end at ASCII white space, A-Z count as a-z. A text shorter than
    ``words`` words is one shingle; a null text or one without words has none,
    links with nothing and is its own component. Rows that share a doc_id share
    their links. A null doc_id has a null component and links with nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    limit, bands = Fraction(str(similarity)), bands_needed(similarity)

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(t, words) for t in batch.column("text").to_pylist()]
            keys = [band_keys(s, bands).view(np.int64) if len(s) else None for s in sets]
            one, two = (np.array([f(s).sum() for s in sets], np.uint64).view(np.int64) for f in (np.asarray, lambda s: mix(s + np.uint64(7))))
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(one), pa.array(two), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "one", "two", "keys"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = texts.mapInArrow(prints, "doc_id long, n_shingles long, one long, two long, keys array<long>").checkpoint()
    same = ["n_shingles", "one", "two"]
    linked = sets.where("doc_id is not null and n_shingles > 0")
    alike = linked.groupBy(*same).agg(F.min("doc_id").alias("first"))

    rows = linked.join(alike.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    members = rows.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    gathered = members.groupBy("key").agg(
        F.count("*").alias("docs"), F.sum("n_shingles").alias("weight"), F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y")
    )
    tasks = gathered.where("docs > 1").groupBy("docs", "weight", "x", "y").agg(F.min("key").alias("key"))
    blocks = F.greatest(F.ceil(F.col("docs") / BLOCK_DOCS), F.ceil(F.col("weight") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    dealt = (
        members.join(tasks.select("key", blocks.alias("blocks")), "key")
        .withColumn("own", own)
        .select("doc_id", "key", "own", F.explode(others).alias("other"))
        .select("doc_id", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
        .groupBy("doc_id")
        .agg(F.collect_set("task").alias("tasks"))
    )

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500_000):
            out = [(task, i, s) for i, t, to in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "tasks")), strict=True) for s in [shingle_set(t, words).tobytes()] for task in to]
            yield pa.record_batch([pa.array([r[k] for r in out], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))], ["task", "doc_id", "shingles"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "task"):
            found = local_links(group["doc_id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], limit)
            if found:
                yield pa.record_batch([pa.array([r[k] for r in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    met = texts.join(dealt.hint("shuffle_hash"), "doc_id").mapInArrow(deal, "task long, doc_id long, shingles binary")
    links = met.repartition("task").sortWithinPartitions("task").mapInArrow(link, "a long, b long")
    joined = connected_components(links, "a", "b")
    classes = alike.join(joined, F.col("first") == F.col("node"), "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    return (
        sets.join(classes, same, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with the smallest doc_id of each group of similar documents; all columns stay.

    Rows that share a doc_id are one document, of which the first text in order
    stays. Rows with a null doc_id all stay.
    """
    last, nth = fresh(docs, "kept"), fresh(docs, "nth")
    kept = jaccard_components(docs, words, similarity).where("doc_id = component_id").select(F.col("doc_id").alias(last)).distinct()
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    named = docs.where("doc_id is not null").join(kept, F.col("doc_id") == F.col(last), "left_semi")
    return named.withColumn(nth, first).where(F.col(nth) == 1).drop(nth).union(docs.where("doc_id is null"))
