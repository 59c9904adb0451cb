"""Near-duplicate vectors by sorting them in several random orders.

In each pass a vector gets a key of random hashes, one bit for the side of each
of 64 random planes, and vectors are sorted by key. Similar vectors agree in
their first bits and so come close to each other. Each is compared with at least
``window`` vectors after it, and as far on as links go. Links of all passes are united.

The number of passes first follows from the number of vectors. It doubles for as
long as some links were found so rarely that others must have been missed, which
happens where vectors lie densely, as in a large topic.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.llm.batches import slices
from gridweather.llm.components import connected_components
from gridweather.llm.vectors import PRINT, cosine, matrix, prints, unit
from gridweather.session import ensure_checkpoint_dir

BITS = 64


def passes_needed(vectors: int, similarity: float, window: int, miss: float) -> int:
    """Passes after which a pair of this cosine has met in a window but for a share ``miss`` of pairs.

    A pair meets for sure if it agrees in as many first bits as leave ``window``
    vectors. This takes vectors to be spread evenly over the keys.
    """
    same_side = 1 - math.acos(min(1.0, similarity)) / math.pi
    meet = same_side ** max(1.0, math.log2(max(1, vectors) / window) + 1)
    return 1 if meet >= 1 else math.ceil(math.log(miss) / math.log(1 - meet))


def enough(times: dict[int, int], passes: int, miss: float) -> bool:
    """Whether so few links are still unseen that their share is below ``miss``.

    ``times`` has the number of links that so many passes found. Where vectors lie
    densely, a pass finds a link with a small chance, and then some links turn up
    just once. How many never did follows from those seen once and twice.
    """
    unseen = times.get(1, 0) ** 2 / (2 * times.get(2, 0) + 1) if passes > 1 else 0
    return unseen <= miss * sum(times.values())


def links_in(a: np.ndarray, b: np.ndarray, unit_a: np.ndarray, unit_b: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and of ``b`` whose cosine is ``similarity`` or more."""
    i, j = np.nonzero(unit_a @ unit_b.T >= similarity - 1e-5)
    sure = [cosine(a[i[k : k + 20_000]], b[j[k : k + 20_000]]) >= similarity for k in range(0, len(i), 20_000)]
    keep = np.concatenate([*sure, np.zeros(0, bool)])
    return i[keep], j[keep]


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95, window: int = 512, miss: float = 1e-6) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    n_links is the number of other vec_ids with a cosine of ``similarity`` or
    more; component_id the smallest vec_id that links reach; kept is whether that
    is the row's own. Vectors without a direction, and those of different
    lengths, don't link. Repeated rows count once. A row with a null vec_id links
    with nothing; its component_id is null and it is kept.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    known = prints(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")).checkpoint()
    own = known.where("vec_id is not null and one is not null")
    equal = own.groupBy("vec_id", *PRINT).agg(F.any_value("embedding").alias("embedding")).groupBy(*PRINT).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")).checkpoint()

    def keys(passes: range, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1_000_000):
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                x = unit(matrix(rows.column("embedding")))
                for k in passes:
                    planes = np.random.default_rng([k, size]).standard_normal((size, BITS), np.float32)
                    key = np.packbits(x @ planes > 0, axis=1).view(">i8").ravel().astype(np.int64)
                    yield pa.record_batch([pa.array([f"{size}-{k}"] * len(x)), pa.array(key), rows.column("first"), rows.column("embedding")], ["turn", "key", "first", "embedding"])

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
        """``window`` vectors of one pass at a time."""
        held: list[pa.RecordBatch] = []

        def out() -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
            rows = pa.Table.from_batches(held).combine_chunks()
            x = matrix(rows["embedding"].combine_chunks())
            return held[0].column("turn")[0].as_py(), rows["first"].to_numpy(), x, unit(x)

        for batch in batches:
            turn = batch.column("turn").to_numpy(zero_copy_only=False)
            at = 0
            while at < len(turn):
                if held and held[0].column("turn")[0].as_py() != turn[at] or sum(map(len, held)) >= window:
                    yield out()
                    held = []
                ahead = turn[at : at + window - sum(map(len, held))]
                n = int((ahead == turn[at]).sum())
                held.append(batch.slice(at, n))
                at += n
        if held:
            yield out()

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: list[tuple[str, np.ndarray, np.ndarray, np.ndarray]] = []
        for chunk in chunks(batches):
            turn, ids, x, u = chunk
            i, j = links_in(x, x, u, u, similarity)
            found = [np.stack([ids[i], ids[j]])[:, i < j]]
            in_view = [chunk]
            for old in reversed(before if before and before[-1][0] == turn else []):
                i, j = links_in(old[2], x, old[3], u, similarity)
                found.append(np.stack([old[1][i], ids[j]]))
                if not len(i):
                    break
                in_view.append(old)
            before = in_view[::-1]
            pairs = np.sort(np.concatenate(found, axis=1), axis=0)
            yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    def found_by(passes: range) -> DataFrame:
        kind = vectors.schema["embedding"].dataType.simpleString()
        rows = equal.select("first", "embedding", F.size("embedding").alias("size"))
        keyed = rows.mapInArrow(partial(keys, passes), f"turn string, key long, first long, embedding {kind}")
        ordered = keyed.repartitionByRange("turn", "key", "first").sortWithinPartitions("turn", "key", "first")
        return ordered.mapInArrow(link, "a long, b long").groupBy("a", "b").agg(F.count("*").alias("times"))

    passes = passes_needed(equal.count(), similarity, window, miss)
    pairs = found_by(range(passes)).checkpoint()
    while not enough({r["times"]: r["count"] for r in pairs.groupBy("times").count().collect()}, passes, miss):
        more = found_by(range(passes, 2 * passes))
        pairs = pairs.unionByName(more).groupBy("a", "b").agg(F.sum("times").alias("times")).checkpoint()
        passes *= 2
    pairs = pairs.select("a", "b")
    weights = equal.select(F.col("first").alias("b"), "copies")
    around = pairs.union(pairs.select("b", "a")).join(weights, "b").groupBy(F.col("a").alias("first")).agg(F.sum("copies").alias("others"))
    classes = (
        equal.select(*PRINT, "first", "copies")
        .join(around, "first", "left")
        .join(connected_components(pairs, "a", "b").withColumnRenamed("node", "first"), "first", "left")
        .select(*PRINT, (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    named = F.col("vec_id").isNotNull()
    component = F.when(named, F.coalesce("component_id", "vec_id"))
    return known.select("vec_id", *PRINT).join(classes, PRINT, "left").select(
        "vec_id", F.when(named, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"), component.alias("component_id"), (~named | (F.col("vec_id") == component)).alias("kept")
    )
