"""Approximate nearest neighbours by a directed graph in each shard of the vectors.

Vectors join the graph in growing batches. A greedy search over what is there
proposes neighbours for each; of these, one is dropped if it lies much closer to
a nearer one that stays, so that the edges that remain point in different
directions. Edges also go back, and a vector with too many is pruned the same
way. A query walks the graph with a beam of the best vectors seen so far.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweather.llm.batches import slices
from gridweather.llm.vectors import PRINT, cosine, matrix, prints, unit
from gridweather.session import ensure_checkpoint_dir

DEGREE, BEAM, RELAX = 32, 96, 1.2
#: Vectors that are searched or pruned at once.
BATCH = 512


class NeighbourGraph:
    """Edges among rows of unit vectors ``x``; -1 fills rows with fewer than ``degree``."""

    def __init__(self, x: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX):
        self.x, self.degree, self.beam, self.relax = x, degree, beam, relax
        self.edges = np.full((len(x), degree), -1, np.int32)
        done = min(len(x), 2 * degree)
        for at in range(0, done, BATCH):
            new = np.arange(at, min(at + BATCH, done))
            near = np.broadcast_to(np.arange(done, dtype=np.int32), (len(new), done))
            self.edges[new] = self._prune(new, near)
        while done < len(x):
            new = np.arange(done, min(len(x), done + min(done, BATCH)))
            self.edges[new] = self._prune(new, self.search(x[new])[0])
            self._link_back(new)
            done = new[-1] + 1

    def _prune(self, rows: np.ndarray, near: np.ndarray) -> np.ndarray:
        """At most ``degree`` of the candidates ``near`` (-1: none) of each row: those in different directions, then the nearest.

        Without the latter, members of a dense group could end up with no edge to them.
        """
        away = 1 - np.einsum("nd,nmd->nm", self.x[rows], self.x[near])
        away[(near < 0) | (near == rows[:, None])] = np.inf
        order = np.argsort(away, axis=1, kind="stable")
        near, away = np.take_along_axis(near, order, 1), np.take_along_axis(away, order, 1)
        each, points, usable = np.arange(len(rows)), self.x[near], away < np.inf
        kept = np.full((len(rows), self.degree), -1, np.int32)
        for k in range(self.degree):
            first = away.argmin(1)
            live = away[each, first] < np.inf
            if not live.any():
                break
            kept[live, k] = near[each, first][live]
            between = 1 - np.einsum("nd,nmd->nm", points[each, first], points)
            away[(self.relax * between <= away) | (near == near[each, first][:, None])] = np.inf
        chosen = (near[:, :, None] == kept[:, None, :]).any(2)
        best = np.argsort(np.where(usable, ~chosen, 2), axis=1, kind="stable")[:, : self.degree]
        edges = np.where(np.take_along_axis(usable, best, 1), np.take_along_axis(near, best, 1), -1)
        return np.pad(edges, ((0, 0), (0, self.degree - edges.shape[1])), constant_values=-1)

    def _link_back(self, new: np.ndarray) -> None:
        source, target = np.repeat(new, self.degree), self.edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        rows, first, count = np.unique(target, return_index=True, return_counts=True)
        for width in np.unique(1 << np.ceil(np.log2(count)).astype(int)).tolist():  # rows with about as many new edges go together
            mine = np.flatnonzero((count <= width) & (count > width // 2))
            for part in np.array_split(mine, -(-len(mine) * (self.degree + width) // (BATCH * 2 * self.degree))):
                at = first[part][:, None] + np.arange(width)
                added = np.where(np.arange(width) < count[part][:, None], source[np.minimum(at, len(source) - 1)], -1)
                near = np.concatenate([self.edges[rows[part]], added], axis=1)
                self.edges[rows[part]] = self._prune(rows[part], near)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` rows found nearest to each query, nearest first, and their cosines; -1 where there are fewer."""
        n, beam = len(queries), self.beam
        start = np.arange(min(len(self.x), self.degree))
        rows = np.full((n, beam), -1, np.int32)
        score = np.full((n, beam), -np.inf, np.float32)
        rows[:, : len(start)], score[:, : len(start)] = start, queries @ self.x[start].T
        opened = np.zeros((n, beam), bool)
        live = np.arange(n)
        while len(live):
            closed = np.where(opened[live] | (rows[live] < 0), -np.inf, score[live])
            at = closed.argmax(1)
            more = closed[np.arange(len(live)), at] > -np.inf
            live, at = live[more], at[more]
            opened[live, at] = True
            near = self.edges[rows[live, at]]
            known = (near[:, :, None] == rows[live][:, None, :]).any(2) | (near < 0)
            found = np.where(known, -np.inf, np.einsum("nd,nmd->nm", queries[live], self.x[near]))
            everything = np.concatenate([score[live], found], axis=1)
            best = np.argpartition(-everything, beam - 1, axis=1)[:, :beam]
            take = lambda kept, new, best=best: np.take_along_axis(np.concatenate([kept, new], axis=1), best, 1)
            score[live] = take(score[live], found)
            rows[live] = np.where(score[live] > -np.inf, take(rows[live], near), -1)
            opened[live] = take(opened[live], np.zeros(near.shape, bool))
        order = np.argsort(-score, axis=1, kind="stable")
        return np.take_along_axis(rows, order, 1), np.take_along_axis(score, order, 1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_size: int = 5_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors found nearest to each query by cosine, ties to the smaller vec_id.

    ``vectors`` and ``queries`` have vec_id and embedding. A query's own vec_id is
    never its neighbour. Rows without a vec_id or a direction take no part; of
    rows that share a vec_id, one counts. A query with fewer than ``k``
    candidates gets them all. Vectors of different lengths aren't compared.

    Equal vectors are one point in a graph. Shards hold about ``shard_size`` points
    or fewer, whatever the session's settings, and are dealt evenly over tasks.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)

    def single(df: DataFrame) -> DataFrame:
        usable = prints(df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")).where("vec_id is not null and one is not null")
        return usable.groupBy("vec_id").agg(F.min(F.struct(*PRINT, "embedding")).alias("v")).select("vec_id", "v.*")

    # of equal vectors, a query can need the k smallest ids and one more for its own
    first = F.row_number().over(Window.partitionBy(*PRINT).orderBy("vec_id"))
    points = (
        single(vectors).withColumn("nth", first).where(F.col("nth") <= k + 1)
        .groupBy(*PRINT).agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.any_value("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding")).checkpoint()
    )
    size = points.count()
    shards = max(-(-size // shard_size), 1)
    spread = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asked = single(queries).select(spread.alias("shard"), F.size("embedding").alias("size"), F.lit(1).alias("query"), F.array("vec_id").alias("ids"), "embedding")
    held = points.select(F.pmod("one", F.lit(shards)).cast("int").alias("shard"), "size", F.lit(0).alias("query"), "ids", "embedding")

    def answer(graph: NeighbourGraph, x: np.ndarray, ids: list[list[int]], q: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        rows, _ = graph.search(unit(q))
        rows = rows[:, : k + 1]  # the query's own vector may be among them
        ask, at = np.nonzero(rows >= 0)
        score = cosine(q[ask], x[rows[ask, at]])
        found = [(own[a], i, s) for a, r, s in zip(ask.tolist(), rows[ask, at].tolist(), score.tolist(), strict=True) for i in ids[r] if i != own[a]]
        return pa.record_batch([pa.array([f[c] for f in found], kind) for c, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows are sorted: a shard's points come before the queries to it."""
        key, parts, ids, graph, x = None, [], [], None, None
        for batch in slices(batches, 1_000_000):
            table = np.stack([batch.column(c).to_numpy() for c in ("shard", "size", "query")], axis=1)
            edge = np.flatnonzero((table[1:] != table[:-1]).any(1)) + 1
            for a, b in zip([0, *edge], [*edge, len(table)], strict=True):
                shard, size, query = table[a].tolist()
                rows = batch.slice(a, b - a)
                if key != (shard, size):
                    key, parts, ids, graph = (shard, size), [], [], None
                if not query:
                    parts.append(matrix(rows.column("embedding")))
                    ids += rows.column("ids").to_pylist()
                elif parts:
                    if graph is None:
                        x = np.concatenate(parts)
                        graph = NeighbourGraph(unit(x))
                    q, own = matrix(rows.column("embedding")), rows.column("ids").flatten().to_numpy()
                    for at in range(0, len(q), BATCH):
                        yield answer(graph, x, ids, q[at : at + BATCH], own[at : at + BATCH])

    order = ["shard", "size", "query"]
    found = held.unionByName(asked).repartitionByRange(shards, "shard").sortWithinPartitions(*order).mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
