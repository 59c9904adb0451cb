"""Vector operators against comparing all pairs."""

import numpy as np
import pytest

from gridweather.llm.near_vectors import near_duplicate_vectors
from gridweather.llm.neighbour_graph import NeighbourGraph, nearest_neighbours

VECTOR = "vec_id long, embedding array<float>, label int"
ODD = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] + [1.0] * 7, 1), (903, [None] + [1.0] * 7, 1), (904, [float("inf")] * 8, 1), (905, [], 1), (None, [1.0] * 8, 1)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 8))
    near = base[rng.integers(0, 12, 80)] + 0.05 * rng.standard_normal((80, 8))
    return np.concatenate([base, near, base[:5], 4 * base[5:8]]).astype(np.float32)


def cosines(x):
    x = x.astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def test_near_duplicates_as_by_comparing_all_pairs(spark, vectors):
    close = cosines(vectors) >= 0.95
    rows = [(k, v.tolist(), k % 3) for k, v in enumerate(vectors)]
    out = near_duplicate_vectors(spark.createDataFrame([*rows, rows[0], *ODD], VECTOR).repartition(3), window=16)
    found = {r["vec_id"]: r for r in out.collect()}
    group = np.arange(len(vectors))
    for _ in vectors:
        group = np.array([group[c].min() for c in close])
    for k in range(len(vectors)):
        assert tuple(found[k]) == (k, close[k].sum() - 1, group[k], group[k] == k)
    assert all(tuple(found[k]) == (k, 0, k, True) for k, *_ in ODD if k)
    assert tuple(found[None]) == (None, 0, None, True)


@pytest.mark.parametrize("similar", [0.8, 0.9])
def test_no_link_is_lost_in_a_dense_topic(spark, similar):
    """A third of these made-up vectors point about the same way, and some of them have near copies."""
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    topic = unit(np.sqrt(similar) * unit(rng.standard_normal((1, 32))) + np.sqrt(1 - similar) * unit(rng.standard_normal((1500, 32))))
    away = rng.standard_normal((300, 32))
    away = unit(away - (away * topic[:300]).sum(1, keepdims=True) * topic[:300])
    copies = 0.955 * topic[:300] + np.sqrt(1 - 0.955**2) * away
    x = np.concatenate([unit(rng.standard_normal((3000, 32))), topic, copies]).astype(np.float32)
    close = cosines(x) >= 0.95
    out = near_duplicate_vectors(spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(x)], VECTOR).repartition(3), window=32)
    found = {r["vec_id"]: r["n_links"] for r in out.collect()}
    assert close.sum() - len(x) >= 600 and [found[k] for k in range(len(x))] == (close.sum(1) - 1).tolist()


def test_nearest_with_ties_and_own_row_left_out(spark, vectors):
    score = cosines(vectors)
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(vectors)] + ODD, VECTOR)
    out = nearest_neighbours(table, table.where("vec_id % 10 = 0 or vec_id is null"), k=5).collect()
    asked = range(0, len(vectors), 10)
    assert len(out) == 5 * len(asked)
    for q in asked:
        mine = sorted((r for r in out if r["query_id"] == q), key=lambda r: r["rank"])
        best = sorted((-round(s, 9), k) for k, s in enumerate(score[q]) if k != q)[:5]
        assert [(-round(r["score"], 9), r["vec_id"]) for r in mine] == best


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [0.0, 1.0], 0)], VECTOR)
    assert sorted(tuple(r)[:3] for r in nearest_neighbours(table, table.where("vec_id = 2")).collect()) == [(2, 1, 1), (2, 2, 3)]
    none = table.limit(0)
    assert nearest_neighbours(none, none).isEmpty() and near_duplicate_vectors(none).isEmpty()


def test_graph_recall():
    x = np.random.default_rng(1).standard_normal((3000, 24)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found, _ = NeighbourGraph(x).search(x[:200])
    truth = np.argsort(-(x[:200] @ x.T), axis=1)[:, :6]
    assert np.mean([len(set(a[:6]) & set(b)) / 6 for a, b in zip(found.tolist(), truth.tolist(), strict=True)]) > 0.95
