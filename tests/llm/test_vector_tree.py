"""Vector search against brute force, on vectors made up for these tests."""

import numpy as np
import pytest

from vitalflow.llm import vector_tree as V

SCHEMA = "vec_id long, embedding array<float>, leaf string, row int"
QUERY = "vec_id % 20 = 0"


def brute_force(rows, k):
    good = [(i, np.array(v, float)) for i, v, *_ in rows if i is not None and v is not None and None not in v]
    good = [(i, v) for i, v in good if len(v) == 16 and np.isfinite(v).all() and v.any()]
    ids, matrix = np.array([i for i, _ in good]), np.array([v for _, v in good])
    want = {}
    for i, v in good:
        if i % 20 == 0:
            scores = V.inner_products(np.tile(v, (len(ids), 1)), matrix)
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            want[i] = [(int(ids[j]), float(scores[j])) for j in order]
    return want


def made_up_vectors(n, copies=0):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, n)] + 0.7 * rng.normal(size=(n, 16))) * rng.uniform(0.5, 2, (n, 1))
    vectors = vectors.astype(np.float32)
    vectors[n - copies :] = vectors[0]
    rows = [(i, v, "clash", 1) for i, v in enumerate(vectors.tolist())]
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3, []]
    return rows + [(n + 20 * i, v, None, None) for i, v in enumerate(odd)] + [(None, [9.0] * 16, None, None)]


def results(df):
    got = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append((r.vec_id, r.score))
    return got


def test_small_tables_are_searched_exactly(spark):
    rows = made_up_vectors(60)
    assert results(V.nearest(spark.createDataFrame(rows, SCHEMA), QUERY)) == brute_force(rows, 20)
    few = rows[:5]
    assert results(V.nearest(spark.createDataFrame(few, SCHEMA), QUERY)) == brute_force(few, 20)
    assert V.nearest(spark.createDataFrame([], SCHEMA), QUERY).collect() == []


def test_large_leaves_and_copies_reach_the_recall(spark, monkeypatch):
    for name, value in {"LEAF_SAMPLE": 20, "PART_VECTORS": 64, "PART_QUERIES": 16, "CALIBRATION": 50}.items():
        monkeypatch.setattr(V, name, value)
    rows = made_up_vectors(4000, copies=1200)
    got, want = results(V.nearest(spark.createDataFrame(rows, SCHEMA).repartition(5), QUERY)), brute_force(rows, 20)
    assert got.keys() == want.keys()
    hits = [len(set(got[q]) & set(want[q])) / len(want[q]) for q in want]
    assert np.mean(hits) >= 0.9
    assert got[0] == want[0]  # the vector with 1200 copies: the least ids of equal scores
    assert all(len(v) == 20 for v in got.values())


def test_best_bin_first_visits_every_leaf_once():
    vectors = np.random.default_rng(1).normal(size=(500, 8))
    tree = V.Tree()
    tree.grow(vectors, 20, np.random.default_rng(2))
    leaves = {n for n, c in enumerate(tree.children) if not len(c)}
    assert set(tree.leaves_of(vectors)) <= leaves
    assert sorted(tree.visits(vectors[0], 10**6)) == sorted(leaves)
    assert tree.visits(vectors[0], 3) == tree.visits(vectors[0], 10**6)[:3]


@pytest.mark.parametrize("k", [1, 7])
def test_equal_scores_prefer_small_ids(k):
    vectors = np.ones((50, 4))
    q, v, score = V.best_of(np.ones((1, 4)), np.array([3]), vectors, np.arange(50)[::-1], k)
    assert [49 - i for i in v] == [i for i in range(k + 1) if i != 3][:k] and set(score) == {4.0}
