"""Recall and exact scores of the vector search against a full comparison."""

import numpy as np
import pytest

from rankweave.llm import multi_index

SCHEMA = "vec_id long, embedding array<float>, score string, rank string"


def exact(rows, k=20, every=20):
    """All inner products, nearest first, ties to the smaller id."""
    ids = np.array([i for i, *_ in rows])
    x = np.array([v for _, v, *_ in rows], np.float32).astype(float)
    out = {}
    for i, v in zip(ids, x):
        if i % every == 0:
            score = (x * v).sum(axis=1)
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    x = centres[rng.integers(12, size=2000)] + rng.normal(size=(2000, 16)) * 0.6
    x[500:1200] = x[500]  # a third of all rows are copies of one vector
    return [(i, v.tolist(), "x", "y") for i, v in enumerate(x)]


def test_recall_and_order(spark, clustered):
    want = exact(clustered)
    got = found(multi_index.nearest_by_inner_product(spark.createDataFrame(clustered, SCHEMA)))
    assert got.keys() == want.keys()
    hits = 0
    for q, pairs in got.items():
        assert len(pairs) == 20 and q not in dict(pairs)
        assert pairs == sorted(pairs, key=lambda p: (-p[1], p[0]))
        hits += len(dict(pairs).keys() & dict(want[q]).keys())
    assert hits / (20 * len(want)) >= 0.9
    scores = {q: dict(p) for q, p in want.items()}
    assert all(abs(s - scores[q][v]) < 1e-12 for q, p in got.items() for v, s in p if v in scores[q])


def test_split_cells_give_the_same_result(spark, clustered, monkeypatch):
    docs = spark.createDataFrame(clustered, SCHEMA)
    whole = found(multi_index.nearest_by_inner_product(docs))
    monkeypatch.setattr(multi_index, "PART_ROWS", 100)
    monkeypatch.setattr(multi_index, "SLICE_QUERIES", 30)
    assert found(multi_index.nearest_by_inner_product(docs)) == whole


def test_unusable_vectors_and_few_rows(spark):
    fine = [(0, [1.0, 2.0, 0.5], None, None), (5, [1.0, 2.0, 0.5], None, None), (7, [-1.0, 0.0, 0.25], None, None), (20, [3.0, 1.0, 1.0], None, None)]
    odd = [(40, None), (60, [0.0, 0.0, 0.0]), (80, [1.0, None, 1.0]), (100, [float("nan"), 1.0, 1.0]), (120, [float("inf"), 1.0, 1.0]), (140, [1.0]), (None, [1.0, 1.0, 1.0]), (160, [])]
    rows = fine + [(*r, None, None) for r in odd]
    got = found(multi_index.nearest_by_inner_product(spark.createDataFrame(rows, SCHEMA)))
    assert got == exact(fine)
    assert multi_index.nearest_by_inner_product(spark.createDataFrame([], SCHEMA)).count() == 0
