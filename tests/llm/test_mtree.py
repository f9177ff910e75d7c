"""M-tree search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from stridelake.llm import mtree


def brute(query, own, ids, vectors, k):
    scores = vectors @ query
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != own][:k]
    return [(int(scores[i]), int(ids[i])) for i in order]


@pytest.mark.parametrize("copies", [0, 1500])
def test_tree_finds_what_all_products_give(copies):
    rng = np.random.default_rng(copies)
    vectors = np.floor(rng.normal(size=(3000, 12)) * rng.choice([5, 300], (3000, 1)))
    vectors[:copies] = vectors[0]
    ids = rng.permutation(3000)
    tree = mtree.MTree(ids, vectors)
    for i in range(0, 3000, 60):
        assert tree.search(vectors[i], int(ids[i]), 10) == brute(vectors[i], ids[i], ids, vectors, 10)


def test_clustered_vectors_leave_nodes_unopened(monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 8)) * 1000
    centres /= np.linalg.norm(centres, axis=1)[:, None] / 1000
    vectors = np.floor(np.repeat(centres, 200, axis=0) + rng.normal(size=(8000, 8)) * 5)
    tree = mtree.MTree(np.arange(8000), vectors)
    opened = []
    leaves = sum(d is not None for d in tree.distances)
    tree.distances = type("Seen", (list,), {"__getitem__": lambda self, i: opened.append(i) or list.__getitem__(self, i)})(tree.distances)
    tree.search(vectors[5], 5, 10)
    assert len({i for i in opened if list.__getitem__(tree.distances, i) is not None}) < leaves / 3


def test_query_over_tables(spark):
    rng = np.random.default_rng(7)
    vectors = rng.integers(-9, 9, (400, 4))
    rows = [(i, v.tolist(), 5) for i, v in enumerate(vectors)] + [(900, None, 5), (901, [1, None, 2, 3], 5), (902, [], 5), (903, [1, 2], 5)]
    table = spark.createDataFrame(rows, "id long, vector array<long>, width int")
    found = {}
    for r in mtree.top_inner_products(table.where("id % 50 = 0 or id > 899"), table, 10).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["score"], r["id"])
    assert set(found) == set(range(0, 400, 50))
    for q, ranked in found.items():
        assert [ranked[i] for i in range(1, 11)] == brute(vectors[q], q, np.arange(400), vectors, 10)


def test_fewer_vectors_than_asked_for_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (3, [0, 0])], "id long, vector array<long>")
    assert [tuple(r) for r in mtree.top_inner_products(table.where("id = 1"), table).collect()] == [(1, 1, 2, 11), (1, 2, 3, 0)]
    assert mtree.top_inner_products(table.limit(0), table).count() == 0
    assert mtree.top_inner_products(table, table.limit(0)).count() == 0
