"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from stridelake.llm import cover_tree


def clustered(rng, clusters, size, width=16):
    centres = np.repeat(rng.normal(size=(clusters, width)), size, axis=0)
    return centres + rng.normal(size=centres.shape) * rng.choice([0.02, 0.15, 0.3], (len(centres), 1))


def brute(ids, labels, vectors, threshold):
    """id -> (links, component) of usable vectors."""
    with np.errstate(all="ignore"):
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= threshold) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, True)
    component = np.array(ids)
    while True:
        least = np.array([component[row].min() for row in linked])
        if (least == component).all():
            return {i: (int(row.sum()) - 1, int(c)) for i, row, c in zip(ids, linked, component, strict=True)}
        component = least


def test_levels_halve_and_cover():
    rng = np.random.default_rng(1)
    points = clustered(rng, 9, 60)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = cover_tree.CoverTree(points)
    assert sorted(tree.order) == list(range(len(points)))
    for node, below in enumerate(tree.below):
        own = tree.points[tree.first[node] : tree.last[node]]
        assert np.linalg.norm(own - own[0], axis=1).max() <= tree.radius[node] + 1e-7
        assert all(tree.radius[b] <= tree.radius[node] / 2 + 1e-7 for b in below)
        assert sum(tree.last[b] - tree.first[b] for b in below) == (len(own) if below else 0)


@pytest.mark.parametrize("tree_size", [40, 8192])
def test_tables_of_vectors(spark, monkeypatch, tree_size):
    monkeypatch.setattr(cover_tree, "TREE_SIZE", tree_size)
    rng = np.random.default_rng(tree_size)
    vectors = np.concatenate([clustered(rng, 12, 25), rng.normal(size=(60, 16))]).astype(np.float32).astype(np.float64)
    vectors[40:70] = vectors[40]  # copies
    vectors[300] = vectors[5] * 4
    ids, labels = rng.permutation(len(vectors)).tolist(), rng.choice([0, 0, 0, 1], len(vectors)).tolist()
    odd = [(900, None, 0), (901, [], 0), (902, [0.0] * 16, 0), (903, [None] + [1.0] * 15, 0), (904, [float("nan")] * 16, 0),
           (905, [float("inf")] * 16, 0), (906, vectors[0].tolist(), None), (907, [1.0, 2.0], 0)]
    rows = [(i, v.tolist(), lab, 7, 7) for i, v, lab in zip(ids, vectors, labels, strict=True)] + [(*r, 7, 7) for r in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, links int, cell int")
    found = cover_tree.near_duplicate_vectors(table).collect()
    expected = {**brute(ids, labels, vectors, 0.93), **{r[0]: (0, r[0]) for r in odd}}
    assert {r["id"]: (r["links"], r["component"]) for r in found} == expected and len(found) == len(rows)
    assert max(n for n, _ in expected.values()) > 20


def test_repeated_rows_and_empty_table(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 3), (1, [1.0, 0.0], 3), (2, [2.0, 0.1], 3), (None, [1.0, 0.0], 3)],
                                  "vec_id long, embedding array<double>, label int")
    found = cover_tree.near_duplicate_vectors(table)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 0, None)]
    assert cover_tree.near_duplicate_vectors(table.limit(0)).count() == 0
