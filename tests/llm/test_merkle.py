"""Merkle manifests against a plain recursive version."""

from __future__ import annotations

import hashlib

import pytest

from stridelake.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string"


def plain_digest(*values):
    return hashlib.sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()


def plain_tree(digests):
    """The root and every leaf's proof, by whole levels."""
    proofs, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for i, p in enumerate(at):
            beside = level[p ^ 1] if p ^ 1 < len(level) else ""
            proofs[i].append((beside, "") if p % 2 else ("", beside))
        at = [p // 2 for p in at]
        level = [hashlib.sha256("".join(level[i : i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
    return level[0], proofs


def expected(rows):
    trees = {}
    for r in rows:
        trees.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, plain_digest(r[0], r[3], r[2], r[4], r[1])))
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = [plain_tree([d for *_, d in sorted(trees[n])]) for n in names]
    root, upper = plain_tree([top for top, _ in built])
    return sorted((d, top, root, proof + up) for n, (top, proofs), up in zip(names, built, upper, strict=True)
                  for (*_, d), proof in zip(sorted(trees[n]), proofs, strict=True))


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_equals_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    langs = ["en"] * 37 + ["de"] * 8 + ["", "é", None, None, None]
    rows = [(i * 7 % 101, f"text {i} é", lang, None if i % 5 == 0 else "s", i, "x") for i, lang in enumerate(langs)]
    rows += [(None, None, "en", None, None, None), (3, "a", "en", "s", 1, "x"), (3, "a", "en", "s", 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    manifest = merkle.build_manifest(table)
    proofs = merkle.prove(manifest)
    found = sorted((r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in proofs.collect())
    assert found == expected(rows)
    some = merkle.prove(manifest, manifest.leaves.where("id % 3 = 0")).collect()
    assert {(r["id"], r["leaf"], str(r["proof"])) for r in some} == {
        (r["id"], r["leaf"], str(r["proof"])) for r in proofs.where("id % 3 = 0").collect()}


def test_changed_rows_are_found(spark):
    rows = [(i, "made-up text", "en", "s", i, "x") for i in range(20)] + [(None, "no id", None, "s", 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    proofs = merkle.prove(merkle.build_manifest(table))
    changed = spark.createDataFrame([r[:1] + ("other" if r[0] in (4, 9) else r[1],) + r[2:] for r in rows], SCHEMA)
    assert {r["id"]: r["verified"] for r in merkle.verify(changed, proofs).collect()} == {r[0]: r[0] not in (4, 9) for r in rows}


def test_fewest_nodes_are_fetched():
    assert merkle.missing_nodes(list(range(8)), 8) == []
    assert merkle.missing_nodes([0, 1, 2], 8) == [(0, 3), (2, 1)]
    assert merkle.missing_nodes([4], 5) == [(2, 0)]  # the last of five stands alone twice


def test_lone_row_and_empty_table(spark):
    lone = spark.createDataFrame([(1, "a", "en", "s", 1, "x")], SCHEMA)
    row = merkle.prove(merkle.build_manifest(lone)).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []
    assert merkle.prove(merkle.build_manifest(lone.limit(0))).count() == 0
