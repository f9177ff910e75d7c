"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from stridelake.llm.components import connected_components, contract
from stridelake.llm.near_duplicates import near_duplicate_classes


def shingles(text, words):
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return frozenset()
    return frozenset(tuple(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1)))


def all_pairs(rows, words, percent):
    sets = {i: shingles(t, words) for i, t in rows}
    home = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and home[a] != home[b]:
                low, high = sorted((home[a], home[b]))
                home = {i: low if h == high else h for i, h in home.items()}
    return {i: (len(sets[i]), home[i]) for i in sets}


def corpus():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n", "one", "ONE", "one two", "one  two", "é x", "long " * 5000]
    for _ in range(6):
        base = [word() for _ in range(rng.choice([12, 60, 300]))]
        chain = base
        for step in range(25):  # star of copies around one text, then a chain that drifts away from it
            copy = list(base if step < 15 else chain)
            for _ in range(max(1, len(copy) // 100)):
                copy[rng.randrange(len(copy))] = word()
            chain = copy
            texts.append(" ".join(copy))
    texts += [" ".join(passage + [word() for _ in range(rng.choice([2, 5, 40]))]) for _ in range(40)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_matches_all_pairs(spark, words, percent):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in rows], "doc_id long, text string, n int, tokens string")
    found = {r["id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_classes(docs, words, percent).collect()}
    assert found == all_pairs(rows, words, percent)


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(201, 200), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}


def test_a_round_reads_its_links_four_times(spark):
    links = contract(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long"))
    assert links._jdf.queryExecution().analyzed().collectLeaves().size() == 4
    assert sorted(map(tuple, links.collect())) == [(2, 1), (3, 1)]
