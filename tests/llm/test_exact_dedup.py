"""Exact deduplication against a plain grouping in Python."""

from __future__ import annotations

import hashlib
import re

from stridelake.llm.exact_dedup import duplicate_classes


def expected(rows):
    bodies = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    groups = {}
    for i, b in bodies.items():
        groups.setdefault(b, []).append(i)
    return {i: (min(groups[b]), len(groups[b]), i == min(groups[b]), hashlib.sha256(b.encode()).hexdigest())
            for i, b in bodies.items()}


def test_matches_plain_grouping(spark):
    rows = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (1, None), (2, ""), (4, " "), (7, "\n\n"), (8, "a b"),
            (10, "é" * 50_000), (11, "é" * 50_000), (12, "A b")] + [(100 + i, "one hot text") for i in range(300)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, digest string, keep_id int")
    found = {r["id"]: tuple(r[1:]) for r in duplicate_classes(docs).collect()}
    assert found == expected(rows)


def test_empty_table(spark):
    assert duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (2, "a"), (2, "a")], "doc_id long, text string")
    assert sorted((r["id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in duplicate_classes(docs).collect()) == [
        (0, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True)]
