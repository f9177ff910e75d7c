"""Licence scan on a small made-up corpus."""

from __future__ import annotations

import random

from stridelake.llm import licences


def test_finds_notices_and_leaves_prose(spark):
    rng = random.Random(8)
    words = "river stone garden walked morning letter table silver window under license permission reserved free".split()
    prose = lambda: " ".join(rng.choices(words, k=25)) + "."
    texts = ["\n".join(prose() for _ in range(4)) for _ in range(60)] + [None, "", "\n \n", "stone " * 20_000]
    notices = {3: (2, "Licensed under the Apache License, Version 2.0.", "apache"), 9: (0, "Released under the MIT License.", "mit"),
               11: (4, "All rights reserved.", "all-rights-reserved"),
               20: (1, "This work is licensed under the GNU General Public License, version 3.", "gpl")}
    for i, (at, notice, _) in notices.items():
        lines = texts[i].split("\n")
        texts[i] = "\n".join([*lines[:at], notice, *lines[at:]])
    docs = spark.createDataFrame([(i, t, "clash", 2) for i, t in enumerate(texts)], "doc_id long, text string, family string, probability int")
    found = {(r["id"], r["paragraph"]): r["family"] for r in licences.find_licences(docs).collect() if r["confirmed"]}
    assert found == {(i, at): family for i, (at, _, family) in notices.items()}


def test_finds_notices_within_long_paragraphs_and_over_lines(spark):
    rng = random.Random(9)
    words = "river stone garden walked morning letter table silver window under license permission reserved free".split()
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = ["\n".join(prose(25) for _ in range(4)) for _ in range(60)]
    notices = {"apache": "Licensed under the Apache License, Version 2.0", "mit": licences.TEMPLATES["mit"][0], "bsd": licences.TEMPLATES["bsd"][0]}
    inside = [(f"{prose(before)} {notice}. {prose(after)}", 0, family) for family, notice in notices.items()
              for before, after in ((10, 10), (40, 30), (5, 110), (150, 150))]
    header = """/*
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 */"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by"""
    cases = [*inside, (header, 1, "bsd"), (f"{prose(8)}\n\n{gpl}\n\n{prose(8)}", 2, "gpl")]
    docs = spark.createDataFrame(list(enumerate(texts + [c[0] for c in cases])), "doc_id long, text string")
    found = {(r["id"], r["paragraph"], r["family"]) for r in licences.find_licences(docs).collect() if r["confirmed"]}
    assert found == {(len(texts) + i, at, family) for i, (_, at, family) in enumerate(cases)}


def test_empty_table(spark):
    assert licences.find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
