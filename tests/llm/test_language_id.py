"""Language identification on small made-up corpora."""

from __future__ import annotations

import random

import numpy as np

from stridelake.llm import language_id as L

WORDS = {"en": "the and with that this from have were been would their which there about".split(),
         "de": "und der die nicht auch eine über für werden schön groß können zwischen während".split(),
         "es": "que los una más está niño también según después cuando porque año mañana".split()}


def sentences(lang, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS[lang], k=20)) for _ in range(n)]


def test_held_out_accuracy(spark):
    rows = [(i, t, lang, 0.5) for lang in WORDS for i, t in enumerate(sentences(lang, 30, 1))]
    profiles = L.train_profiles(spark.createDataFrame(rows + [(99, None, "xx", 0.0), (98, "text", None, 0.0)],
                                                      "doc_id long, text string, lang string, score double"))
    assert sorted(profiles) == ["de", "en", "es"]
    truth = [(lang, t) for lang in WORDS for t in sentences(lang, 20, 2)]
    docs = spark.createDataFrame([(i, t, 9) for i, (_, t) in enumerate(truth)], "doc_id long, text string, lang_pred int")
    found = {r["id"]: r for r in L.identify(docs, profiles).collect()}
    assert all(found[i]["lang_pred"] == lang and 0 < found[i]["score"] <= 1 for i, (lang, _) in enumerate(truth))


def test_texts_without_letters_and_without_profiles(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? \U0001f600"), (4, "a"), (5, "und der " * 60_000)], "doc_id long, text string")
    profiles = L.train_profiles(spark.createDataFrame([("und der die", "de")], "text string, lang string"))
    found = {r["id"]: r["lang_pred"] for r in L.identify(docs, profiles).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "de", 5: "de"}
    assert {r["lang_pred"] for r in L.identify(docs, {}).collect()} == {"und"}
    assert L.identify(docs.limit(0), profiles).count() == 0


def test_vectors_equal_a_plain_sum_over_trigrams():
    texts = ["Abc é", "", "b"]
    symbols, (first, second, third) = L._symbols(), L._letters()
    vectors, counts = L.text_vectors(texts)
    for text, vector, count in zip(texts, vectors, counts, strict=True):
        s = symbols[[ord(c) for c in f" {text} "]]
        places = [i for i in range(1, len(s) - 1) if s[i]]
        plain = sum((first[s[i - 1]] * second[s[i]] * third[s[i + 1]] for i in places), np.zeros(L.DIMENSIONS))
        assert count == len(places) and (vector == plain).all()
