"""The language model against the textbook formulas in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from stridelake.llm import ngram_lm


def plain_model(texts):
    """Probability of a word after another, by the definition of interpolated modified Kneser-Ney."""
    pairs = Counter()
    for t in texts:
        words = ["<s>", *(t or "").lower().split(), "</s>"]
        pairs.update(zip(words, words[1:]))
    vocabulary = {w for _, w in pairs}
    after, before = defaultdict(dict), defaultdict(set)
    for (a, b), n in pairs.items():
        after[a][b] = n
        before[b].add(a)
    spread = {w: len(c) for w, c in before.items()}

    def discount(counts):
        n = [sum(c == k for c in counts) for k in range(1, 5)]
        if not all(n[:3]):
            return [0, .5, .5, .5]
        y = n[0] / (n[0] + 2 * n[1])
        raw = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
        return [0, *(min(max(d, 0.05), k - 0.05) for k, d in zip((1, 2, 3), raw))]

    d2, d1, total = discount(pairs.values()), discount(spread.values()), sum(spread.values())
    free = sum(d1[min(n, 3)] for n in spread.values())

    def probability(a, b):
        n = spread.get(b, 0)
        word = (max(n - d1[min(n, 3)], 0) + free / (len(vocabulary) + 1)) / total
        if a not in after:
            return word
        seen, size = after[a].get(b, 0), sum(after[a].values())
        return max(seen - d2[min(seen, 3)], 0) / size + sum(d2[min(c, 3)] for c in after[a].values()) / size * word

    return probability, vocabulary


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    return [" ".join(rng.choices(words, [1 / (i + 1) for i in range(60)], k=rng.randrange(30))) for _ in range(150)] + [None, "", "\t\n"]


def test_scores_follow_the_definition(spark, texts):
    probability, vocabulary = plain_model(texts)
    assert sum(probability("w0", w) for w in [*vocabulary, "unseen"]) == pytest.approx(1)
    model = ngram_lm.train(spark.createDataFrame([(t, 1) for t in texts], "text string, part int"))
    asked = [*texts, "W0 unseen w1  w0", "unseen", "w3 " * 4000]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = {r["id"]: r for r in ngram_lm.score(docs, model).collect()}
    for i, text in enumerate(asked):
        words = ["<s>", *(text or "").lower().split(), "</s>"]
        expected = sum(math.log10(probability(a if a in vocabulary or a == "<s>" else "?", b)) for a, b in zip(words, words[1:]))
        assert found[i]["score"] == pytest.approx(expected, rel=1e-9)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(words) - 1, sum(w in vocabulary for w in words[1:]))


def test_untrained_model_and_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = ngram_lm.train(empty)
    row = ngram_lm.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row["n_tokens"], row["n_known"], row["score"]) == (3, 0, 0.0)
    assert ngram_lm.score(empty, model).count() == 0
