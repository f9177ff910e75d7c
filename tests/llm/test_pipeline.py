"""The stages of the corpus pipeline, one after the other, on rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)
    words = "the and river stone with garden from morning have letter table were silver window there about".split()
    text = lambda n: " ".join(rng.choices(words, k=n))
    base = [text(200) for _ in range(6)]
    near = base[1].rsplit(" ", 1)[0] + " changed"
    rows = [*enumerate(base), (6, base[0].replace(" ", "  ", 3)), (7, near), (8, None), (9, "123 ..."),
            (10, text(150) + " token=deadbeefdeadbeef0 end"), (11, text(4000))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
    assert kept == [[0, 1, 2, 3, 4, 5, 6, 7, 10, 11], [0, 1, 2, 3, 4, 5, 7, 10, 11], [0, 1, 2, 3, 4, 5, 10, 11], [0, 1, 2, 3, 4, 5, 10, 11]]
    secret = docs.where("doc_id = 10").first()
    assert secret["text"].endswith(" [secret] end") and secret["n_chars"] == len(secret["text"])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(kept[-1]) and max(r["piece"] for r in packed) > 0


def test_missing_labels_and_ids_and_repeated_rows(spark, tmp_path):
    words = "the and river stone with garden from morning have letter table were silver window there about".split()
    texts = [" ".join(random.Random(seed).choices(words, k=60)) for seed in range(5)]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[3]), (4, ""), (5, None)]
    for lang, kept in ((None, [0, 1, 2, 3]), ("en", [0, 1, 2, 3])):
        docs = spark.createDataFrame([(i, t, lang, None, None, "x") for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, id string")
        folder = str(tmp_path / str(lang))
        docs.write.parquet(f"{folder}/documents.parquet")
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
        found = docs.collect()
        assert sorted(texts.index(r["text"]) for r in found) == kept
        assert {r["doc_id"] for r in found if r["text"] in texts[:2]} == {1} and {r["lang"] for r in found} == {lang}
        assert {r["id"] for r in found} == {"x"}
        assert corpus_pipeline.run(spark, folder).count() == 4


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
