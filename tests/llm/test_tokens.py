"""Encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stridelake.llm import bpe, packing

TEXTS = [None, "", " \n\t ", "Hello, World's 2nd test!!", "a b c d \u0085 e", "<|endoftext|> mid<|endoftext|>dle <|startoftext|>",
         "é ́x Ångström ΣΑΣ İstanbul K", "日本語 \U0001f600\U0001f600 \x00 \x1c", "word " * 9000, "x" * 5000,
         "Hello, World's 2nd test!!"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return bpe.tokenizer_path("word_bpe_49k.json")


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 3) for i, t in enumerate(TEXTS)], "doc_id long, text string, word string, key int")


def test_round_trip_is_the_library_s(spark, docs, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    found = {r["id"]: (r["ids"], r["text"]) for r in bpe.decode(bpe.encode(docs, tokenizer_file), tokenizer_file).collect()}
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (ids, tokenizer.decode(ids, skip_special_tokens=False)), text


def test_words_that_share_a_hash_are_encoded_alone(tmp_path, spark, docs, tokenizer_file):
    table = bpe.build_word_table(docs, tokenizer_file)
    expected = table.encode(["Hello, test!! word"])
    stored, ends, ids = table._shard(0)
    table.cache.clear()
    table.arrays[0] = (stored[:0], ends[:1], ids[:0])  # as if every word had been left out
    assert table.encode(["Hello, test!! word"]) == expected


def test_pieces_fill_sequences_without_gaps(spark, docs, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = packing.pack_documents(docs, tokenizer_file, capacity=512).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    pieces = {}
    for r in rows:
        part = np.array(ids[r["id"]][r["start"]:r["start"] + r["length"]], "<u4")
        assert (r["start"], len(part), zlib.crc32(part.tobytes())) == (r["piece"] * 512, r["length"], r["ids_crc32"])
        pieces.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))
    for parts in pieces.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert ends[-1] <= 512 and [o for o, _ in sorted(parts)] == [0, *ends[:-1]]


def test_best_fit_keeps_every_limit():
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    for capacity in [(100, 100, 1e4), (100, 3, 1e4), (200, 200, 5000)]:
        lengths_ok = lengths[lengths**2 <= capacity[2]]
        bins = packing.best_fit(lengths_ok, capacity, (1, 1, 1))
        for b in np.unique(bins):
            own = lengths_ok[bins == b]
            assert own.sum() <= capacity[0] and len(own) <= capacity[1] and (own**2).sum() <= capacity[2]
    bins = packing.best_fit(lengths, (100, 100, 1e4), (1, 0, 0))
    assert len(np.unique(bins)) <= 1.05 * lengths.sum() / 100 + 1


def test_empty_table(spark, tokenizer_file):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(empty, tokenizer_file).count() == 0
    assert packing.pack_documents(empty, tokenizer_file).count() == 0
    assert os.path.isfile(tokenizer_file)


def test_forgotten_words_are_encoded_again(tokenizer_file, monkeypatch):
    monkeypatch.setattr(bpe.WordEncoder, "cached_words", 3)
    encoder, learned = bpe.WordEncoder(tokenizer_file), []
    whole = bpe.WordEncoder._learn
    monkeypatch.setattr(bpe.WordEncoder, "_learn", lambda self, words: learned.extend(words) or whole(self, words))
    texts = ["the cat", "the dog sat", "the bird", "the tree fell down", "the cat"]
    assert [encoder.encode([t])[0] for t in texts] == [b"".join(bpe._ids_of(tokenizer_file, t.split())) for t in texts]
    assert learned.count(b"the") == 1 and learned.count(b"cat") == 2


def test_closing_marks_make_no_new_words(tokenizer_file):
    tokenizer, encoder = Tokenizer.from_file(tokenizer_file), bpe.WordEncoder(tokenizer_file)
    texts = ["cat cat, cat. (cat) cat!?", "cat<|endoftext|> cat<|endoftext|>. cat> don't. it's, 'twas' x\u0301. 42% a1, É!",
             "\u0958 \u0130 plain words beside letters that become several characters \u03a3. \u2167; _a_ a_b_ a.b. end..."]
    for text in texts:
        assert encoder.encode([text]) == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()], text
        if text == texts[0]:
            assert set(encoder.cache) == {b"cat", b"(cat", b",", b".", b")", b"!?"}
