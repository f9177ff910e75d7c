"""Language identification with hyperdimensional letter-trigram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
SYMBOLS = 128  # 0 stands for everything but letters
UNDETERMINED = "und"
BLOCK_CHARS, BLOCK_TEXTS = 1_000_000, 256


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """Symbol of every code point: a-z have their own, other letters share the rest evenly."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return table


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, ...]:
    """Random vectors of +1 and -1 for the symbols, rotated by 2, 1 and 0 places."""
    own = np.random.default_rng(9).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    return tuple(np.roll(own, k, axis=1) for k in (2, 1, 0))


def text_vectors(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the trigram vectors of each text, and its number of trigrams.

    A trigram around each letter is bound from the rotated vectors of its three
    symbols. Each distinct trigram's vector is made once and weighted by its count.
    """
    joined = " " + " ".join(t or "" for t in texts) + " "
    symbols = _symbols()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)].astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t or "") + 1 for t in texts])[: len(symbols) - 2]
    at = np.flatnonzero(symbols[1:-1])
    codes = (symbols[at] * SYMBOLS + symbols[at + 1]) * SYMBOLS + symbols[at + 2]
    present = np.zeros(SYMBOLS**3, bool)
    present[codes] = True
    distinct = np.flatnonzero(present)
    place = np.cumsum(present) - 1
    counts = np.bincount(owner[at] * len(distinct) + place[codes], minlength=len(texts) * len(distinct))
    counts = counts.reshape(len(texts), len(distinct)).astype(np.float32)
    first, second, third = _letters()
    bound = first[distinct // SYMBOLS**2] * second[distinct // SYMBOLS % SYMBOLS] * third[distinct % SYMBOLS]
    return counts @ bound, counts.sum(axis=1)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """A batch of (key, text) in blocks of bounded size; a very long text is a block of its own."""
    texts, at, size = batch.column(1).to_pylist(), 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if i > at and (size > BLOCK_CHARS or i - at >= BLOCK_TEXTS):
            yield batch.column(0).slice(at, i - at), texts[at:i]
            at, size = i, len(text or "")
    if texts:
        yield batch.column(0).slice(at), texts[at:]


def train_profiles(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> dict[str, np.ndarray]:
    """One prototype vector per language: the bundle of all its texts.

    Rows without a language or text teach nothing. What comes to the driver is one
    vector per language, whatever the number of texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for langs, texts in _blocks(batch):
                vectors, _ = text_vectors(texts)
                names = np.array(langs.to_pylist(), object)
                for lang in set(names):
                    sums[lang] = sums.get(lang, 0) + vectors[names == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pa.record_batch({"lang": pa.array([lang] * DIMENSIONS, pa.string()),
                                   "axis": np.arange(DIMENSIONS, dtype=np.int32), "total": total.astype(np.int64)})

    rows = (labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
            .where("lang is not null and text is not null").mapInArrow(run, "lang string, axis int, total long")
            .groupBy("lang", "axis").agg(F.sum("total").alias("total")).collect())
    profiles: dict[str, np.ndarray] = {}
    for row in sorted(rows, key=lambda r: r["lang"]):
        profiles.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["axis"]] = row["total"]
    return {lang: vector for lang, vector in profiles.items() if vector.any()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, lang_pred, score``: the language whose prototype is nearest by cosine, and that cosine.

    A text that is null or has no letter is ``und`` with a score of 0, as is every text
    when there are no profiles. Negative cosines count as 0; equal ones go to the
    first language by name. Repeated rows each get their own result; an empty table
    gives no rows. Other columns are ignored.
    """
    langs = sorted(profiles)
    prototypes = np.array([profiles[x] / np.linalg.norm(profiles[x]) for x in langs], np.float32).reshape(-1, DIMENSIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, texts in _blocks(batch):
                vectors, letters = text_vectors(texts)
                known = (letters > 0) & bool(langs)
                cosines = vectors @ prototypes.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
                best = cosines.argmax(axis=1) if langs else np.zeros(len(texts), int)
                score = np.clip(cosines[np.arange(len(texts)), best], 0, 1) if langs else np.zeros(len(texts))
                yield pa.record_batch({
                    "id": keys, "lang_pred": pa.array([langs[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], pa.string()),
                    "score": np.where(known, score, 0).astype(float)})

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double")
