"""Interpolated modified Kneser-Ney bigram model, counted in Spark and memory-mapped by workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm import mapped_arrays
from stridelake.llm.word_arrays import text_slices, word_hashes
from stridelake.session import new_run_folder

FLUSH = 6_000_000  # n-grams that a task holds before it passes their counts on
COUNTS = "part int, keys binary, counts binary"


class KneserNey:
    """Where the model's arrays are, and its few global numbers.

    Words have ids from 1 in the order of their hashes; 0 is the end of a text, and as
    a context its beginning. Arrays lie in ``parts`` files, by ranges of hashes or ids.
    """

    def __init__(self, folder: str, parts: int):
        self.folder, self.parts = folder, parts
        self.first = np.zeros(parts + 1, np.int64)  # id of each part's first word
        self.texts = self.words = 0
        self.discounts = self.word_discounts = np.zeros(4)
        self.continuations, self.freed = 0, 0.0

    @property
    def vocabulary(self) -> int:
        return int(self.first[-1]) - 1

    @property
    def span(self) -> int:
        """Ids per part."""
        return -(-(self.vocabulary + 1) // self.parts)

    def array(self, name: str, part: int) -> np.ndarray:
        return _load(f"{self.folder}/{name}-{part}.npy")

    def word_part(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)).astype(np.int64)

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids (-1: unknown) and counts of sorted hashes."""
        ids, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        for part, own in _runs(self.word_part(hashes)):
            if self.first[part + 1] > self.first[part]:
                stored = self.array("words", part)
                at = np.minimum(np.searchsorted(stored, hashes[own]), len(stored) - 1)
                hit = stored[at] == hashes[own]
                ids[own] = np.where(hit, self.first[part] + at, -1)
                counts[own] = np.where(hit, self.array("counts", part)[at], 0)
        return ids, counts

    def of_ids(self, name: str, ids: np.ndarray, columns: int) -> np.ndarray:
        """Rows of a dense table for sorted ids; unknown ones have zeros."""
        rows = np.zeros((len(ids), columns), np.int64)
        known = np.flatnonzero(ids >= 0)
        for part, own in _runs(ids[known] // self.span):
            rows[known[own]] = self.array(name, part)[ids[known[own]] - part * self.span]
        return rows

    def find_pairs(self, pairs: np.ndarray) -> np.ndarray:
        """Counts of sorted (context id, word id) pairs."""
        counts = np.zeros(len(pairs), np.int64)
        for part, own in _runs((pairs >> np.uint64(32)).astype(np.int64) // self.span):
            stored = self.array("pairs", part)
            if len(stored):
                at = np.minimum(np.searchsorted(stored, pairs[own]), len(stored) - 1)
                counts[own] = np.where(stored[at] == pairs[own], self.array("pair-counts", part)[at], 0)
        return counts


@lru_cache(maxsize=4096)
def _load(path: str) -> np.ndarray:
    return mapped_arrays.load(path)


def _runs(parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Stretches of equal values in a sorted array."""
    edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
    for start, stop in zip(edges, edges[1:]):
        if stop > start:
            yield int(parts[start]), slice(start, stop)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    all_keys, all_counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(all_keys)
    all_keys = all_keys[order]
    starts = np.flatnonzero(np.concatenate([[True], all_keys[1:] != all_keys[:-1]])) if len(all_keys) else np.zeros(0, int)
    return all_keys[starts], np.add.reduceat(all_counts[order], starts) if len(starts) else all_counts


def _count(texts: DataFrame, grams: Callable[[np.ndarray, np.ndarray], np.ndarray],
           part_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """N-grams of all texts, counted in each task and packed by part as sorted arrays."""
    def packed(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        for part, own in _runs(part_of(keys)):
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "keys": pa.array([keys[own].tobytes()]),
                                   "counts": pa.array([counts[own].astype(np.uint32).tobytes()])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                held.append(grams(data, offsets))
                size += len(held[-1])
                if size > FLUSH:
                    yield from packed(held)
                    held, size = [], 0
        if size:
            yield from packed(held)

    return texts.mapInArrow(run, COUNTS)


def _gathered(rows: pd.DataFrame, kind: type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    return _summed([np.frombuffer(k, kind) for k in rows["keys"]],
                   [np.frombuffer(c, np.uint32).astype(np.int64) for c in rows["counts"]])


def _id_lines(model: KneserNey, data: np.ndarray, offsets: np.ndarray):
    """Tokens of all texts in a row, each text closed by its end: distinct words and how they follow.

    Returns ids and counts of the distinct tokens, the place of every token and of its
    context among them, and the text of each token. Place 0 is the end.
    """
    hashes, words = word_hashes(data, offsets)
    distinct, places = np.unique(hashes, return_inverse=True)
    ids, counts = model.find_words(distinct)
    owner = np.repeat(np.arange(len(words)), words + 1)
    ends = np.cumsum(words + 1) - 1
    line = np.zeros(len(owner), np.int64)
    inner = np.ones(len(owner), bool)
    inner[ends] = False
    line[inner] = places + 1
    before = np.zeros(len(line), np.int64)
    before[1:] = line[:-1]  # after an end comes a beginning, which is place 0 too
    return np.concatenate([[0], ids]), np.concatenate([[model.texts], counts]), line, before, owner


def _discounts(of: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more, from the numbers of n-grams seen 1 to 4 times."""
    n1, n2, n3, n4 = (float(x) for x in of)
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])  # too few counts to estimate from
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


def train(docs: DataFrame, text_column: str = "text") -> KneserNey:
    """Count the words and bigrams of all texts and write the model to the shared folder.

    Words are what white space separates, A-Z lower-cased; a null text has only its end.
    The counting is shared out by ``spark.sql.shuffle.partitions``, so set it as for any
    other aggregation of the corpus. Tasks pass on sorted arrays of distinct n-grams,
    so a very common word costs no more than a rare one.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = KneserNey(new_run_folder(spark, "ngram-model"), parts)
    texts = docs.select(F.col(text_column).alias("text"))
    model.texts = texts.count()

    def store_words(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        words, counts = _gathered(rows)
        mapped_arrays.save(f"{model.folder}/words-{key[0]}.npy", words)
        mapped_arrays.save(f"{model.folder}/counts-{key[0]}.npy", counts)
        return pd.DataFrame({"part": [key[0]], "size": [len(words)], "total": [counts.sum()]})

    counted = _count(texts, lambda data, offsets: word_hashes(data, offsets)[0], model.word_part)
    sizes = np.zeros(parts, np.int64)
    for row in counted.groupBy("part").applyInPandas(store_words, "part int, size long, total long").collect():
        sizes[row["part"]] = row["size"]
        model.words += row["total"]
    model.first = np.cumsum([1, *sizes])

    def pairs_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        ids, _, line, before, _ = _id_lines(model, data, offsets)
        return (ids[before].astype(np.uint64) << np.uint64(32)) | ids[line].astype(np.uint64)

    def histogram(counts: np.ndarray) -> list[int]:
        return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()

    def store_pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pairs, counts = _gathered(rows)
        mapped_arrays.save(f"{model.folder}/pairs-{key[0]}.npy", pairs)
        mapped_arrays.save(f"{model.folder}/pair-counts-{key[0]}.npy", counts.astype(np.uint32))
        context = (pairs >> np.uint64(32)).astype(np.int64) - key[0] * model.span
        table = np.zeros((model.span, 4), np.uint32)  # total, and words seen once, twice and more often
        table[:, 0] = np.bincount(context, counts, model.span)
        for k, own in enumerate((counts == 1, counts == 2, counts > 2), 1):
            table[:, k] = np.bincount(context[own], minlength=model.span)
        mapped_arrays.save(f"{model.folder}/contexts-{key[0]}.npy", table)
        words, contexts = np.unique(pairs & np.uint64(0xFFFFFFFF), return_counts=True)
        runs = list(_runs(words.astype(np.int64) // model.span))
        return pd.DataFrame({"part": [p for p, _ in runs], "keys": [words[own].tobytes() for _, own in runs],
                             "counts": [contexts[own].astype(np.uint32).tobytes() for _, own in runs],
                             "seen": [histogram(counts)] + [[0] * 4] * (len(runs) - 1)})

    followed = _count(texts, pairs_of, lambda pairs: (pairs >> np.uint64(32)).astype(np.int64) // model.span)
    followed.groupBy("part").applyInPandas(store_pairs, f"{COUNTS}, seen array<long>").write.parquet(f"{model.folder}/continuations")
    continuations = spark.read.parquet(f"{model.folder}/continuations")

    def store_continuations(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        words, contexts = _gathered(rows)
        table = np.zeros((model.span, 1), np.uint32)
        table[words.astype(np.int64) - key[0] * model.span, 0] = contexts
        mapped_arrays.save(f"{model.folder}/followers-{key[0]}.npy", table)
        return pd.DataFrame({"seen": [histogram(contexts)], "total": [contexts.sum()], "more": [int((contexts > 2).sum())]})

    add = lambda rows: np.sum([r["seen"] for r in rows], axis=0) if rows else np.zeros(4)
    once_to_four = continuations.select(F.posexplode("seen")).groupBy("pos").agg(F.sum("col").alias("n")).orderBy("pos")
    model.discounts = _discounts([r["n"] for r in once_to_four.collect()] or np.zeros(4))
    kept = continuations.groupBy("part").applyInPandas(store_continuations, "seen array<long>, total long, more long").collect()
    seen = add(kept)
    model.word_discounts = _discounts(seen)
    model.continuations = sum(r["total"] for r in kept)
    # What the discounts take from the words goes to the uniform share of all words and one unknown.
    model.freed = float(model.word_discounts[1:] @ [seen[0], seen[1], sum(r["more"] for r in kept)])
    return model


def score(docs: DataFrame, model: KneserNey, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under the model, and under single-word frequencies.

    Returns ``id, n_tokens, n_known, base_score, score``. The end of a text is a token. A
    null text counts as empty; repeated rows each get their own result; an empty table
    gives no rows; other columns are ignored. An untrained model gives every token the
    same probability. Perplexity is ``10 ** (-score / n_tokens)``.
    """
    total = model.words + model.texts
    types = model.vocabulary + (model.texts > 0)

    def probabilities(data: np.ndarray, offsets: np.ndarray):
        ids, counts, line, before, owner = _id_lines(model, data, offsets)
        base = np.log10((counts + 0.5) / (total + 0.5 * (types + 1)))
        word = np.full(len(ids), 1 / (types + 1))
        if model.texts:
            n = model.of_ids("followers", ids, 1)[:, 0]
            share = np.maximum(n - model.word_discounts[np.minimum(n, 3)], 0)
            word = (share + model.freed * word) / model.continuations
            context = model.of_ids("contexts", ids, 4)
            freed = (context[:, 1:] @ model.discounts[1:]) / np.maximum(context[:, 0], 1)
            freed[context[:, 0] == 0] = 1
            known = np.flatnonzero((ids[before] >= 0) & (ids[line] >= 0))
            pairs = (ids[before[known]].astype(np.uint64) << np.uint64(32)) | ids[line[known]].astype(np.uint64)
            order = np.argsort(pairs)
            seen = np.zeros(len(line), np.int64)
            seen[known[order]] = model.find_pairs(pairs[order])
            own = np.maximum(seen - model.discounts[np.minimum(seen, 3)], 0) / np.maximum(context[before, 0], 1)
            chance = own + freed[before] * word[line]
        else:
            chance = word[line]
        texts = len(offsets) - 1
        return (np.bincount(owner, minlength=texts), np.bincount(owner, counts[line] > 0, texts).astype(np.int64),
                np.bincount(owner, base[line], texts), np.bincount(owner, np.log10(chance), texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(1)):
                columns = probabilities(data, offsets)
                yield pa.record_batch([batch.column(0).slice(at, len(offsets) - 1), *map(pa.array, columns)],
                                      ["id", "n_tokens", "n_known", "base_score", "score"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double")
