"""BPE encoding through a table of distinct words, and decoding through a table of pieces."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm import mapped_arrays
from stridelake.session import new_run_folder

BLANKS = r"[\x20\x09-\x0D]+"
RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"  # what a tokenizer encodes one by one
CLOSING_MARKS = r"([A-Za-z0-9])([!-/:-=?@\[-`{-~]+)(\s|$)"  # without >, which may end a special token
WORDS_PER_LINE = 64
WORDS_PER_SHARD = 400_000
CACHED_WORDS = 500_000  # after so many new words, a worker forgets those that it last met before the previous time


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _word_ends(path: str) -> np.ndarray | None:
    """Which ids end a run of letters, a digit or a run of marks; None for tokenizers that do not part texts into these."""
    tokenizer = _tokenizer(path)
    config = json.loads(tokenizer.to_str())
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    suffix = config["model"].get("end_of_word_suffix")
    marked = all(t["content"].endswith(">") for t in config["added_tokens"])
    if not (suffix and marked and [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["pattern"] == {"Regex": RUNS}):
        return None
    return np.array([tokenizer.id_to_token(i).endswith(suffix) for i in range(tokenizer.get_vocab_size())])


def _ids_of(path: str, words: list[str]) -> list[bytes]:
    """Ids of each word. Words of letters alone are encoded a line at a time and parted where a run ends."""
    tokenizer, ends_run = _tokenizer(path), _word_ends(path)
    plain = [w for w in words if w.isalpha()] if ends_run is not None else []
    lines = [plain[at : at + WORDS_PER_LINE] for at in range(0, len(plain), WORDS_PER_LINE)]
    found: dict[str, bytes] = {}
    for line, encoded in zip(lines, tokenizer.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False), strict=True):
        ids = np.array(encoded.ids, np.uint32)
        ends = (4 * np.flatnonzero(ends_run[ids]) + 4).tolist()
        if len(ends) == len(line):  # else a letter became several characters, which are not all letters
            data = ids.tobytes()
            found.update((w, data[start:end]) for w, (start, end) in zip(line, pairwise([0, *ends]), strict=True))
    others = [w for w in words if w not in found]
    found.update(zip(others, (array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(others, add_special_tokens=False)), strict=True))
    return [found[w] for w in words]


class WordEncoder:
    """Encodes texts word by word, each word when a worker first meets it."""

    cached_words = CACHED_WORDS

    def __init__(self, tokenizer_file: str):
        self.tokenizer_file = self.name = tokenizer_file
        self.cache: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def __getstate__(self):
        return {**self.__dict__, "cache": {}, "earlier": {}}

    def _parted(self, texts: pa.Array) -> pa.Array:
        """Texts with a space before the marks that close a word, where that changes no id: fewer words are distinct."""
        return texts if _word_ends(self.tokenizer_file) is None else pc.replace_substring_regex(texts, CLOSING_MARKS, r"\1 \2\3")

    def _learn(self, words: list[bytes]) -> None:
        for at in range(0, len(words), 5000):
            part = words[at : at + 5000]
            self.cache.update(zip(part, _ids_of(self.tokenizer_file, [w.decode() for w in part]), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text; each distinct word of the texts is looked up once."""
        whole = pc.fill_null(pa.array(texts, pa.string()), "")
        split = pc.ascii_split_whitespace(self._parted(whole))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.cache) > self.cached_words:
            self.cache, self.earlier = {}, self.cache
        new = [w for w in distinct if w not in self.cache]
        self.cache.update((w, self.earlier[w]) for w in new if w in self.earlier)
        self._learn([w for w in new if w not in self.earlier])
        ids = pa.array([self.cache[w] for w in distinct], pa.large_binary()).take(words.indices)
        _, starts, data = ids.buffers()  # the ids of all words in a row, so those of a text lie together
        ends = np.frombuffer(starts, np.int64)[split.offsets.to_numpy()].tolist()
        joined = data.to_pybytes() if data else b""
        return [joined[start:end] for start, end in pairwise(ends)]


class WordTable(WordEncoder):
    """Ids of every distinct word of a corpus, in sorted arrays of word hashes.

    Made by ``build_word_table``. Only the folder and the number of shards travel
    with a task; workers map the arrays they need, and keep fewer words at hand.
    """

    cached_words = CACHED_WORDS // 4

    def __init__(self, folder: str, shards: int, tokenizer_file: str):
        super().__init__(tokenizer_file)
        self.folder, self.shards, self.name = folder, shards, folder
        self.arrays: dict[int, tuple[np.ndarray, ...]] = {}

    def __getstate__(self):
        return {**super().__getstate__(), "arrays": {}}

    def _parted(self, texts: pa.Array) -> pa.Array:
        return texts  # the table has whole words

    def _shard(self, shard: int) -> tuple[np.ndarray, ...]:
        if shard not in self.arrays:
            self.arrays[shard] = tuple(
                mapped_arrays.load(f"{self.folder}/{shard}-{part}.npy") for part in ("keys", "ends", "ids"))
        return self.arrays[shard]

    def _learn(self, words: list[bytes]) -> None:
        keys = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words)).view(np.int64)
        shard = keys % self.shards
        for s in np.unique(shard).tolist():
            own = np.flatnonzero(shard == s)
            stored, ends, ids = self._shard(s)
            at = np.searchsorted(stored, keys[own])
            for i, p in zip(own.tolist(), at.tolist(), strict=True):
                if p < len(stored) and stored[p] == keys[i]:
                    self.cache[words[i]] = ids[ends[p] : ends[p + 1]].tobytes()
                else:  # its hash is another word's too, so neither is in the table
                    self.cache[words[i]] = _ids_of(self.tokenizer_file, [words[i].decode()])[0]


_encoders: dict[str, WordEncoder] = {}


def encoded_slices(batch: pa.RecordBatch, encoder: WordEncoder, rows: int = 500) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and encoded texts of a batch of (id, text), some rows at a time; keeps each worker's cache between tasks."""
    encoder = _encoders.setdefault(encoder.name, encoder)
    for at in range(0, batch.num_rows, rows):
        part = batch.slice(at, rows)
        yield part.column(0), encoder.encode(part.column(1).to_pylist())


def build_word_table(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> WordTable:
    """Split texts into words in Spark and encode each distinct word once.

    A tokenizer must treat the parts of a text between ASCII white space one by
    one, as those that drop white space do.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "bpe-words")
    (docs.select(F.explode(F.split(F.col(text_column), BLANKS)).alias("word")).where("word != ''").distinct()
     .select("word", F.xxhash64("word").alias("key")).write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    shards = words.count() // WORDS_PER_SHARD + 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("word", pa.string()), ("key", pa.int64())]))
        keys = table["key"].to_numpy()
        shard = keys % shards
        for s in np.unique(shard).tolist():
            own = np.flatnonzero(shard == s)
            own = own[np.argsort(keys[own], kind="stable")]
            mine = keys[own]
            twice = np.zeros(len(mine) + 1, bool)
            twice[1:-1] = mine[1:] == mine[:-1]
            own = own[~(twice[1:] | twice[:-1])]
            ids: list[bytes] = []
            for at in range(0, len(own), 5000):
                ids += _ids_of(tokenizer_file, table["word"].take(own[at : at + 5000]).to_pylist())
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            for part, values in (("keys", keys[own]), ("ends", ends), ("ids", np.frombuffer(b"".join(ids), np.uint32))):
                mapped_arrays.save(f"{folder}/{s}-{part}.npy", values)
        yield pa.record_batch({"written": pa.array([len(table)], pa.int64())})

    # Every shard lies in one partition; a word is looked up only in a shard that has words.
    dealt = words.repartitionById(shards, F.pmod("key", F.lit(shards)).cast("int")).select("word", "key")
    dealt.mapInArrow(write, "written long").agg(F.sum("written")).collect()
    return WordTable(folder, shards, tokenizer_file)


def encode(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, ids``: the token ids of every text, as the tokenizer gives them for the whole text.

    Texts stay where they are: a task looks the ids of its words up in the table of
    distinct words and joins them in the order of the words. A null or blank text
    has no ids; repeated rows each get their own; an empty table gives no rows.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    table = build_word_table(texts, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, encoded in encoded_slices(batch, table):
                ends = np.cumsum([0, *(len(x) // 4 for x in encoded)]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join(encoded), np.int32))
                yield pa.record_batch({"id": keys, "ids": pa.ListArray.from_arrays(pa.array(ends), ids)})

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``text`` to ``id, ids``: the pieces of the ids, joined as the tokenizer joins them.

    The id-to-piece table has one row per vocabulary entry and is read by each
    worker from the tokenizer's file. Tokenizers without a decoder put one space
    between pieces; others are asked for their own decoding.
    """
    kinds = encoded.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        pieces = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())
        plain = json.loads(tokenizer.to_str())["decoder"] is None
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = batch.column(1)
                if plain:
                    ends = np.cumsum([0, *pc.list_value_length(ids).to_pylist()]).astype(np.int32)
                    text = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), pieces.take(pc.list_flatten(ids))), " ")
                else:
                    text = pa.array(tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
                yield pa.record_batch({"id": batch.column(0), "ids": ids, "text": text})

    return encoded.select("id", "ids").mapInArrow(run, f"id {kinds}, ids array<int>, text string")
