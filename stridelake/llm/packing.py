"""Packing of documents into training sequences by vector best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.bpe import WordEncoder, encoded_slices
from stridelake.session import new_run_folder

PIECES_PER_GROUP = 32_768


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode texts, end each with ``end_id`` and cut those longer than ``capacity``.

    Returns ``id, piece, start, length, ids_crc32`` with one row per piece.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    encoder = WordEncoder(tokenizer_file)
    end, width = np.array([end_id], np.uint32).tobytes(), 4 * capacity
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, encoded in encoded_slices(batch, encoder):
                rows = [(i, at // width, at // 4, len(part) // 4, zlib.crc32(part))
                        for i, ids in enumerate(x + end for x in encoded)
                        for at in range(0, len(ids), width) for part in [ids[at : at + width]]]
                row, piece, start, length, crc = map(np.array, zip(*rows, strict=True))
                yield pa.record_batch({"id": keys.take(pa.array(row)), "piece": piece.astype(np.int32), "start": start,
                                       "length": length, "ids_crc32": crc})

    return texts.mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float], weights: tuple[float, float, float]) -> np.ndarray:
    """Bin of each item, longest items first.

    An item of n tokens needs n tokens, one document and n² attention cost. Of the
    bins that have room for all three, it goes where the weighted norm of what is
    left, as shares of the capacities, becomes smallest.
    """
    limit, weight = np.array(capacity, float), np.array(weights, float)
    room = np.empty((3, len(lengths)))  # of each bin that may still take an item
    names, opened, used = np.empty(len(lengths), np.int64), 0, 0
    bins = np.empty(len(lengths), np.int64)
    smallest = lengths.min(initial=0)
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        left = room[:, :opened] - need[:, None]
        fits = np.flatnonzero((left >= 0).all(axis=0))
        if len(fits):
            best = fits[np.argmin(weight @ (left[:, fits] / limit[:, None]) ** 2)]
            rest = left[:, best]
        else:
            best, rest = opened, limit - need
            names[best], opened, used = used, opened + 1, used + 1
        bins[i] = names[best]
        if rest[0] >= smallest and rest[1] >= 1:
            room[:, best] = rest
        else:  # full: the last open bin takes its place
            opened -= 1
            room[:, best], names[best] = room[:, opened], names[opened]
    return bins


def pack(pieces: DataFrame, capacity: int, max_documents: int | None = None, max_cost: float | None = None,
         weights: tuple[float, float, float] = (1.0, 0.0, 0.0)) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies.

    Pieces are dealt at random into groups of about ``PIECES_PER_GROUP``, packed side
    by side; each group leaves a few sequences that are not full. Without further
    limits a sequence may hold as many documents as tokens, and the full attention
    cost, ``capacity`` squared.
    """
    spark = pieces.sparkSession
    path = new_run_folder(spark, "packing")
    pieces.write.parquet(path)
    pieces = spark.read.parquet(path)
    groups = pieces.count() // PIECES_PER_GROUP + 1
    limits = (capacity, max_documents or capacity, max_cost or float(capacity) ** 2)

    def run(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "piece"], ignore_index=True)
        rows["sequence_id"] = best_fit(rows["length"].to_numpy(), limits, weights) + (int(group[0]) << 32)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns="lot")

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    lot = F.pmod(F.xxhash64("id", "piece"), F.lit(groups))
    return pieces.withColumn("lot", lot).groupBy("lot").applyInPandas(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack whole documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    Returns ``id, piece, start, length, ids_crc32, sequence_id, offset``. A null or
    blank text is one piece with the end token alone. Rows repeating an id are packed
    one by one; an empty table gives no rows. Other columns are ignored.
    """
    return pack(cut_documents(docs, tokenizer_file, capacity, 0, id_column, text_column), capacity)
