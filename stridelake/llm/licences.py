"""Licence scan: a trained paragraph classifier, confirmed by comparison with templates."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.llm.sampling import smallest_hashes
from stridelake.llm.word_arrays import mix, text_slices, word_hashes

UNKNOWN = "unknown"
FEATURES = 1 << 14  # of single words, and as many of word pairs
REACH = 24  # words of the longest notice; passages of twice as many overlap by it, so each notice lies whole in one
ALONE = 5  # times that each notice by itself is shown to the classifier
BLOCK = 1 << 16  # words whose weights are summed at a time

_letter_or_digit = np.zeros(256, bool)
_letter_or_digit[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_visible = np.ones(256, bool)
_visible[[9, 10, 11, 12, 13, 32]] = False

# Notices by which texts state their licence, by family.
TEMPLATES = {
    "agpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
             "Licensed under the GNU Affero General Public License, version 3"],
    "all-rights-reserved": ["All rights reserved", "Copyright. All rights reserved. No part may be reproduced without permission"],
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Released under the BSD 3-Clause License"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "cc-by-nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Licensed under CC BY-NC 4.0"],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Licensed under CC BY-SA 4.0"],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related rights to this work", "Released under CC0 1.0 Universal"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "This work is licensed under the GNU General Public License, version 3"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "Released under the MIT License"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License 2.0"],
}


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes and words per part. Words hold letters, digits and the dots before these, as in ``2.0``."""
    inside = _letter_or_digit[data]
    inside[:-1] |= (data[:-1] == ord(".")) & inside[1:]
    ends = offsets[offsets > 0] - 1
    inside[ends[data[ends] == ord(".")]] = False  # what follows is another text
    return word_hashes(data, offsets, inside)


def _words_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return _words(data, np.array([0, len(data)]))[0]


def _features(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the words, and of the pairs that they form with the next one."""
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    return (words % np.uint64(FEATURES)).astype(np.int64), (pairs % np.uint64(FEATURES)).astype(np.int64) + FEATURES


def _vector(text: str) -> SparseVector:
    at, counts = np.unique(np.concatenate(_features(_words_of(text))), return_counts=True)
    return Vectors.sparse(2 * FEATURES, at, counts.astype(float))


def paragraphs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, paragraph, body``: the lines of every text that have more than blanks, with their number."""
    lines = F.split(F.col(text_column), "\n")
    return docs.select(F.col(id_column).alias("id"), F.posexplode(lines).alias("paragraph", "body")).where(r"body rlike '\\S'")


def training_set(prose: DataFrame, templates: dict[str, list[str]] = TEMPLATES, sample_paragraphs: int = 1000) -> DataFrame:
    """Labelled paragraphs, ``body, family, held_out``.

    Every template stands within paragraphs of the corpus, with up to ``REACH`` words in
    front and behind, as in the passages that are judged, or alone. Paragraphs without
    words of the licence trade are unknown, each by a passage of ``2 * REACH`` words. Of
    ``prose``, the ``sample_paragraphs`` with the smallest hashes take part; every fourth
    row is held out.
    """
    spark = prose.sparkSession
    notices = spark.createDataFrame([(f, t) for f, own in sorted(templates.items()) for t in own], "family string, notice string")
    some = lambda seed, below: F.pmod(F.xxhash64("body", F.lit(seed)), F.lit(below)).cast("int")
    words = F.split("body", r"\s+")
    sample = (prose.where(~F.lower("body").rlike("licen[cs]|copyright|rights reserved|redistribut|creative commons|cc0|cc by"))
              .select("body").distinct().orderBy(F.xxhash64("body")).limit(sample_paragraphs)
              .select("body", words.alias("words"), some(1, notices.count()).alias("n"), (some(2, 4) == 0).alias("held_out"),
                      F.when(some(3, 4) > 0, some(4, REACH + 1)).otherwise(0).alias("before"),
                      F.when(some(3, 4) > 0, some(5, REACH + 1)).otherwise(0).alias("after")))
    start = F.pmod(F.xxhash64("body", F.lit(6)), F.greatest(F.size("words") - 2 * REACH, F.lit(0)) + 1).cast("int") + 1
    unknown = sample.select(F.array_join(F.slice("words", start, 2 * REACH), " ").alias("body"), F.lit(UNKNOWN).alias("family"), "held_out")
    listed = notices.coalesce(1).select("*", F.monotonically_increasing_id().alias("n"))
    beside = sample.join(listed, "n").select(F.concat_ws(" ", F.slice("words", F.lit(1), F.col("before")), "notice",
                                                         F.slice("words", F.col("before") + 1, F.col("after"))).alias("body"), "family", "held_out")
    alone = notices.select(F.col("notice").alias("body"), "family", F.lit(False).alias("held_out"))
    return unknown.unionByName(beside).unionByName(alone.withColumn("_", F.explode(F.sequence(F.lit(1), F.lit(ALONE)))).drop("_"))


class LicenceClassifier:
    """Logistic regression over counts of words and word pairs, with a temperature fitted on held-out rows.

    The temperature makes probabilities honest, so that ``unknown`` means what it says:
    no family, or none that reaches a wanted probability.
    """

    def __init__(self, families: list[str], weights: np.ndarray, intercepts: np.ndarray, temperature: float):
        self.families, self.weights, self.intercepts, self.temperature = families, weights, intercepts, temperature

    @classmethod
    def fit(cls, rows: DataFrame) -> LicenceClassifier:
        rows = rows.withColumn("features", F.udf(_vector, VectorUDT(), useArrow=False)("body")).coalesce(4).cache()
        labels = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(rows)
        labelled = labels.transform(rows)
        model = (LogisticRegression(maxIter=20, regParam=0.0005, family="multinomial", probabilityCol="unscaled")
                 .fit(labelled.where(~F.col("held_out"))))
        held = model.transform(labelled.where("held_out")).select("label", vector_to_array("rawPrediction").alias("raw"))
        scales = [0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0]
        loss = lambda t: F.avg(F.log(F.aggregate("raw", F.lit(0.0), lambda s, x: s + F.exp((x - F.array_max("raw")) / t)))
                               - (F.get("raw", F.col("label").cast("int")) - F.array_max("raw")) / t)
        losses = held.agg(*(loss(t).alias(str(i)) for i, t in enumerate(scales))).first()
        rows.unpersist()
        best = min(range(len(scales)), key=lambda i: math.inf if losses[i] is None else losses[i])
        return cls(labels.labels, model.coefficientMatrix.toArray().T.copy(), model.interceptVector.toArray(), scales[best])

    def predict(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best family, by number, and its probability for passages from ``starts``, in ascending order, to ``ends``.

        A passage's score is a sum over its words and pairs, so running sums give it for
        any passage, and each word is looked up once or twice however many overlap.
        """
        best, probability = np.zeros(len(starts), np.int64), np.zeros(len(starts))
        one, two = _features(words)
        for at in range(0, len(words), BLOCK):
            lo, hi = np.searchsorted(starts, [at, at + BLOCK])
            if lo == hi:
                continue
            to = int(ends[lo:hi].max())
            sums = np.zeros((to - at + 1, len(self.families)))
            np.cumsum(self.weights[one[at:to]], axis=0, out=sums[1:])
            pairs = np.zeros_like(sums)
            np.cumsum(self.weights[two[at : to - 1]], axis=0, out=pairs[1:-1])
            first, last = starts[lo:hi] - at, ends[lo:hi] - at
            raw = (sums[last] - sums[first] + pairs[last - 1] - pairs[first] + self.intercepts) / self.temperature
            best[lo:hi] = raw.argmax(axis=1)
            probability[lo:hi] = 1 / np.exp(raw - raw.max(axis=1, keepdims=True)).sum(axis=1)
        return best, probability


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """What the classifier reads of texts laid end to end, at most ``2 * REACH`` words each.

    Returns the hashes of all words, then by passage its text, line, first word, end and
    seam. Every line with words is one passage, or several that overlap if it is long.
    Where the next line is not blank, the end of the line and what follows are one more,
    which meet at the seam: notices are often wrapped, as in comments. Elsewhere it is -1.
    """
    breaks = np.flatnonzero(data == ord("\n"))
    per_text = 1 + np.diff(np.searchsorted(breaks, offsets))
    bounds = np.append(np.sort(np.concatenate([offsets[:-1], breaks + 1])), len(data))
    text = np.repeat(np.arange(len(per_text)), per_text)
    first_lines = np.cumsum(per_text) - per_text
    words, counts = _words(data, bounds)
    at = np.append(0, np.cumsum(counts))

    seen = np.append(0, np.cumsum(_visible[data]))
    stops = seen[bounds[1:]] == seen[bounds[:-1]]  # blank lines, and the first of each text
    stops[first_lines] = True
    stops = np.append(np.flatnonzero(stops), len(counts))

    lines = np.flatnonzero(counts)
    size = counts[lines]
    several = np.where(size > 2 * REACH, (size - REACH - 1) // REACH + 1, 1)
    long_lines = np.repeat(lines, several)
    starts = at[long_lines] + REACH * (np.arange(len(long_lines)) - np.repeat(np.cumsum(several) - several, several))
    ends = np.minimum(starts + 2 * REACH, at[long_lines + 1])

    block_ends = at[stops[np.searchsorted(stops, lines, "right")]]
    wrapped = lines[block_ends > at[lines + 1]]
    seams = at[wrapped + 1]
    line = np.concatenate([long_lines, wrapped])
    starts = np.concatenate([starts, np.maximum(at[wrapped], seams - REACH)])
    ends = np.concatenate([ends, np.minimum(block_ends[block_ends > at[lines + 1]], seams + REACH)])
    seams = np.concatenate([np.full(len(long_lines), -1), seams])
    order = np.argsort(starts, kind="stable")
    return words, text[line][order], (line - first_lines[text[line]])[order], starts[order], ends[order], seams[order]


def coverage(words: np.ndarray, templates: list[np.ndarray]) -> float:
    """Largest share of a template's distinct words that a passage has."""
    return max(float(np.isin(t, words).mean()) for t in templates)


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.5,
                  least_coverage: float = 0.75, sample_documents: int = 1000) -> DataFrame:
    """``id, paragraph, family, probability, coverage, confirmed`` of every paragraph that states a licence.

    The classifier learns from templates and paragraphs of ``sample_documents`` documents
    of this corpus (``training_set``), then reads all ``passages``; of those to which it
    gives a family with a probability of ``least``, the best of a paragraph counts. A find
    is confirmed when the passage has ``least_coverage`` of the words of one of the
    family's templates. A notice wrapped over lines is reported, if confirmed, where it
    starts, unless one of its parts is enough. Null, empty and blank texts have no
    paragraphs; repeated rows are reported each; an empty table gives no rows; other
    columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    classifier = LicenceClassifier.fit(training_set(paragraphs(smallest_hashes(texts, ["id", "text"], sample_documents), "id", "text")))
    known = {i: [np.unique(_words_of(t)) for t in TEMPLATES[f]] for i, f in enumerate(classifier.families) if f != UNKNOWN}
    schema = T.StructType([texts.schema["id"], *T._parse_datatype_string(
        "paragraph int, family string, probability double, coverage double, confirmed boolean").fields])

    def found_in(data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[float, float, str]]:
        words, text, line, starts, ends, seams = passages(data, offsets)
        best, probability = classifier.predict(words, starts, ends)
        found: dict[tuple[int, int], tuple[float, float, str]] = {}
        for i in np.flatnonzero((probability >= least) & np.isin(best, list(known))):
            share = lambda start, end: coverage(words[start:end], known[best[i]])
            whole = share(starts[i], ends[i])
            if seams[i] >= 0 and (whole < least_coverage or max(share(starts[i], seams[i]), share(seams[i], ends[i])) >= least_coverage):
                continue
            place = int(text[i]), int(line[i])
            found[place] = max(found.get(place, (-1.0, 0.0, "")), (whole, float(probability[i]), classifier.families[best[i]]))
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                found = sorted(found_in(data, offsets).items())
                rows = pa.array([first + text for (text, _), _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(rows), pa.array([line for (_, line), _ in found], pa.int32()),
                    pa.array([family for _, (_, _, family) in found], pa.string()), pa.array([p for _, (_, p, _) in found], pa.float64()),
                    pa.array([share for _, (share, _, _) in found], pa.float64()),
                    pa.array([share >= least_coverage for _, (share, _, _) in found], pa.bool_())], names=schema.names)

    return texts.mapInArrow(scan, schema)
