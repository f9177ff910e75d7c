"""Near-duplicate texts: an n-gram Jaccard join through groups and their token unions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.components import connected_components
from stridelake.llm.word_arrays import mix, text_slices, word_hashes
from stridelake.session import new_run_folder

BANDS, ROWS = 28, 4
PAGE = 1024  # members whose tokens make one union
PEELS = 2
_seeds = np.random.default_rng(6).integers(1, 1 << 63, (BANDS * ROWS + 2, 2), dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and their number per text.

    A text with fewer words than a shingle has one, of all its words; a text
    without words has none. Hashes have 52 bits; the text's place takes the others.
    """
    hashes, counts = word_hashes(data, offsets)
    starts = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(counts)), counts)
    place, size = np.arange(len(hashes)) - starts[owner], counts[owner]
    shingles = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        ahead = np.zeros(len(hashes), np.uint64)
        ahead[: len(hashes) - k] = hashes[k:]
        ahead[place + k >= size] = 0
        shingles = mix(shingles + ahead + np.uint64(k + 1))
    whole = (place <= size - words) | (place == 0)
    keyed = np.unique((owner[whole].astype(np.uint64) << np.uint64(52)) | (shingles[whole] >> np.uint64(12)))
    return keyed & np.uint64((1 << 52) - 1), np.bincount((keyed >> np.uint64(52)).astype(np.int64), minlength=len(counts))


def _prints(texts: DataFrame, words: int) -> DataFrame:
    """Set size, 128-bit key of the set and band keys of min-hashes of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(1)):
                tokens, counts = shingle_sets(data, offsets, words)
                full = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[full]
                keys = np.zeros((len(counts), 2), np.uint64)
                bands = np.zeros((len(counts), BANDS), np.uint64)
                if len(full):
                    for j in range(2):
                        keys[full, j] = np.add.reduceat(mix(tokens ^ _seeds[j, 0]), starts)
                    spread = mix(tokens)
                    for band in range(BANDS):
                        for x, m in _seeds[2 + band * ROWS : 2 + (band + 1) * ROWS]:
                            bands[full, band] = mix(bands[full, band] + np.minimum.reduceat((spread ^ x) * m, starts))
                ends = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * BANDS)
                yield pa.record_batch({
                    "id": batch.column(0).slice(at, len(counts)), "n": counts.astype(np.int64),
                    "k1": keys[:, 0].view(np.int64), "k2": keys[:, 1].view(np.int64),
                    "bands": pa.ListArray.from_arrays(ends, pa.array(bands.view(np.int64).ravel()))})

    return texts.mapInArrow(run, "id long, n long, k1 long, k2 long, bands array<long>")


def _sets(texts: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(1)):
                tokens, counts = shingle_sets(data, offsets, words)
                parts = np.split(tokens, np.cumsum(counts)[:-1])
                yield pa.record_batch({"id": batch.column(0).slice(at, len(counts)),
                                       "tokens": pa.array([p.tobytes() for p in parts], pa.binary())})

    return texts.mapInArrow(run, "id long, tokens binary")


def _own_tokens(tokens: DataFrame) -> DataFrame:
    """``id, own``: how many tokens a set has that no other set has; sets without any are left out.

    In a large family of edited copies most are near the common origin, but not near
    each other. Their own edits show that without comparing any two.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                sets = [np.frombuffer(t, np.int64) for t in batch.column(1).slice(at, 500).to_pylist()]
                sizes = np.array([len(x) for x in sets])
                ids = np.repeat(batch.column(0).slice(at, 500).to_numpy(), sizes)
                yield pa.record_batch({"id": ids, "token": np.concatenate(sets)})

    own = (tokens.mapInArrow(run, "id long, token long").groupBy("token")
           .agg(F.count(F.lit(1)).alias("holders"), F.min("id").alias("id")).where("holders = 1"))
    return own.groupBy("id").agg(F.count(F.lit(1)).alias("own"))


def _shared(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` with ``size_a``, ``size_b`` and ``shared``, the number of common tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(i).to_pylist() for i in (2, 3))
            common = [len(np.intersect1d(np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64), assume_unique=True))
                      for p, q in zip(x, y, strict=True)]
            yield pa.record_batch({"a": batch.column(0), "b": batch.column(1), "size_a": pa.array([len(p) // 8 for p in x], pa.int64()),
                                   "size_b": pa.array([len(q) // 8 for q in y], pa.int64()), "shared": pa.array(common, pa.int64())})

    kinds = {f.name: f.dataType.simpleString() for f in pairs.schema}
    joined = (pairs.join(left.select(F.col("id").alias("a"), F.col("tokens").alias("tokens_a")), "a")
              .join(right.select(F.col("id").alias("b"), F.col("tokens").alias("tokens_b")), "b"))
    return joined.select("a", "b", "tokens_a", "tokens_b").mapInArrow(
        run, f"a {kinds['a']}, b {kinds['b']}, size_a long, size_b long, shared long")


def _alike(percent: int):
    """Intersection against union, in whole numbers."""
    return F.expr(f"100 * shared >= {percent} * (size_a + size_b - shared)")


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_shingles, component_id``: documents linked directly or through others share a component.

    Two documents link when their sets of word shingles have a Jaccard similarity of
    ``percent`` or more. The work goes in five steps:

    1. Documents with equal sets become one; the smallest id stands for them.
    2. Min-hash bands put similar sets into buckets. Sets leave a bucket when they have too
       many tokens that no other set has, so that they cannot link there. In every bucket the set that has
       most company is the leader, and all others are compared with it.
    3. Sets linked to a leader form its group, in pages of about ``PAGE`` members. The
       tokens of a page's members are stored as one union.
    4. A set that shares a bucket with a page of another component is held against the
       page's union: that overlap bounds its similarity to every member. Only pages
       whose bound reaches the threshold are opened and compared member by member.
    5. Links join into components.

    So a large group of copies costs one comparison per member, not one per pair. A
    pair at a similarity of 0.9 misses all bands with a probability of 2e-13, one at
    0.8 with 6e-7; hashes of shingles have 52 bits.

    A document without words has size 0 and is its own component, as is a null text.
    Ids are whole numbers; rows with a null id are left out; rows repeating an id
    are one document with the links of all its texts. Other columns are
    ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-duplicates")

    def kept(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    prints = kept("prints", _prints(texts, words))

    sets = prints.where("n > 0").groupBy("k1", "k2", "n", "bands").agg(F.min("id").alias("id"))
    banded = sets.select("id", "n", F.posexplode("bands").alias("band", "key")).select("id", "n", F.xxhash64("band", "key").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("company")).where("company > 1")
    members = kept("members", banded.join(crowded, "bucket"))

    tokens = kept("tokens", _sets(texts.join(members.select("id").distinct(), "id", "left_semi"), words))
    for turn in range(PEELS):  # who leaves takes tokens along, so others may have to follow
        own = _own_tokens(tokens.join(members.select("id").distinct(), "id", "left_semi") if turn else tokens)
        members = members.select("bucket", "company", "id", "n").join(own, "id", "left").withColumn(
            "common", F.col("n") - F.coalesce("own", F.lit(0)))
        smallest = members.groupBy("bucket").agg(F.min("n").alias("smallest"), F.count(F.lit(1)).alias("left"))
        members = kept(f"hopeful-{turn}", members.join(smallest, "bucket").where(
            f"left > 1 and 100 * common >= {percent} * (n - common + greatest(smallest, common))").drop("own", "smallest", "left"))

    weight = members.groupBy("id", "n", "common").agg(F.sum("company").alias("weight"))
    ranked = members.join(weight.select("id", "weight"), "id").select("bucket", F.struct("weight", (-F.col("id")).alias("id"), "n", "common").alias("rank"))
    leaders = ranked.groupBy("bucket").agg(F.max("rank").alias("rank")).select("bucket", (-F.col("rank.id")).alias("leader"), "rank.n", "rank.common")
    # Two sets share no more than the smaller number of tokens that either has in common with any other.
    fits = (f"100 * least(members.common, leaders.common) >= "
            f"{percent} * (members.n + leaders.n - least(members.common, leaders.common))")
    pairs = kept("pairs", members.alias("members").join(leaders.alias("leaders"), "bucket").where(fits)
                 .select(F.col("id").alias("a"), F.col("leader").alias("b")).where("a != b").distinct())
    led = kept("led", _shared(pairs, tokens, tokens).where(_alike(percent)))

    component = connected_components(led.select("a", "b"))
    leader = led.groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("leader"))
    pages = leader.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / PAGE).alias("pages"))
    paged = leader.join(pages, "leader").select(
        F.col("a").alias("id"), F.struct("leader", F.pmod(F.xxhash64("a"), "pages").alias("page")).alias("page"))
    placed = kept("placed", (
        weight.select("id", "n", "common").join(component.withColumnRenamed("node", "id"), "id", "left").join(paged, "id", "left")
        .select("id", "n", "common", F.coalesce("component", "id").alias("component"),
                F.coalesce("page", F.struct(F.col("id").alias("leader"), F.lit(-1).cast("long").alias("page"))).alias("page"))))

    homes = members.select("bucket", "id").join(placed, "id")
    mixed = homes.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("bucket")
    homes = homes.join(mixed, "bucket")
    sizes = placed.groupBy(F.col("page").alias("b")).agg(
        F.min("n").alias("smallest"), F.max("common").alias("most"), F.struct(F.count(F.lit(1)), "page").alias("held"))
    present = homes.select("bucket", F.col("page").alias("b"), F.col("component").alias("other")).distinct().join(sizes, "b")
    # Of two pages, the members of the one with fewer are held against the other.
    homes = homes.join(sizes.select(F.col("b").alias("page"), F.col("held").alias("own_held")), "page")
    fits = f"component != other and own_held < held and 100 * least(common, most) >= {percent} * (n + greatest(smallest, least(common, most)) - least(common, most))"
    strangers = kept("strangers", homes.join(present, "bucket").where(fits).select(F.col("id").alias("a"), "b").distinct())

    def unite(rows: pd.DataFrame) -> pd.DataFrame:
        union = np.unique(np.concatenate([np.frombuffer(t, np.uint64) for t in rows["tokens"]]))
        return pd.DataFrame({"leader": rows["leader"][:1], "page": rows["page"][:1], "tokens": [union.tobytes()],
                             "least": [min(len(t) // 8 for t in rows["tokens"])]})

    unions = (placed.join(strangers.select(F.col("b").alias("page")).distinct(), "page", "left_semi").join(tokens, "id")
              .select("page.leader", "page.page", "tokens").groupBy("leader", "page")
              .applyInPandas(unite, "leader long, page long, tokens binary, least long")
              .select(F.struct("leader", "page").alias("id"), "tokens", "least"))
    unions = kept("unions", unions)
    # A member has at least the page's smallest size and shares no more than the union does.
    bound = _shared(strangers, tokens, unions).join(unions.select(F.col("id").alias("b"), "least"), "b").where(
        f"100 * shared >= {percent} * (size_a + greatest(least, shared) - shared)")
    opened = bound.select("a", F.col("b").alias("page")).join(placed.select(F.col("id").alias("b"), "page"), "page")
    late = kept("late", _shared(opened.select("a", "b").where("a != b"), tokens, tokens).where(_alike(percent)))

    linked = connected_components(led.select("a", "b").unionByName(late.select("a", "b")))
    classes = sets.select("k1", "k2", "n", F.col("id").alias("first")).join(linked.withColumnRenamed("node", "first"), "first", "left")
    return prints.select("id", "k1", "k2", "n").join(classes.where("n > 0"), ["k1", "k2", "n"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))
