"""Exact top-k search by inner product in M-trees."""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREE_SIZE = 8192  # vectors per tree
PAGE = 256  # entries of a leaf
FANOUT = 16
QUERY_BLOCK = 512
SLACK = 1e-9  # of rounding, as a share of the distances compared


class MTree:
    """Paged metric tree over integer vectors.

    Largest inner product becomes nearest neighbour: every vector gets one more
    coordinate that brings it to the common length ``reach``, while queries get 0
    there. Each node keeps its routing vector, the covering radius and the distance
    to its parent's routing vector; each leaf entry its distance to the leaf's.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        lengths = (self.vectors**2).sum(axis=1)
        self.reach = lengths.max(initial=0)
        points = np.column_stack([self.vectors, np.sqrt(self.reach - lengths)])
        self.routes, self.radius, self.parent_distance = [], [], []
        self.children: list[np.ndarray] = []  # node numbers, or rows for a leaf
        self.distances: list[np.ndarray | None] = []  # of a leaf's rows to its routing vector
        self.root = self._build(points, np.arange(len(points)), points.mean(axis=0), 0.0, np.random.default_rng(0))

    def _build(self, points: np.ndarray, rows: np.ndarray, route: np.ndarray, parent_distance: float, rng) -> int:
        away = np.linalg.norm(points[rows] - route, axis=1)
        node = len(self.routes)
        self.routes.append(route)
        self.radius.append(away.max())
        self.parent_distance.append(parent_distance)
        self.children.append(rows)
        self.distances.append(away)
        if len(rows) > PAGE:
            pivots = points[rng.choice(rows, FANOUT, replace=False)]
            near = np.argmin((pivots**2).sum(axis=1) - 2 * points[rows] @ pivots.T, axis=1)
            if np.bincount(near).max() > 0.9 * len(rows):  # mostly copies of one vector: cut by distance instead
                near = np.argsort(np.argsort(away, kind="stable")) * FANOUT // len(rows)
                pivots = np.array([points[rows[near == k][0]] for k in range(FANOUT)])
            self.distances[node] = None
            self.children[node] = np.array([
                self._build(points, rows[near == k], pivots[k], float(np.linalg.norm(pivots[k] - route)), rng)
                for k in np.unique(near)])
        return node

    def search(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """The k best ``(score, id)`` without ``own_id``: highest scores first, then smallest ids.

        Nodes are visited in the order of the least distance that anything in them can
        have. A child or entry whose stored distance to its parent already rules it
        out is skipped before any distance is computed.
        """
        point = np.append(query, 0.0)
        whole = (query**2).sum() + self.reach
        best: list[tuple[int, int]] = []  # a heap of (score, -id), worst first
        limit = np.inf
        start = float(np.linalg.norm(point - self.routes[self.root]))
        queue = [(max(0.0, start - self.radius[self.root]), self.root, start)]
        while queue and queue[0][0] <= limit:
            _, node, away = heapq.heappop(queue)
            children = self.children[node]
            if self.distances[node] is None:
                for child in children.tolist():
                    if abs(away - self.parent_distance[child]) - self.radius[child] <= limit:
                        distance = float(np.linalg.norm(point - self.routes[child]))
                        if (least := max(0.0, distance - self.radius[child])) <= limit:
                            heapq.heappush(queue, (least, child, distance))
                continue
            rows = children[np.abs(self.distances[node] - away) <= limit]
            scores = self.vectors[rows] @ query
            if len(best) == k:
                rows, scores = rows[scores >= best[0][0]], scores[scores >= best[0][0]]
            for i in np.lexsort((self.ids[rows], -scores))[: k + 1]:
                entry = (int(scores[i]), -int(self.ids[rows[i]]))
                if entry[1] != -own_id:
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, entry)
            if len(best) == k:
                limit = np.sqrt(max(0.0, whole - 2 * best[0][0])) + SLACK * np.sqrt(whole) + 1e-6
        return sorted(((s, -i) for s, i in best), key=lambda x: (-x[0], x[1]))


def _pack(ids: np.ndarray, vectors: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, ids=ids, vectors=vectors)
    return out.getvalue()


def _unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.load(io.BytesIO(data))
    return found["ids"], found["vectors"]


def _blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Vectors dealt by hashed id into lots of about ``size``: one row per lot and vector length, and the number of lots."""
    lots = vectors.count() // size + 1

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        packed = _pack(rows["id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64))
        return pd.DataFrame({"width": rows["width"][:1], "lot": rows["lot"][:1], name: [packed]})

    lot = F.pmod(F.xxhash64("id"), F.lit(lots))
    return (vectors.withColumns({"width": F.size("vector"), "lot": lot}).groupBy("width", "lot")
            .applyInPandas(run, f"width int, lot long, {name} binary")), lots


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, id, score``: each query's k highest inner products.

    Both tables have ``id`` (a whole number) and ``vector`` (an array of whole numbers whose
    inner products stay below 2^53). A vector is compared with those of its own length,
    never with the one of the same id. Equal scores go to smaller ids. Null vectors and
    those with null elements take no part; other columns are ignored; repeated rows
    count one by one, and empty tables give no rows.

    Vectors are indexed in trees of about ``TREE_SIZE``, dealt at random, so copies of
    one vector spread over all trees. Queries meet every tree in blocks; a block and
    a tree make one step of a task, which returns k rows per query.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector")).where(
            "id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, tree = None, None
        for batch in batches:
            for width, lot, block, packed in zip(*batch.columns, strict=True):
                if at != (width, lot):  # the blocks that meet a tree follow each other
                    at, tree = (width, lot), MTree(*_unpack(packed.as_py()))
                ids, points = _unpack(block.as_py())
                found = [(q, i, s) for q, p in zip(ids.tolist(), points, strict=True) for s, i in tree.search(p, q, k)]
                if found:
                    yield pa.record_batch(list(map(pa.array, zip(*found, strict=True))), ["query_id", "id", "score"])

    blocks, _ = _blocks(usable(queries), QUERY_BLOCK, "block")
    trees, lots = _blocks(usable(vectors), TREE_SIZE, "tree")
    every = blocks.withColumn("lot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lots - 1).cast("long"))))
    pairs = every.join(trees, ["width", "lot"])
    found = pairs.select("width", "lot", "block", "tree").mapInArrow(run, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
