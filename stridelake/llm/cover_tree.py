"""Near-duplicate vectors by dual traversal of cover trees."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.components import connected_components
from stridelake.session import new_run_folder

TREE_SIZE = 8192  # vectors per tree, about
SAMPLE = 8192  # vectors from which the pivots of large groups are chosen, about
LEAF = 16
BLOCK = 512  # nodes compared with others at once
SLACK = 1e-7  # for rounding in distances


class CoverTree:
    """Nested levels of centres: the nodes below one cover its vectors within half its radius.

    ``points`` are unit vectors, reordered so that a node's vectors stand side by side, its centre first.
    """

    def __init__(self, points: np.ndarray):
        self.order = np.empty(len(points), np.int64)
        self.first, self.last, self.radius, self.below = [], [], [], []
        stack = [(np.arange(len(points)), 0, None)]
        while stack:
            rows, at, parent = stack.pop()
            away = np.sqrt(np.maximum(0, 2 - 2 * points[rows] @ points[rows[0]]))
            away[0] = 0.0
            node, radius = len(self.first), float(away.max())
            self.first.append(at), self.last.append(at + len(rows)), self.radius.append(radius)
            self.below.append([])
            if parent is not None:
                self.below[parent].append(node)
            if len(rows) <= LEAF or radius <= SLACK:
                self.order[at : at + len(rows)] = rows
                continue
            while len(rows):  # the node's own centre comes first, then ever the next one that is not covered yet
                near = away <= radius / 2
                near[0] = True
                stack.append((rows[near], at, node))
                at, rows = at + int(near.sum()), rows[~near]
                if len(rows):
                    away = np.sqrt(np.maximum(0, 2 - 2 * points[rows] @ points[rows[0]]))
        self.points = points[self.order]
        self.first, self.last, self.radius = np.array(self.first), np.array(self.last), np.array(self.radius)


class Links:
    """Number of links and connected group of each vector, without a list of its pairs."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.number, self.group = weights, np.zeros(len(weights), np.int64), np.arange(len(weights))

    def add(self, a: np.ndarray, b: np.ndarray, linked: np.ndarray | None = None) -> None:
        """Link the vectors ``a`` with ``b``: all with all, or where ``linked`` is true."""
        if linked is None:
            self.number[a] += self.weights[b].sum()
            self.number[b] += self.weights[a].sum()
            self._unite(np.append(a, b), a[0])
        elif linked.any():
            self.number[a] += linked @ self.weights[b]
            self.number[b] += self.weights[a] @ linked
            i, j = np.nonzero(linked)
            self._unite(a[i], b[j])

    def add_within(self, a: np.ndarray) -> None:
        self.number[a] += self.weights[a].sum() - self.weights[a]
        self._unite(a, a[0])

    def _unite(self, a: np.ndarray, b: np.ndarray | int) -> None:
        while (self.group[a] != self.group[b]).any():
            x, y = np.broadcast_arrays(self.group[a], self.group[b])
            least = np.arange(len(self.group))
            np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
            while (least != least[least]).any():
                least = least[least]
            self.group = least[self.group]


def traverse(one: CoverTree, other: CoverTree | None, threshold: float, links: Links) -> None:
    """Add all pairs with a cosine of ``threshold`` or more, between two trees or (``other`` is None) within one.

    A pair of nodes is dropped when even their nearest vectors are too far apart, and linked
    whole when their farthest are near enough. Others are opened, down to single vectors.
    """
    limit, within = np.sqrt(2 - 2 * threshold), other is None
    other, shift = (one, 0) if within else (other, len(one.points))
    stack = [(0, 0)]
    while stack:
        i, j = stack.pop()
        same = within and i == j
        if same and 2 * one.radius[i] <= limit - SLACK:
            links.add_within(np.arange(one.first[i], one.last[i]))
            continue
        if not one.below[i] and not other.below[j]:
            a, b = np.arange(one.first[i], one.last[i]), np.arange(other.first[j], other.last[j])
            linked = one.points[a] @ other.points[b].T >= threshold
            links.add(a, b + shift, np.triu(linked, 1) if same else linked)
            continue
        left, right = np.array(one.below[i] or [i]), np.array(other.below[j] or [j])
        single = lambda tree, nodes: tree.last[nodes] - tree.first[nodes] == 1
        for start in range(0, len(left), BLOCK):
            part = left[start : start + BLOCK]
            cosine = one.points[one.first[part]] @ other.points[other.first[right]].T
            away = np.sqrt(np.maximum(0, 2 - 2 * cosine))
            spread = one.radius[part][:, None] + other.radius[right]
            todo = np.triu(np.ones_like(away, bool), start + 1) if same else np.ones_like(away, bool)
            alone, alone_too = single(one, part), single(other, right)
            links.add(one.first[part[alone]], other.first[right[alone_too]] + shift,
                      (todo & (cosine >= threshold))[np.ix_(alone, alone_too)])
            todo &= ~(alone[:, None] & alone_too) & (away - spread <= limit + SLACK)
            whole = away + spread <= limit - SLACK
            for x, y in zip(*np.nonzero(todo & whole), strict=True):
                links.add(np.arange(one.first[part[x]], one.last[part[x]]), np.arange(other.first[right[y]], other.last[right[y]]) + shift)
            stack += [(part[x], right[y]) for x, y in zip(*np.nonzero(todo & ~whole), strict=True)]
        if same:
            stack += [(x, x) for x in left[~single(one, left)]]


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    points = np.asarray(values.flatten(), np.float64).reshape(len(values), -1)
    points = points / np.abs(points).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _pivots(sample: pa.Table, trees: float) -> dict[tuple, list[int]]:
    """Rows of a sample that are far apart, by group: one for each tree that the group will need."""
    groups: dict[tuple, list[int]] = {}
    for row, key in enumerate(zip(sample["label"].to_pylist(), sample["width"].to_pylist(), strict=True)):
        groups.setdefault(key, []).append(row)
    found = {}
    for key, rows in groups.items():
        wanted = int(np.ceil(len(rows) * trees / len(sample)))
        if wanted > 1:
            points = _unit(sample["vector"].take(pa.array(rows)))
            best, chosen = points @ points[0], [0]
            while len(chosen) < wanted and best.min() < 1 - SLACK:
                chosen.append(int(best.argmin()))
                best = np.maximum(best, points @ points[chosen[-1]])
            found[key] = [rows[i] for i in chosen]
    return found


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label") -> DataFrame:
    """``id, links, component`` of every row: how many others have its label and a cosine of at least ``threshold``,
    and the smallest id to which such links lead.

    Vectors that are null, empty or zero, hold null or non-finite components, or lack an id or
    label link with nothing; neither do vectors of unlike lengths. Rows repeating an id
    count one by one. Other columns are ignored; an empty table gives no rows.

    Equal vectors are counted once, with their number. Those of a label stand in trees of about
    ``TREE_SIZE``. Vectors of large labels go to the nearest of several pivots, and trees
    meet only if the reach of their pivots lets them hold near pairs. Vectors without any
    clusters can't be told apart like that: then all trees of a label meet.
    """
    spark, folder = vectors.sparkSession, new_run_folder(vectors.sparkSession, "cover-trees")
    rows = vectors.select(F.col(id_column).alias("id"), F.when(F.col(id_column).isNotNull(), F.col(label_column)).alias("label"),
                          F.col(vector_column).alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(~odd & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull())
    usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).withColumn(
        "width", F.size("vector")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    total = distinct.count()
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int(min(1.0, SAMPLE / max(1, total)) * (1 << 40))
    sample = distinct.where(share).select("label", "width", "vector", "id").orderBy("id").toArrow()
    chosen = _pivots(sample, total / TREE_SIZE) if total > TREE_SIZE else {}
    numbers = np.array([row for group in chosen.values() for row in group], np.int64)
    centres = {key: _unit(sample["vector"].take(pa.array(group))) for key, group in chosen.items()}
    starts = dict(zip(chosen, np.cumsum([0, *map(len, chosen.values())]).tolist(), strict=False))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, away = np.full(len(batch), -1), np.zeros(len(batch))
            keys = list(zip(batch["label"].to_pylist(), batch["width"].to_pylist(), strict=True))
            for key in set(keys) & set(centres):
                at = np.array([i for i, k in enumerate(keys) if k == key])
                cosine = _unit(batch["vector"].take(pa.array(at))) @ centres[key].T
                cell[at], away[at] = cosine.argmax(axis=1) + starts[key], np.sqrt(np.maximum(0, 2 - 2 * cosine.max(axis=1)))
            yield batch.append_column("cell", pa.array(cell)).append_column("away", pa.array(away))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    distinct.mapInArrow(assign, f"{fields}, cell long, away double").write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    sizes = cells.groupBy("label", "width", "cell").agg(F.count(F.lit(1)).alias("rows"), F.max("away").alias("reach"))

    reach = np.full(len(numbers), -np.inf)
    for row in sizes.where("cell >= 0").select("cell", "reach").collect():  # at most one per pivot
        reach[row["cell"]] = row["reach"]
    meeting = [(-1, -1)]
    for key, points in centres.items():
        at = slice(starts[key], starts[key] + len(points))
        near = np.sqrt(np.maximum(0, 2 - 2 * points @ points.T)) <= reach[at][:, None] + reach[at] + np.sqrt(2 - 2 * threshold) + SLACK
        meeting += [(starts[key] + int(i), starts[key] + int(j)) for i, j in zip(*np.nonzero(np.triu(near)), strict=True)]

    def plant(group: pa.Table) -> pa.Table:
        tree = CoverTree(_unit(group["vector"]))
        data = pickle.dumps((tree, np.asarray(group["id"])[tree.order], np.asarray(group["copies"])[tree.order]))
        return group.slice(0, 1).select(["label", "width", "cell", "lot"]).append_column("tree", pa.array([data], pa.binary()))

    lots = F.ceil(F.col("rows") / TREE_SIZE)
    key = ["label", "width", "cell"]
    dealt = cells.join(sizes.select(*key, lots.alias("lots")), key).withColumn("lot", F.pmod(F.xxhash64("id"), F.col("lots")))
    label = distinct.schema["label"].dataType.simpleString()
    dealt.select(*key, "lot", "id", "copies", "vector").groupBy(*key, "lot").applyInArrow(
        plant, f"label {label}, width int, cell long, lot long, tree binary").write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch["tree"], batch["other"], strict=True):
                tree, ids, copies = pickle.loads(one.as_py())
                second = None
                if other.is_valid:
                    second, more_ids, more_copies = pickle.loads(other.as_py())
                    ids, copies = np.append(ids, more_ids), np.append(copies, more_copies)
                links = Links(copies)
                traverse(tree, second, threshold, links)
                found = np.flatnonzero(links.number)
                yield pa.record_batch({"id": ids[found], "links": links.number[found], "root": ids[links.group[found]]})

    pairs = spark.createDataFrame(meeting, "cell long, cell2 long")
    second = trees.select("label", "width", F.col("cell").alias("cell2"), F.col("lot").alias("lot2"), F.col("tree").alias("other"))
    met = trees.join(pairs, "cell").join(second, ["label", "width", "cell2"]).where("cell < cell2 or lot <= lot2")
    again = (F.col("cell") == F.col("cell2")) & (F.col("lot") == F.col("lot2"))
    met.select("tree", F.when(~again, F.col("other")).alias("other")).mapInArrow(compare, "id long, links long, root long").write.parquet(
        f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    components = connected_components(links.select("id", "root"))
    found = distinct.join(links.groupBy("id").agg(F.sum("links").alias("others")), "id", "left").join(
        components.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    return rows.join(found, ["label", "vector"], "left").select(
        "id", F.coalesce("links", F.lit(0).cast("long")).alias("links"), F.coalesce("component", "id").alias("component"))
