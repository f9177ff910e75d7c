"""Merkle manifests: one digest for a whole table, and proofs that single rows belong to it."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.session import new_run_folder

LEVELS = 12  # built by one task at a time, from up to 2^12 nodes
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


class Manifest(NamedTuple):
    leaves: DataFrame  # tree, id, digest, position, size (of the tree)
    nodes: DataFrame  # tree, level, position, digest
    subroots: DataFrame  # as leaves: the trees' roots in a tree of their own, with the tree as id
    upper_nodes: DataFrame


def row_digest(*columns: str) -> Column:
    """SHA-256 of the columns, each as its byte count, a colon and its value, or ``-`` for null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _digest(texts: str) -> str:
    return hashlib.sha256(texts.encode()).hexdigest()


def _number(leaves: DataFrame, folder: str) -> DataFrame:
    """Write ``tree, id, digest`` with each leaf's ``position`` in its tree and the tree's ``size``.

    A tree is sorted by as many tasks as its size asks for; rows before a task's share
    are counted from a small table of tasks and trees.
    """
    spark = leaves.sparkSession
    order = ("tree", "id", "digest")
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # the row's place in its partition
    leaves.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).select(
        *order, F.spark_partition_id().alias("part"), place.alias("place")).write.parquet(f"{folder}/sorted")
    leaves = spark.read.parquet(f"{folder}/sorted")
    shares = leaves.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("offset"),
                           F.sum("rows").over(whole).alias("size"))
    leaves.join(shares, ["tree", "part"]).select(*order, (F.col("place") + F.col("offset")).alias("position"), "size").write.parquet(
        f"{folder}/leaves")
    return spark.read.parquet(f"{folder}/leaves")


def _grow(leaves: DataFrame, folder: str) -> DataFrame:
    """Write all nodes above numbered leaves, ``LEVELS`` levels a round, and return them with the leaves as level 0."""
    spark = leaves.sparkSession
    nodes = leaves.select("tree", F.lit(0).alias("level"), "position", "digest", "size")
    largest = leaves.agg(F.max("size")).first()[0] or 1

    def run(group: pa.Table) -> pa.Table:
        base, size = group["level"][0].as_py(), group["size"][0].as_py()
        group = group.sort_by("position")
        first, digests = group["position"][0].as_py(), group["digest"].to_pylist()
        out, level, width = [], base, -(-size >> base)
        while width > 1 and level < base + LEVELS:
            digests = [_digest("".join(digests[i : i + 2])) for i in range(0, len(digests), 2)]
            first, level, width = first >> 1, level + 1, (width + 1) // 2
            out += [(level, first + i, d) for i, d in enumerate(digests)]
        column = lambda i, kind: pa.array([row[i] for row in out], kind)
        same = lambda name: pa.array([group[name][0].as_py()] * len(out), group[name].type)
        return pa.table({"tree": same("tree"), "level": column(0, pa.int32()), "position": column(1, pa.int64()),
                         "digest": column(2, pa.string()), "size": same("size")})

    written = nodes
    for base in range(0, max(1, (largest - 1).bit_length()), LEVELS):
        lots = written.where(F.col("level") == base).groupBy("tree", F.shiftright("position", LEVELS))
        lots.applyInArrow(run, nodes.schema).write.parquet(f"{folder}/nodes-{base}")
        written = spark.read.parquet(f"{folder}/nodes-{base}")
        nodes = nodes.unionByName(written)
    return nodes.drop("size")


def build_manifest(rows: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                   id_column: str = "doc_id", tree_column: str = "lang") -> Manifest:
    """Digests of all rows, a tree of them per value of ``tree_column``, and one tree over those trees' roots.

    A leaf is the digest of ``columns``. Leaves stand by id, nulls first (rows repeating an
    id: by digest); each two neighbours are joined by hashing their digests, and a last one
    alone is hashed alone. Trees stand by their value, null first. An empty table
    has no nodes. Other columns are ignored. All nodes are written to the shared folder.
    """
    folder = new_run_folder(rows.sparkSession, "merkle")
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_column).cast("string")), F.lit("-"))  # "-" sorts before "="
    leaves = _number(rows.select(tree.alias("tree"), F.col(id_column).alias("id"), row_digest(*columns).alias("digest")), f"{folder}/rows")
    nodes = _grow(leaves, f"{folder}/rows")
    tops = leaves.where("position = 0").select("tree", F.when(F.col("size") == 1, 0).otherwise(F.length(F.bin(F.col("size") - 1))).alias("level"))
    roots = nodes.where("position = 0").join(tops, ["tree", "level"]).select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest")
    subroots = _number(roots, f"{folder}/trees")
    return Manifest(leaves, nodes, subroots, _grow(subroots, f"{folder}/trees"))


def missing_nodes(positions: list[int], size: int) -> list[tuple[int, int]]:
    """``(level, position)`` of the fewest nodes that, with the given leaves, suffice to compute the root."""
    missing, level, known = [], 0, sorted(set(positions))
    while size > 1:
        have = set(known)
        missing += [(level, p ^ 1) for p in known if p ^ 1 not in have and p ^ 1 < size]
        known = sorted({p >> 1 for p in known})
        level, size = level + 1, (size + 1) // 2
    return missing


def _proofs(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``tree, id, digest, root, proof`` of numbered leaves.

    Leaves are taken in lots of neighbours. A lot names the nodes that it lacks, gets
    them all by one join, computes the nodes its leaves share once, and reads every
    leaf's proof off them.
    """
    def name_missing(lot: pa.Table) -> pa.Table:
        found = missing_nodes(lot["position"].to_pylist(), lot["size"][0].as_py())
        same = lambda name: pa.array([lot[name][0].as_py()] * len(found), lot[name].type)
        return pa.table({"tree": same("tree"), "lot": same("lot"), "level": pa.array([x for x, _ in found], pa.int32()),
                         "position": pa.array([x for _, x in found], pa.int64())})

    def expand(lot: pa.Table, fetched: pa.Table) -> pa.Table:
        size, positions = lot["size"][0].as_py() if len(lot) else 1, lot["position"].to_pylist()
        given: dict[int, dict[int, str]] = {}
        for level, position, digest in zip(*(fetched[c].to_pylist() for c in ("level", "position", "digest")), strict=True):
            given.setdefault(level, {})[position] = digest
        nodes, levels = dict(zip(positions, lot["digest"].to_pylist(), strict=True)), []
        while size > 1:
            nodes.update(given.get(len(levels), {}))
            levels.append(nodes)
            nodes = {p >> 1: _digest(nodes[p & ~1] + nodes.get(p | 1, "")) for p in nodes}
            size = (size + 1) // 2
        before, after = [], []
        for position in positions:
            for known in levels:
                beside = known.get(position ^ 1, "")
                before.append(beside if position & 1 else "")
                after.append("" if position & 1 else beside)
                position >>= 1
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(STEP))
        ends = pa.array(range(0, len(positions) * len(levels) + 1, len(levels)) if levels else [0] * (len(positions) + 1), pa.int32())
        return pa.table({"tree": lot["tree"], "id": lot["id"], "digest": lot["digest"],
                         "root": pa.array([nodes.get(0)] * len(positions), pa.string()), "proof": pa.ListArray.from_arrays(ends, steps)})

    leaves = leaves.withColumn("lot", F.shiftright("position", LEVELS))
    lacking = leaves.select("tree", "lot", "position", "size").groupBy("tree", "lot").applyInArrow(
        name_missing, "tree string, lot long, level int, position long")
    fetched = lacking.join(nodes, ["tree", "level", "position"])
    id_type = leaves.schema["id"].dataType.simpleString()
    return leaves.groupBy("tree", "lot").cogroup(fetched.groupBy("tree", "lot")).applyInArrow(
        expand, f"tree string, id {id_type}, digest string, root string, proof array<struct<before string, after string>>")


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """``id, leaf, subroot, root, proof`` of all rows of a manifest, or of some of its ``leaves``.

    Each step of a proof has the digests that stand before and after the one at hand;
    both are empty where a node is hashed alone.
    """
    upper = _proofs(manifest.subroots, manifest.upper_nodes).select(
        F.col("id").alias("tree"), F.col("root").alias("whole"), F.col("proof").alias("upper"))
    return _proofs(manifest.leaves if leaves is None else leaves, manifest.nodes).join(upper, "tree").select(
        "id", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("whole").alias("root"),
        F.concat("proof", "upper").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root to which a leaf's digest and a proof lead."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def verify(rows: DataFrame, proofs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
           id_column: str = "doc_id") -> DataFrame:
    """``proofs`` with the ``folded_root`` that each row of ``rows`` leads to now, and whether it is the manifest's.

    Rows are matched by id, null to null; where several share one, each is held against
    each of its proofs. Rows without a proof and proofs without a row are left out.
    """
    now = rows.select(F.col(id_column).alias("now_id"), row_digest(*columns).alias("now"))
    found = proofs.join(now, F.col("id").eqNullSafe(F.col("now_id")))
    return found.withColumn("folded_root", fold(F.col("now"), F.col("proof"))).withColumn(
        "verified", F.col("folded_root") == F.col("root")).drop("now_id", "now")
