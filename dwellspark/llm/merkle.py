"""Merkle manifest of a dataset: one hash for all rows, and a proof for each of them.

Rows are leaves, ordered within their group; eight consecutive nodes at a time
become their parent, up to one root per group, and the groups' roots go on to a
single root in the same way. The tree is cut into blocks of up to 512 leaves,
each stored as one row whose nodes lie in Van Emde Boas order: a block is split
at half its height, the upper half is stored first and every subtree below it
follows as one run, again split at half height. A path from a leaf to the root
thus touches few runs of bytes, whatever the size of a page or cache line. The
block roots are the leaves of the next tier of blocks, so a billion rows take
four tiers, and no task holds more than one block's rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.config import materialize
from dwellspark.operators.places import place_in_groups

FANOUT = 8
BLOCK_LEVELS = 4  # of nodes, leaves included
BLOCK_LEAVES = FANOUT ** (BLOCK_LEVELS - 1)
DIGEST = 32  # bytes
PATH = "array<struct<left:string,right:string>>"
BLOCK = "tree string, block bigint, n int, of bigint, nodes binary"


def addresses(levels: int) -> list[np.ndarray]:
    """Where the nodes of a complete tree lie in Van Emde Boas order: one array per depth, from the root down."""
    if levels == 1:
        return [np.zeros(1, dtype=np.int64)]
    half = levels // 2
    upper, lower = addresses(half), addresses(levels - half)
    starts = sum(map(len, upper)) + sum(map(len, lower)) * np.arange(FANOUT**half)
    return upper + [(starts[:, None] + depth).ravel() for depth in lower]


ADDRESSES = {levels: addresses(levels) for levels in range(1, BLOCK_LEVELS + 1)}


def block_levels(n: int, of: int) -> int:
    """Levels of a block with ``n`` leaves: a tree that fits one block ends at its first single node, others fill the block's height."""
    if of > BLOCK_LEAVES:
        return BLOCK_LEVELS
    return next(levels for levels in ADDRESSES if FANOUT ** (levels - 1) >= n)


class Block:
    """The nodes of one aligned subtree, read and written by their address."""

    def __init__(self, nodes: np.ndarray, n: int, levels: int):
        self.nodes, self.levels, self.places = nodes, levels, ADDRESSES[levels]
        self.widths = [-(-n // FANOUT ** (levels - 1 - depth)) for depth in range(levels)]

    @classmethod
    def build(cls, leaves: list[bytes], of: int) -> Block:
        levels = block_levels(len(leaves), of)
        block = cls(np.zeros((sum(map(len, ADDRESSES[levels])), DIGEST), dtype=np.uint8), len(leaves), levels)
        block.nodes[block.places[-1][: len(leaves)]] = np.frombuffer(b"".join(leaves), np.uint8).reshape(-1, DIGEST)
        for depth in range(levels - 1, 0, -1):
            parents = b"".join(sha256(block.run(depth, i).encode()).digest() for i in range(block.widths[depth - 1]))
            block.nodes[block.places[depth - 1][: block.widths[depth - 1]]] = np.frombuffer(parents, np.uint8).reshape(-1, DIGEST)
        return block

    @classmethod
    def load(cls, nodes: bytes, n: int, of: int) -> Block:
        return cls(np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST), n, block_levels(n, of))

    def run(self, depth: int, parent: int) -> str:
        """The hex digests of a node's children, which lie at ``depth``."""
        return self.nodes[self.places[depth][parent * FANOUT : min((parent + 1) * FANOUT, self.widths[depth])]].tobytes().hex()

    def paths(self, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
        """For every leaf, its siblings to the left and right at each level from there to the root; ``above`` is the block root's own."""
        found = [above]
        for depth in range(1, self.levels):
            runs = [self.run(depth, parent) for parent in range(self.widths[depth - 1])]
            cuts = ((i // FANOUT, i % FANOUT * 2 * DIGEST) for i in range(self.widths[depth]))
            found = [[(runs[parent][:at], runs[parent][at + 2 * DIGEST :]), *found[parent]] for parent, at in cuts]
        return found


def fold(digest: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf's digest leads to along its siblings."""
    for left, right in path:
        digest = sha256(f"{left}{digest}{right}".encode()).hexdigest()
    return digest


def _build_blocks(leaves: DataFrame) -> DataFrame:
    """Blocks over leaves ``(tree, place, of, digest)``, a task's group being one block's leaves."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        of = table["of"][0].as_py()
        block = Block.build(table["digest"].to_pylist(), of)
        row = {"tree": key[0].as_py(), "block": key[1].as_py(), "n": len(table), "of": of, "nodes": block.nodes.tobytes()}
        return pa.Table.from_pylist([row], pa.schema([("tree", pa.string()), ("block", pa.int64()), ("n", pa.int32()), ("of", pa.int64()), ("nodes", pa.binary())]))

    placed = leaves.withColumn("block", F.floor(F.col("place") / BLOCK_LEAVES))
    return placed.groupBy("tree", "block").applyInArrow(run, BLOCK)


def _root() -> Column:
    return F.substring("nodes", 1, DIGEST).alias("digest")


def build_tiers(leaves: DataFrame) -> list[DataFrame]:
    """Tiers of blocks over ``(tree, place, of, digest)``; each tier's block roots are the next one's leaves."""
    tiers = []
    while not leaves.isEmpty():
        tiers.append(materialize(_build_blocks(leaves), "blocks"))
        unfinished = tiers[-1].where(F.col("of") > BLOCK_LEAVES)
        leaves = unfinished.select("tree", F.col("block").alias("place"), F.ceil(F.col("of") / BLOCK_LEAVES).alias("of"), _root())
    return tiers


def tree_roots(tiers: list[DataFrame], spark: SparkSession) -> DataFrame:
    """``(tree, digest)`` of every tree, which ends in the tier where one block holds it."""
    roots = spark.createDataFrame([], "tree string, digest binary")
    for blocks in tiers:
        roots = roots.unionByName(blocks.where(F.col("of") <= BLOCK_LEAVES).select("tree", _root()))
    return roots


def _leaf_paths(blocks: DataFrame) -> DataFrame:
    """``(tree, place, path)`` of every leaf of blocks that know their own ``path``."""
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("path", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block.load(row["nodes"], row["n"], row["of"])
                paths = block.paths([(step["left"], step["right"]) for step in row["path"]])
                found = [{"tree": row["tree"], "place": row["block"] * BLOCK_LEAVES + i, "path": [{"left": a, "right": b} for a, b in path]} for i, path in enumerate(paths)]
                yield pa.RecordBatch.from_pylist(found, schema)

    return blocks.select("tree", "block", "n", "of", "nodes", "path").mapInArrow(run, f"tree string, place bigint, path {PATH}")


def lowest_blocks(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The first tier's blocks with the ``path`` from each to the top, given that of each tree's root as ``(tree, path)``."""
    above = None
    for blocks in reversed(tiers):
        known = blocks.where(F.col("of") <= BLOCK_LEAVES).join(roots, "tree")
        if above is not None:
            rest = blocks.where(F.col("of") > BLOCK_LEAVES)
            known = known.unionByName(rest.join(above.withColumnRenamed("place", "block"), ["tree", "block"]))
        above = _leaf_paths(known)
    return known


@dataclass
class Manifest:
    """Leaves in their places, the tiers of blocks of all groups' trees, those of the tree over their roots, and its root."""

    leaves: DataFrame
    tiers: list[DataFrame]
    top_leaves: DataFrame
    top_tiers: list[DataFrame]
    root: str | None


def build_manifest(rows: DataFrame, leaf: Column, id_col: str, group_col: str, received: Column | None = None) -> Manifest:
    """Hash ``rows`` into one root: leaves ascend by ``id_col`` in each group, groups by the bytes of ``group_col``, NULL first.

    ``leaf`` is the row's digest in hex (see ``functions.digests.row_digest``). ``received`` may hold
    the digest of the row as it arrived elsewhere, for ``verify`` to judge; where it
    is NULL the row arrived as it was. Rows that share an id are ordered by digest,
    so equal tables have equal roots whatever the order of their rows. An empty
    table has no root. Other columns of ``rows`` are not read.
    """
    spark = rows.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    as_bytes = lambda digest: F.unhex(digest)
    received = F.lit(None).cast("string") if received is None else received
    found = materialize(rows.select(F.col(id_col).alias("id"), tree.alias("tree"), as_bytes(leaf).alias("digest"), as_bytes(received).alias("received")), "leaves")
    leaves = place_in_groups(found, "tree", ["id", "digest"])
    tiers = build_tiers(leaves.select("tree", "place", "of", "digest"))
    roots = tree_roots(tiers, spark).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    top_leaves = place_in_groups(roots, "tree", ["group"])
    top_tiers = build_tiers(top_leaves.select("tree", "place", "of", "digest"))
    root = tree_roots(top_tiers, spark).first()
    return Manifest(leaves, tiers, top_leaves, top_tiers, root["digest"].hex() if root else None)


def verify(manifest: Manifest) -> DataFrame:
    """Fold every row, as it was received, along the siblings of its leaf and compare the result with the root.

    Returns ``(id, leaf, subroot, root, proof_sha256, folded_root, verified)`` per
    row, digests in hex; ``subroot`` is the root of the row's group and
    ``proof_sha256`` hashes the siblings, level by level from the leaf up.
    """
    spark = manifest.leaves.sparkSession
    id_type = manifest.leaves.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    if manifest.root is None:
        return spark.createDataFrame([], schema)
    no_path = F.array().cast(PATH)
    top = _leaf_paths(lowest_blocks(manifest.top_tiers, spark.range(1).select(F.lit("").alias("tree"), no_path.alias("path"))))
    groups = manifest.top_leaves.join(top, ["tree", "place"]).select(F.col("group").alias("tree"), "path", "digest")
    blocks = lowest_blocks(manifest.tiers, groups.select("tree", "path")).join(groups.select("tree", F.col("digest").alias("subroot")), "tree")
    root = manifest.root

    def run(key: tuple, rows: pa.Table, blocks: pa.Table) -> pa.Table:
        stored = blocks.to_pylist()[0]
        paths = Block.load(stored["nodes"], stored["n"], stored["of"]).paths([(step["left"], step["right"]) for step in stored["path"]])
        digests = [digest.hex() for digest in rows["digest"].to_pylist()]
        arrived = [digest.hex() if digest else leaf for digest, leaf in zip(rows["received"].to_pylist(), digests)]
        paths = [paths[place % BLOCK_LEAVES] for place in rows["place"].to_pylist()]
        folded = [fold(digest, path) for digest, path in zip(arrived, paths)]
        proofs = [sha256("".join(left + right for left, right in path).encode()).hexdigest() for path in paths]
        same = lambda value: pa.array([value] * len(rows), pa.string())
        columns = [rows["id"], digests, same(stored["subroot"].hex()), same(root), proofs, folded, [x == root for x in folded]]
        return pa.table(columns, ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    rows = manifest.leaves.select("id", "tree", F.floor(F.col("place") / BLOCK_LEAVES).alias("block"), "place", "digest", "received")
    return rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(run, schema)
