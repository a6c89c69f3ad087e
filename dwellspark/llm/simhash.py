"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint holds, for each of 64 bits, the majority of that bit over the
hashes of a document's word shingles, so similar documents differ in few bits.

Documents whose fingerprints differ in at most ``max_bits`` bits are found
through a hierarchy of masked bit patterns. The 64 bits are cut into
``max_bits + 2`` blocks; two such fingerprints agree on two whole blocks at
least, so they share one of the top nodes, each of which is a pair of blocks
with its pattern. Below a top node, fingerprints stand in Gray order, where
neighbours share most bits, and are cut into leaves of bounded size. A leaf
keeps the bits that all its members share. Leaves of a top node whose shared
patterns already differ in too many bits are never compared; inside the others
the same pruning goes on level by level, adding up differences on the way down.

Only different fingerprints enter the index, range-partitioned by node and Gray
rank, so thousands of copies count once and a large node spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.config import materialize, shuffle_partitions
from dwellspark.llm.words import text_bytes
from dwellspark.operators.components import link_components

HASH_SEED = 42
LEAF_SIZE = 512
FAN_OUT = 8
ALL_BITS = np.uint64(2**64 - 1)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles, ASCII letters lower-cased, as an unsigned number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[start:end], HASH_SEED) for start, end in zip(starts.tolist(), ends[last:].tolist())),
        dtype=">u8",
        count=len(words) - last,
    )
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, simhash)`` per row of ``docs``; the fingerprint is stored as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "simhash"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"doc_id {kind}, simhash bigint")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each fingerprint in Gray-code order, where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def node_masks(max_bits: int) -> list[int]:
    """Bit masks of the top nodes: every pair of ``max_bits + 2`` blocks that together cover 64 bits."""
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _shared(value: np.ndarray, fixed: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per run of nodes, the bits that all of them fix to the same value, and those values."""
    differing = np.bitwise_or.reduceat(value, starts) ^ np.bitwise_and.reduceat(value, starts)
    common = np.bitwise_and.reduceat(fixed, starts) & ~differing
    return value[starts] & common, common


class GrayIndex:
    """Hierarchy of shared bit patterns over fingerprints in Gray order."""

    def __init__(self, prints: np.ndarray):
        self.levels = [(prints, np.full(len(prints), ALL_BITS))]
        while len(self.levels[-1][0]) > 1:
            value, fixed = self.levels[-1]
            self.levels.append(_shared(value, fixed, np.arange(0, len(value), FAN_OUT)))

    def search(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """``(query, member)`` positions of all pairs that differ in at most ``max_bits`` bits."""
        query = np.arange(len(queries))
        node = np.zeros(len(queries), dtype=np.int64)
        value, fixed = self.levels[-1]
        differences = np.bitwise_count((queries ^ value[0]) & fixed[0]).astype(np.int64)
        for (value, fixed), (_, above) in zip(self.levels[-2::-1], self.levels[:0:-1]):
            near = differences <= max_bits
            query, parent, differences = (np.repeat(x[near], FAN_OUT) for x in (query, node, differences))
            node = parent * FAN_OUT + np.tile(np.arange(FAN_OUT), near.sum())
            there = node < len(value)
            query, parent, node, differences = query[there], parent[there], node[there], differences[there]
            # Only the bits that this level fixes anew can add differences.
            differences = differences + np.bitwise_count((queries[query] ^ value[node]) & fixed[node] & ~above[parent])
        near = differences <= max_bits
        return query[near], node[near]


def _smallest_reachable(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` positions, the smallest position reachable over the links."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _enter_nodes(max_bits: int):
    """One row per fingerprint and top node: the node's number and pattern, and the Gray rank."""
    masks = np.array(node_masks(max_bits), dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            node = np.tile(np.arange(len(masks), dtype=np.int32), len(prints))
            pattern = (prints[:, None] & masks).ravel().view(np.int64)
            # Flipping the top bit makes signed order follow the rank.
            rank = np.repeat(gray_rank(prints) ^ np.uint64(1 << 63), len(masks)).view(np.int64)
            print_ = np.repeat(prints, len(masks)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node, pattern, rank, print_)], ["node", "pattern", "rank", "simhash"])

    return run


def _cut_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows sorted by node and Gray rank into leaves.

    A node with one fingerprint has nothing to link and gives no leaf, unless it
    stands at the end of a partition, where the next one may hold the rest.
    """
    names = ["node", "pattern", "first_rank", "value", "fixed", "members"]
    held = None
    first = True

    def leaves(node, pattern, rank, prints, keep_first, keep_last):
        new = np.flatnonzero(np.concatenate(([True], (node[1:] != node[:-1]) | (pattern[1:] != pattern[:-1]))))
        sizes = np.diff(np.append(new, len(node)))
        keep = sizes > 1
        keep[0] |= keep_first
        keep[-1] |= keep_last
        starts = np.concatenate([np.arange(a, a + n, LEAF_SIZE) for a, n in zip(new[keep], sizes[keep])] or [np.zeros(0, np.int64)])
        ends = np.concatenate([np.minimum(np.arange(a, a + n, LEAF_SIZE) + LEAF_SIZE, a + n) for a, n in zip(new[keep], sizes[keep])] or [np.zeros(0, np.int64)])
        shared = [np.bitwise_or.reduce(prints[a:b]) ^ np.bitwise_and.reduce(prints[a:b]) for a, b in zip(starts, ends)]
        fixed = ~np.array(shared, dtype=np.uint64)
        members = pa.array([prints[a:b].view(np.int64) for a, b in zip(starts, ends)], pa.list_(pa.int64()))
        value = prints[starts] & fixed
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (node[starts], pattern[starts], rank[starts], value.view(np.int64), fixed.view(np.int64))] + [members], names
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        node, pattern = columns[:2]
        # The last node may go on in the next batch; a full leaf of it can leave now.
        open_from = int(np.flatnonzero((node != node[-1]) | (pattern != pattern[-1]))[-1]) + 1 if (node[0], pattern[0]) != (node[-1], pattern[-1]) else 0
        cut = open_from + (len(node) - open_from - 1) // LEAF_SIZE * LEAF_SIZE
        if cut:
            done = [x[:cut] for x in columns]
            yield leaves(*done[:3], done[3].view(np.uint64), first, cut > open_from)
            first = cut > open_from
        held = [x[cut:] for x in columns]
    if held is not None:
        yield leaves(*held[:3], held[3].view(np.uint64), True, True)


def _link_leaves(max_bits: int):
    """Link the fingerprints of two leaves; each gets one link to the smallest it reaches, not one per pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), dtype=np.uint64)]
            for one, other in zip(batch.column(0), batch.column(1)):
                left = one.values.to_numpy().view(np.uint64)
                right = other.values.to_numpy().view(np.uint64)
                query, member = GrayIndex(right).search(left, max_bits)
                both = np.concatenate((left, right))
                reach = _smallest_reachable(query, member + len(left), len(both))
                linked = both != both[reach]
                found.append(np.stack((both[linked], both[reach][linked])))
            pairs = np.concatenate(found, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return run


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints of column ``simhash`` differing in at most ``max_bits`` bits.

    The links connect the same fingerprints as all such pairs would, without listing every pair.
    """
    parts = shuffle_partitions(prints.sparkSession)
    nodes = prints.select("simhash").distinct().mapInArrow(_enter_nodes(max_bits), "node int, pattern bigint, rank bigint, simhash bigint")
    leaves = materialize(
        nodes.repartitionByRange(parts, "node", "pattern", "rank")
        .sortWithinPartitions("node", "pattern", "rank")
        .mapInArrow(_cut_leaves, "node int, pattern bigint, first_rank bigint, value bigint, fixed bigint, members array<bigint>"),
        "leaves",
    )
    a, b = leaves.alias("a"), leaves.alias("b")
    apart = F.expr("bit_count((a.value ^ b.value) & a.fixed & b.fixed)")
    together = (
        (F.col("a.node") == F.col("b.node"))
        & (F.col("a.pattern") == F.col("b.pattern"))
        & (F.col("a.first_rank") <= F.col("b.first_rank"))
        & (apart <= max_bits)
    )
    pairs = a.join(b, together).select(F.col("a.members").alias("left"), F.col("b.members").alias("right"))
    return pairs.mapInArrow(_link_leaves(max_bits), "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked at ``max_bits`` or fewer differing bits.

    Returns one row per input row: ``doc_id``, ``simhash`` (signed 64-bit),
    ``group_simhash`` (the same for all rows of a group) and ``component_id``,
    the group's smallest doc_id. NULL and blank texts have fingerprint 0 and are
    linked like any other; repeated rows share a group; a NULL doc_id is
    returned but never chosen as ``component_id`` while the group has another.
    An empty table gives an empty result. Other columns are not read.
    """
    rows = materialize(fingerprints(docs, shingle_words, id_col, text_col), "simhash")
    groups = link_components(near_links(rows, max_bits), "a", "b").select(
        F.col("node").alias("simhash"), F.col("component").alias("group_simhash")
    )
    firsts = rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")).join(groups, "simhash", "left")
    firsts = materialize(firsts.withColumn("group_simhash", F.coalesce("group_simhash", "simhash")), "firsts")
    members = firsts.join(firsts.groupBy("group_simhash").agg(F.min("first_id").alias("component_id")), "group_simhash")
    return rows.join(members, "simhash").select("doc_id", "simhash", "group_simhash", "component_id")
