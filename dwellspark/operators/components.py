"""Connected components of large graphs by alternating star contractions.

Links are rewritten until every component is a star around its smallest node.
A large-star step hangs each node's larger neighbours on its smallest
neighbour; a small-star step does the same with its smaller neighbours. Both
keep components as they are and shorten paths geometrically, so a chain of a
thousand links settles in about ten rounds. Each step is one aggregation,
combined map-side, and one join, so a node with a large share of the links is
reduced in every task before the shuffle. Links are written to the checkpoint
folder every round to keep the plan short.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellspark.config import remove_scratch, write_scratch


def _to_smallest(links: DataFrame, keep: Column) -> DataFrame:
    """Links ``(v, smallest of u's neighbourhood)`` for the neighbours ``v`` of ``u`` that ``keep`` selects."""
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return links.where(keep).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def spanning_links(links: DataFrame, most_nodes: int = 1_000_000) -> DataFrame:
    """Fewer links ``(u, v)`` that join the same nodes: in each task one that closes a circle is left out.

    Where tasks hold whole groups of nodes, links among them then grow with the nodes, not with
    their square. Self links stay. A task forgets what it joined after ``most_nodes`` nodes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict = {}

        def top(node):
            while (up := above.setdefault(node, node)) != node:
                above[node] = node = above[up]
            return node

        for batch in batches:
            keep = []
            for u, v in zip(batch.column("u").to_pylist(), batch.column("v").to_pylist()):
                a, b = top(u), top(v)
                above[a] = b
                keep.append(a != b or u == v)
            yield batch.filter(pa.array(keep, pa.bool_()))
            if len(above) > most_nodes:
                above.clear()

    return links.select("u", "v").mapInArrow(run, links.select("u", "v").schema)


def link_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an undirected link table.

    ``component`` is the smallest node that can be reached, the node itself
    included. Links with a NULL end are ignored, repeated and self links are
    allowed. Node order is the column type's order (code points for strings).
    """
    links = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    spark = links.sparkSession
    path = write_scratch(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    seen = None
    while True:
        links = spark.read.parquet(path)
        # The order of the links doesn't matter, so a sum of hashes tells whether they changed.
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
        both = links.where("u <> v").unionByName(links.where("u <> v").select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, F.col("v") > F.col("u")).unionByName(links.where("u = v"))
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        roots = down.groupBy("u").agg(F.min("v").alias("v"))
        small = _to_smallest(down, F.col("v") < F.col("u")).unionByName(roots)
        done, path = path, write_scratch(small.distinct(), "links")
        remove_scratch(spark, done)
    ends = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), "v"))
    return ends.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def connected_components(edges: DataFrame, node: str, group: str) -> DataFrame:
    """``(node, component)`` of nodes joined through shared groups, such as links with an identical title.

    ``edges`` holds one row per (node, group) membership; duplicates are
    allowed. Every node is linked to its group's smallest node, so a group adds
    as many links as it has nodes.
    """
    smallest = edges.groupBy(group).agg(F.min(node).alias("_smallest"))
    links = edges.join(smallest, group).select(node, "_smallest")
    return link_components(links, node, "_smallest").withColumnRenamed("node", node)


def component_sizes(components: DataFrame, node: str) -> DataFrame:
    """Adds ``component_size``: the number of nodes sharing each node's component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select(node, "component", "component_size")
