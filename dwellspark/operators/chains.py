"""Positions along chains of links, found in a number of joins that grows with the logarithm of their length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.config import materialize


def chain_steps(links: DataFrame, starts: DataFrame) -> DataFrame:
    """``(node, step)`` of every node that following ``links`` from ``starts`` reaches, each at its first visit.

    ``links`` maps each ``node`` to one ``next`` at most, and no two of ``starts``
    (column ``node``) reach a common node. A walk ends at a node without a link or
    when it comes back to a node it has seen.

    By pointer doubling: once every node knows the node 2^k steps on, the nodes
    reached in fewer than 2^k steps give those reached in fewer than 2^(k+1).
    """
    reached = materialize(starts.select("node", F.lit(0).cast("bigint").alias("step")), "reached")
    jumps, length = materialize(links.select("node", "next"), "jumps"), 1
    while True:
        further = reached.join(jumps, "node").select(F.col("next").alias("node"), (F.col("step") + length).alias("step"))
        new = materialize(further.groupBy("node").agg(F.min("step").alias("step")).join(reached, "node", "left_anti"), "further")
        if new.isEmpty():
            return reached
        reached = materialize(reached.unionByName(new), "reached")
        after = jumps.select(F.col("node").alias("next"), F.col("next").alias("_after"))
        jumps, length = materialize(jumps.join(after, "next").select("node", F.col("_after").alias("next")), "jumps"), 2 * length
