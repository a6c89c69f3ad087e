"""Exact order statistics and top-k per group without gathering raw rows.

Rows are first reduced to one count per (group, value), map-side combined, so
a group holding a large share of the rows costs only its number of distinct
values. A running sum over those counts then locates the value at any rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_of_percent(percent: int, n: Column) -> Column:
    """``ceil(percent * n / 100)`` in exact integer arithmetic."""
    return F.call_function("div", F.lit(percent) * n + F.lit(99), F.lit(100))


def value_stats(df: DataFrame, group_cols: list[str], value_col: str, percents: dict[str, int]) -> DataFrame:
    """Per group: ``n``, ``min``, ``max``, ``sum`` and the values at percent ranks.

    For each ``name -> p`` the output column ``name`` is the value at rank
    ``ceil(p * n / 100)`` in ascending order (p = 50 is the lower median).
    NULL values are ignored. Groups compare NULL keys as equal.
    """
    values = df.where(F.col(value_col).isNotNull())
    counts = values.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy(*group_cols)
    running = by_group.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({"_cum": F.sum("_c").over(running), "_n": F.sum("_c").over(by_group)})
    aggs = [
        F.first("_n").alias("n"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
        F.sum(F.col(value_col) * F.col("_c")).alias("sum"),
    ]
    for name, p in percents.items():
        aggs.append(F.min(F.when(F.col("_cum") >= rank_of_percent(p, F.col("_n")), F.col(value_col))).alias(name))
    return ranked.groupBy(*group_cols).agg(*aggs)


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (ties broken by the order given).

    A ``row_number() <= k`` filter lets Spark apply a per-partition group limit
    before the shuffle, so each task sends at most k rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
