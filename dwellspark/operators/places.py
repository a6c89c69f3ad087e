"""Places of rows in an order within their groups, whatever a group's size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellspark.config import materialize

ROW_BITS = 33  # monotonically_increasing_id() keeps a row's number within its partition in the lower bits


def place_in_groups(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each ``group`` in ``order``, and ``of``, the group's size.

    Rows are dealt to sorted ranges, so a group may span many tasks; each range
    then shifts its own row numbers by what the ranges before it hold. NULLs in
    ``order`` come first, and rows that tie take any order among themselves.
    ``group`` must not be NULL, and ``rows`` has no column ``at``, ``range``, ``place`` or ``of``.
    """
    ranges = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    numbered = materialize(ranges.withColumn("at", F.monotonically_increasing_id()), "places").withColumn("range", F.shiftright("at", ROW_BITS))
    parts = numbered.groupBy("range", group).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    # A group has at most one part per range here.
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("range")) - F.col("n")
    shifts = parts.select("range", group, (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("of"))
    return numbered.join(shifts, ["range", group]).select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "of")
