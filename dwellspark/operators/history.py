"""Dated versions of things that are sighted again and again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellspark.config import materialize, shuffle_partitions
from dwellspark.operators.keys import range_buckets


def dated_versions(sightings: DataFrame, key: str, values: list[str], time_col: str, order_col: str) -> DataFrame:
    """One row per run of equal ``values`` in each key's sightings, taken by ``time_col``, then ``order_col``.

    Returns ``key``, ``version_no`` from 1, the values, ``valid_from``, ``valid_to``
    (NULL for the last version) and ``n_sightings``. NULL values are equal. The order
    in which rows arrive doesn't matter.

    A key may hold any share of the rows: they are cut into ranges of time, and equal
    neighbours become one stretch within each range. What crosses the border between
    two ranges is settled on one row per key and range, so no task sees all of a key.
    """
    same = lambda before, after: reduce(lambda a, b: a & b, (before[c].eqNullSafe(after[c]) for c in values))
    rows = materialize(sightings.select(key, time_col, order_col, F.struct(*values).alias("_values")), "sightings")
    rows = range_buckets(rows, time_col, shuffle_partitions(rows.sparkSession))
    # Cut runs of equal rows down to their first row; its number tells how long the run is.
    in_range = Window.partitionBy(key, "_bucket").orderBy(time_col, order_col)
    whole_range = Window.partitionBy(key, "_bucket")
    before = F.lag("_values").over(in_range)
    rows = rows.select("*", F.row_number().over(in_range).alias("_at"), F.count(F.lit(1)).over(whole_range).alias("_n"), before.alias("_before"))
    rows = rows.where(F.col("_before").isNull() | ~same(F.col("_before"), F.col("_values"))).drop("_before")
    stretches = rows.select(
        key,
        "_bucket",
        "_values",
        F.col(time_col).alias("_from"),
        F.lead(time_col).over(in_range).alias("_to"),
        F.row_number().over(in_range).alias("_no"),
        (F.coalesce(F.lead("_at").over(in_range), F.col("_n") + 1) - F.col("_at")).alias("_rows"),
    )
    stretches = materialize(stretches, "stretches")
    ranges = stretches.groupBy(key, "_bucket").agg(
        F.min_by("_values", "_no").alias("_first"),
        F.max_by("_values", "_no").alias("_last"),
        F.max("_no").alias("_stretches"),
        F.min(F.when(F.col("_no") == 1, F.col("_from"))).alias("_first_from"),
        F.min(F.when(F.col("_no") == 2, F.col("_from"))).alias("_second_from"),
    )
    by_range = Window.partitionBy(key).orderBy("_bucket")
    earlier, later = by_range.rowsBetween(Window.unboundedPreceding, -1), by_range.rowsBetween(1, Window.unboundedFollowing)
    ranges = ranges.withColumn("_left", F.lag("_last").over(by_range))
    ranges = ranges.withColumn("_goes_on", (F.col("_left").isNotNull() & same(F.col("_left"), F.col("_first"))).cast("int"))
    ranges = ranges.withColumn("_begins", F.when(F.col("_goes_on") == 1, F.col("_second_from")).otherwise(F.col("_first_from")))
    ranges = ranges.select(
        key,
        "_bucket",
        (F.coalesce(F.sum(F.col("_stretches") - F.col("_goes_on")).over(earlier), F.lit(0)) - F.col("_goes_on")).alias("_shift"),
        F.first("_begins", ignorenulls=True).over(later).alias("_next"),
    )
    # Stretches of one version carry the same values and the same end.
    numbered = stretches.join(ranges, [key, "_bucket"]).withColumn("version_no", (F.col("_no") + F.col("_shift")).cast("int"))
    versions = numbered.groupBy(key, "version_no", *(F.col("_values")[c].alias(c) for c in values)).agg(
        F.min("_from").alias("valid_from"), F.max(F.coalesce("_to", "_next")).alias("valid_to"), F.sum("_rows").alias("n_sightings")
    )
    return versions.select(key, "version_no", *values, "valid_from", "valid_to", "n_sightings")
