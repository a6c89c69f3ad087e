"""Dense surrogate keys in source order without a single-partition sort.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id`` leaves gaps. Instead the ordering column is cut
into range buckets at approximate quantiles (one small aggregate), each bucket
is counted, the running sum of the counts (one row per bucket) gives each
bucket's offset, and a ``row_number`` inside each bucket finishes the id.
Buckets come from quantiles of the ordering column, so they hold about the
same number of rows whatever the value distribution.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellspark.config import materialize, shuffle_partitions
from dwellspark.operators.places import ROW_BITS

_QUANTILE_ACCURACY = 10_000


def range_buckets(df: DataFrame, order_col: str, n_buckets: int) -> DataFrame:
    """Add ``_bucket``: range buckets of ``order_col`` that keep its order."""
    as_double = df.withColumn("_order_d", F.col(order_col).cast("double"))
    cuts: list[float] = []
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        row = as_double.agg(F.percentile_approx("_order_d", probs, _QUANTILE_ACCURACY).alias("q")).first()
        cuts = sorted({float(v) for v in (row["q"] or []) if v is not None})
    if not cuts:
        return as_double.withColumn("_bucket", F.lit(0.0)).drop("_order_d")
    splits = [float("-inf"), *cuts, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_bucket", handleInvalid="keep")
    return bucketizer.transform(as_double).drop("_order_d")


def with_surrogate_key(
    df: DataFrame,
    id_col: str,
    order_col: str = "src_seq",
    start: int = 1,
    n_buckets: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ``order_col`` order.

    ``order_col`` should be unique. The input is read three times (quantiles,
    bucket counts, numbering), so pass a materialized frame.
    """
    n_buckets = n_buckets or shuffle_partitions(df.sparkSession)
    bucketed = range_buckets(df, order_col, n_buckets)
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket, so this single-partition window stays tiny.
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col))
    numbered = bucketed.join(F.broadcast(offsets), "_bucket").withColumn(
        id_col, (F.col("_offset") + local + F.lit(start - 1)).cast("bigint")
    )
    return numbered.drop("_bucket", "_offset")


def number_rows(df: DataFrame, id_col: str, order_col: str = "src_seq", start: int = 1) -> DataFrame:
    """``df`` with ``id_col`` numbering rows ``start, start+1, ...`` in ``order_col`` order, as a table written once.

    Rows are shuffled once, to sorted ranges, so this suits a ``df`` that isn't written
    out yet; ``with_surrogate_key`` numbers one that is.
    """
    ranges = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    rows = materialize(ranges.withColumn("_at", F.monotonically_increasing_id()), "numbered").withColumn("_range", F.shiftright("_at", ROW_BITS))
    parts = rows.groupBy("_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")
    # One row per range, as many as the shuffle has partitions.
    shifts = parts.select("_range", (before - F.col("_first") + F.lit(start)).alias("_shift"))
    return rows.join(F.broadcast(shifts), "_range").select(*df.columns, (F.col("_at") + F.col("_shift")).alias(id_col))


def number_distinct(
    df: DataFrame,
    cols: list[str],
    id_col: str,
    order_col: str = "src_seq",
    start: int = 1,
) -> DataFrame:
    """Distinct ``cols`` numbered from ``start`` by each group's lowest ``order_col``.

    NULLs group together. Returns ``id_col`` followed by ``cols``, as a table written once.
    """
    firsts = df.groupBy(*cols).agg(F.min(order_col).alias("_first"))
    return number_rows(firsts, id_col, "_first", start).select(id_col, *cols)
