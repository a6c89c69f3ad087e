"""Frequent values in one pass with bounded memory per task.

Each task keeps a Misra-Gries summary of at most ``k`` counters. An Arrow
batch's exact value counts are merged in and the summary is cut back by
subtracting its ``(k+1)``-th largest counter (the mergeable form of the
algorithm), so a task holds ``k`` counters plus one batch whatever its input.
Every counter underestimates the true count by at most ``n_task / (k + 1)``;
summing the per-task summaries in a small shuffle keeps the total error
within ``n / (k + 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellspark.config import materialize


def _summarize(column: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        n = 0
        for batch in batches:
            values = batch[column]
            n += len(values)
            counters = counters.add(values.value_counts(), fill_value=0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"value": counters.index.astype(object), "count": counters.astype("int64").values})
        out["n"] = 0
        totals = pd.DataFrame({"value": [None], "count": [0], "n": [n]})
        yield pd.concat([out, totals], ignore_index=True)

    return run


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values of ``column`` holding at least ``support`` of all rows, with estimated counts.

    Every value with at least ``support * n`` rows is returned and none with
    fewer than ``(support - error) * n``; ``est_rows`` is at most ``error * n``
    below the true count. NULL values are not counted as a value.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    k = math.ceil(1 / error)
    schema = T.StructType(
        [
            T.StructField("value", df.schema[column].dataType),
            T.StructField("count", T.LongType()),
            T.StructField("n", T.LongType()),
        ]
    )
    # Written once, since the total and the counters both read the summaries.
    summaries = materialize(df.select(column).mapInPandas(_summarize(column, k), schema), "summaries")
    total = summaries.select(F.sum("n")).scalar()
    merged = summaries.where(F.col("value").isNotNull()).groupBy("value").agg(F.sum("count").alias("est_rows"))
    return merged.where(F.col("est_rows") >= F.lit(support - error) * total).withColumnRenamed("value", column)
