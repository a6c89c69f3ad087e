"""A bit filter of fixed size over 64-bit hashes, small enough for every task to hold.

It never loses a hash that went in. The more hashes it holds, the more others it
lets through, so it only spares work: whatever passes is joined exactly after it.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def bit_filter(hashes: DataFrame, column: str, size_bits: int = 24) -> Broadcast:
    """Broadcast a filter of ``2**size_bits`` bits over all hashes in a bigint column.

    At most one row for every 64 bits reaches the driver.
    """
    spot = F.shiftrightunsigned(column, 64 - size_bits)
    bits = F.expr("bit_or(shiftleft(1L, cast(spot & 63 as int)))").alias("bits")
    found = hashes.select(spot.alias("spot")).groupBy(F.shiftright("spot", 6).alias("at")).agg(bits).toPandas()
    words = np.zeros(1 << (size_bits - 6), dtype=np.int64)
    words[found["at"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return hashes.sparkSession.sparkContext.broadcast(words.view(np.uint64))


def passes(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned hashes may have gone into the filter."""
    spots = hashes >> np.uint64(64 - (len(words).bit_length() + 5))
    return (words[spots >> np.uint64(6)] >> (spots & np.uint64(63))) & np.uint64(1) == 1
