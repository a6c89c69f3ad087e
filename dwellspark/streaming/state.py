"""First sightings over all micro-batches of a stream, kept as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellspark.operators.clean import dedup
from dwellspark.streaming.sinks import batch_table, read_batch_table

_DIGEST = T.StructType([T.StructField("key_digest", T.BinaryType())])


def first_sightings(batch: DataFrame, batch_id: int, keys: list[str], order_col: str, path: str) -> DataFrame:
    """The batch's rows whose ``keys`` no earlier batch held, one per key: the one with the lowest ``order_col``.

    Keys compare with NULLs equal. The rows are written to the table ``path``
    and returned as read from there, so the table is the state: it survives
    restarts, and a replayed batch compares itself with the batches before it
    only and replaces its own earlier attempt. Copies inside the batch are
    reduced before the shuffle, so a very frequent key burdens no single task.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*keys)), 256))
    firsts = dedup(batch, order_col, keys).drop("n_copies").withColumn("key_digest", digest)
    earlier = read_batch_table(batch.sparkSession, path, _DIGEST).where(F.col("batch_id") < batch_id)
    batch_table(firsts.join(earlier, "key_digest", "left_anti"), path, batch_id)
    return batch.sparkSession.read.schema(firsts.schema).parquet(f"{path}/batch_id={batch_id}").drop("key_digest")
