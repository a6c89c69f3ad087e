"""Bounded samples of labelled rows to train the text classifiers on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.config import materialize


def draw_labelled(rows: DataFrame, text_col: str, label_col: str, n_rows: int) -> DataFrame:
    """About ``n_rows`` different rows ``(text, label)`` with a text and a label, drawn by hash.

    Copies count once, so a text with very many of them does not swell the sample.
    """
    labelled = rows.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    fraction = min(1.0, n_rows / max(1, labelled.select(F.xxhash64("text"), "label").distinct().count()))
    return labelled.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1_000_000)) < fraction * 1_000_000).distinct()


def labelled_sample(rows: DataFrame, text_col: str, label_col: str, n_rows: int, n_chars: int) -> pd.DataFrame:
    """About ``n_rows`` different rows ``(text, label)`` with a text and a label, drawn by hash, in a fixed order.

    Of a text longer than ``n_chars`` a piece of that length from a place drawn
    by hash is taken, so what reaches the driver is bounded.
    """
    place = F.pmod(F.xxhash64("text", F.lit(2)), F.greatest(F.length("text") - n_chars, F.lit(0)) + 1) + 1
    sample = draw_labelled(rows, text_col, label_col, n_rows).select(F.substr("text", place.cast("int"), F.lit(n_chars)).alias("text"), "label")
    return sample.toPandas().sort_values(["text", "label"], ignore_index=True)


def draw_documents(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, n_rows: int, least_share: float = 0.1) -> DataFrame:
    """About ``n_rows`` different rows ``(text, label)`` of documents that ``labels`` has a label for, drawn by hash.

    A label held by less than ``least_share`` of the documents is drawn up to that
    share of ``n_rows``, so a rare one is still learned in a large table. Documents
    meet their labels as ids and text hashes; only the drawn texts are fetched.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    # One document stands for all copies of a text.
    keys = materialize(texts.select("id", "text_hash").join(known, "id").groupBy("text_hash", "label").agg(F.min("id").alias("id")), "labelled_texts")
    counts = keys.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    wanted = counts.select("label", (F.greatest(F.lit(least_share), F.col("n") / F.lit(max(1, keys.count()))) * n_rows / F.col("n")).alias("fraction"))
    drawn = keys.join(wanted, "label").where(F.pmod(F.xxhash64("text_hash", F.lit(1)), F.lit(1_000_000)) < F.col("fraction") * 1_000_000)
    # No more than n_rows and the rare labels' share, so the drawn keys may go to every task.
    return texts.join(F.broadcast(drawn.select("id", "text_hash", "label")), ["id", "text_hash"]).select("text", "label").distinct()
