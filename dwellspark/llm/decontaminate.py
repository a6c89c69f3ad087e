"""Benchmark passages in documents, found by greedy string tiling.

A document is compared with a benchmark item only where they share a seed, a
run of ``min_match`` words. Tiles are then laid greedily: the longest run of
words that both still have free is marked in both, again and again, until no
run of ``min_match`` words is left. The share of the item's words under tiles
does not depend on the order of its passages, so a reordered item is caught.

The seeds of all items are first folded into a bit filter of fixed size, which
every task holds; it never loses a shared seed. Words outside the seeds it lets
through can't be part of a tile, so only short fragments of few documents are
shuffled to meet the benchmark, however large either table is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.config import materialize
from dwellspark.llm.bitfilter import bit_filter, passes
from dwellspark.llm.words import text_bytes, word_hashes

BASE = np.uint64(0x9E3779B97F4A7C15)
GAP = np.uint64(0)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` words."""
    runs = max(0, len(words) - length + 1)
    hashes = np.zeros(runs, dtype=np.uint64)
    for at in range(length):
        hashes = hashes * BASE + words[at : at + runs]
    return hashes


def _free_runs(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``length`` words that are all free."""
    taken = np.concatenate(([0], np.cumsum(~free)))
    starts = np.flatnonzero(taken[length:] == taken[:-length])
    return starts, run_hashes(words, length)[starts]


def tiled_words(item: np.ndarray, text: np.ndarray, min_match: int) -> int:
    """How many words of ``item`` greedy string tiling covers with runs of ``text``, each at least ``min_match`` long."""
    free_item, free_text = np.ones(len(item), dtype=bool), text != GAP
    longest = min(len(item), len(text))
    while longest >= min_match:
        # A shared run of some length holds shared runs of every shorter one, so the longest can be found by halving.
        low, high = min_match - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            ours, theirs = _free_runs(item, free_item, middle)[1], _free_runs(text, free_text, middle)[1]
            if np.isin(ours, theirs).any():
                low = middle
            else:
                high = middle - 1
        longest = low
        if longest < min_match:
            break
        places = defaultdict(list)
        for start, value in zip(*(x.tolist() for x in _free_runs(text, free_text, longest))):
            places[value].append(start)
        for start, value in zip(*(x.tolist() for x in _free_runs(item, free_item, longest))):
            if not free_item[start : start + longest].all():
                continue
            for place in places.get(value, ()):
                if free_text[place : place + longest].all():
                    free_item[start : start + longest] = free_text[place : place + longest] = False
                    break
    return int(len(item) - free_item.sum())


def _item_words(min_match: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(text.lower()) for text in text_bytes(batch.column(1))]
            parts = words, [run_hashes(w, min_match) for w in words]
            columns = [pa.array([x.view(np.int64) for x in part], pa.list_(pa.int64())) for part in parts]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["item_id", "words", "seeds"])

    return run


def _fragments(filter_, min_match: int):
    """Per document with any seed that passes the filter: its words under such seeds, with a gap between fragments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = filter_.value
        for batch in batches:
            rows, words, seeds = [], [], []
            for row, text in enumerate(text_bytes(batch.column(1))):
                own = word_hashes(text.lower())
                found = run_hashes(own, min_match)
                hits = np.flatnonzero(passes(bits, found))
                if len(hits):
                    covered = np.zeros(len(own) + 1, dtype=bool)
                    for at in range(min_match):
                        covered[hits + at] = True
                    kept = covered.copy()
                    kept[1:] |= covered[:-1]  # one gap word ends each fragment
                    rows.append(row)
                    words.append(np.where(covered, np.append(own, GAP), GAP)[kept].view(np.int64))
                    seeds.append(np.unique(found[hits]).view(np.int64))
            columns = [pa.array(x, pa.list_(pa.int64())) for x in (words, seeds)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], ["doc_id", "text_words", "text_seeds"])

    return run


def _tile(min_match: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(2), batch.column(3))
            tiled = [tiled_words(a.values.to_numpy().view(np.uint64), b.values.to_numpy().view(np.uint64), min_match) for a, b in pairs]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tiled, pa.int64())], ["doc_id", "item_id", "tiled_words"])

    return run


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item, whole or in rearranged passages.

    Returns one row per document row and item of which greedy string tiling
    covers at least ``min_coverage`` of the words: ``doc_id``, ``item_id``,
    ``item_words``, ``tiled_words`` and ``coverage``. Words are compared with
    ASCII letters lower-cased. NULL or empty texts and items of fewer than
    ``min_match`` words match nothing; repeated document rows are each
    returned, repeated items once; empty tables give an empty result. Other
    columns are not read.
    """
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_id_col].dataType.simpleString()
    items = materialize(
        benchmark.select(F.col(item_id_col), F.col(item_text_col))
        .distinct()
        .mapInArrow(_item_words(min_match), f"item_id {kinds[1]}, words array<bigint>, seeds array<bigint>")
        .where(F.size("seeds") > 0)
        .withColumn("item_row", F.monotonically_increasing_id()),
        "items",
    )
    filter_ = bit_filter(items.select(F.explode("seeds").alias("seed")), "seed")
    texts = materialize(
        docs.select(F.col(id_col), F.col(text_col))
        .mapInArrow(_fragments(filter_, min_match), f"doc_id {kinds[0]}, text_words array<bigint>, text_seeds array<bigint>")
        .withColumn("doc_row", F.monotonically_increasing_id()),
        "fragments",
    )
    item_seeds = items.select("item_row", F.size("words").alias("n"), F.explode("seeds").alias("seed"))
    shared = texts.select("doc_row", F.explode("text_seeds").alias("seed")).join(item_seeds, "seed")
    # Tiles hold one seed at least per ``min_match`` words, so fewer shared seeds can't reach the coverage.
    enough = shared.groupBy("doc_row", "item_row").agg(F.count(F.lit(1)).alias("seeds"), F.first("n").alias("n"))
    pairs = enough.where(F.col("seeds") * min_match >= F.col("n") * min_coverage).select("doc_row", "item_row")
    tiled = (
        pairs.join(items.select("item_row", "item_id", "words"), "item_row")
        .join(texts.select("doc_row", "doc_id", "text_words"), "doc_row")
        .select("doc_id", F.struct("item_id", F.size("words").alias("n")).alias("item"), "words", "text_words")
        .mapInArrow(_tile(min_match), f"doc_id {kinds[0]}, item_id struct<item_id:{kinds[1]},n:int>, tiled_words bigint")
    )
    return tiled.select(
        "doc_id",
        F.col("item_id.item_id").alias("item_id"),
        F.col("item_id.n").cast("bigint").alias("item_words"),
        "tiled_words",
        (F.col("tiled_words") / F.col("item_id.n")).alias("coverage"),
    ).where(F.col("coverage") >= min_coverage)
