"""Passages that an earlier document already holds, found with sharded FM-indexes.

A passage is a window of ``window`` words. All windows that are equal share their
anchor, the run of ``ANCHOR_WORDS`` words with the smallest hash in them, so the
corpus is dealt into shards by anchor: a shard holds the stretches of text around
its anchors and never needs another shard. Equal stretches are one row, with the
smallest document that holds them, before any shard is built. A shard indexes its
stretches, streams them against the index and takes, for every window, the
smallest document among all places where backward search finds it. Of a stretch
that documents share, all but the first of them lose every word.

Anchors that stand in one document only can't lead to a repeat. They are left out
through a bit filter of fixed size, which spares most of the text the shuffle.

A shard has to fit in memory. Where more than ``SHARD_STRETCHES`` different
stretches share an anchor, each of their windows becomes a stretch with itself as
anchor, so no anchor brings more than that to a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.config import materialize
from dwellspark.llm.bitfilter import bit_filter, passes
from dwellspark.llm.decontaminate import run_hashes
from dwellspark.llm.fm_index import FMIndex
from dwellspark.llm.words import MIX, text_bytes, word_hashes

ANCHOR_WORDS = 5
FILTER_BITS = 27
SHARD_BYTES = 8_000_000
SHARD_STRETCHES = 50_000
STRETCH_WINDOWS = 64  # at most; only a text that repeats itself comes near
STEP = MIX
STEP_BACK = np.uint64(pow(int(STEP), -1, 1 << 64))


def _anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: the anchor's hash, the first window and the end of the last."""
    size = min(ANCHOR_WORDS, window)
    lowest = run_hashes(words, size)
    lowest = (lowest ^ (lowest >> np.uint64(31))) * MIX
    # The minimum over every window, by doubling the span that each value covers.
    span, wanted = 1, window - size + 1
    while span < wanted and len(lowest):
        step = min(span, wanted - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    if not len(lowest):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    firsts = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
    return lowest[firsts], firsts, np.append(firsts[1:], len(lowest)) + window - 1


def _document_anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_anchors(word_hashes(text), window)[0], return_counts=True) for text in text_bytes(batch.column(1))]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(x) for x, _ in found]))
            anchors = np.concatenate([np.zeros(0, np.uint64), *(x for x, _ in found)])
            counts = np.concatenate([np.zeros(0, np.int64), *(n for _, n in found)])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), pa.array(anchors.view(np.int64)), pa.array(counts)], ["doc_id", "anchor", "n"])

    return run


def _span_hashes(words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words from each ``first`` up to its ``end``, whatever stands before them."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(np.full(len(words), STEP)))))
    return (sums[end] - sums[first]) * np.cumprod(np.full(len(words), STEP_BACK))[first]


def _shared_stretches(text: bytes, window: int, repeated: np.ndarray, crowded: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Anchor, hash, first word and end of every stretch whose anchor may stand in several documents."""
    words = word_hashes(text)
    anchor, first, end = _anchors(words, window)
    kept = passes(repeated, anchor)
    anchor, first, end = anchor[kept], first[kept], end[kept]
    if not len(anchor):
        return anchor, anchor, first, end
    most = np.full(len(anchor), STRETCH_WINDOWS)
    if crowded is not None:
        most[passes(crowded, anchor)] = 1
    parts = -(-(end - first - window + 1) // most)
    if parts.max() > 1:
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        anchor, first, end, most = (np.repeat(x, parts) for x in (anchor, first, end, most))
        first = first + part * most
        end = np.minimum(first + most + window - 1, end)
    hashes = _span_hashes(words, first, end)
    return np.where(most == 1, hashes, anchor), hashes, first, end


def _stretch_places(window: int, repeated, crowded=None):
    """Where every shared stretch stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                found = [_shared_stretches(text, window, repeated.value, crowded and crowded.value) for text in text_bytes(batch.column(2))]
                rows = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
                anchor, hashes, first, end = (np.concatenate(x) for x in zip(*found))
                columns = [anchor.view(np.int64), hashes.view(np.int64), first.astype(np.int32), end.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, columns)], ["doc_id", "text_hash", "anchor", "stretch", "start", "end"]
                )

    return run


def _stretch_words(window: int, repeated, crowded=None):
    """The words of every shared stretch, once per text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows, anchors, stretches, texts = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], []
                for row, text in enumerate(text_bytes(batch.column(1))):
                    anchor, hashes, first, end = _shared_stretches(text, window, repeated.value, crowded and crowded.value)
                    if not len(anchor):
                        continue
                    _, once = np.unique(hashes, return_index=True)
                    words = text.split()
                    rows += [row] * len(once)
                    anchors.append(anchor[once])
                    stretches.append(hashes[once])
                    texts += [b" ".join(words[a:b]) for a, b in zip(first[once].tolist(), end[once].tolist())]
                columns = [pa.array(np.concatenate(x).view(np.int64)) for x in (stretches, anchors)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns, pa.array(texts, pa.binary())], ["doc_id", "stretch", "anchor", "words"])

    return run


def _first_documents(stretches: list[bytes], first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of each stretch, the smallest document that holds it; and where each stretch's windows begin.

    ``first`` is the smallest document that holds the whole stretch.
    """
    numbers: dict[bytes, int] = {}
    words, sizes = [], []
    for stretch in stretches:
        own = [numbers.setdefault(word, len(numbers) + 1) for word in stretch.split()]
        words += own
        words.append(0)
        sizes.append(len(own))
    words, sizes = np.array(words, dtype=np.int64), np.array(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    begins = np.cumsum(sizes + 1) - sizes - 1
    counts = sizes - window + 1
    offsets = np.cumsum(counts) - counts
    ends = np.arange(counts.sum()) + np.repeat(begins - offsets, counts) + window - 1
    documents = np.repeat(first, counts)
    index = FMIndex(words, window)
    run, low, high = index.search(words, ends, window)
    if len(run):
        ranges, which = np.unique(low, return_inverse=True)
        tops = np.zeros(len(ranges), dtype=np.int64)
        tops[which] = high
        held = np.append(first[owner[index.suffixes]], np.iinfo(np.int64).max)
        documents[run] = np.minimum.reduceat(held, np.stack((ranges, tops), axis=1).ravel())[::2][which]
    return documents, offsets


def _repeats(window: int):
    """For each stretch, its first document and the spans of words in it whose windows stand in a document with a smaller id."""

    def judge(shard: pa.Table) -> pa.RecordBatch:
        first = shard["doc_id"].to_numpy().astype(np.int64)
        documents, offsets = _first_documents(shard["words"].to_pylist(), first, window)
        counts = np.diff(np.append(offsets, len(documents)))
        row = np.repeat(np.arange(len(first)), counts)
        repeated = documents < first[row]
        row, start = row[repeated], (np.arange(len(documents)) - offsets[row])[repeated]
        # Windows that follow one another make one span.
        new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
        last = np.append(new[1:], len(row))[: len(new)] - 1
        spans = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (start[new], start[last] + window)], ["start", "end"])
        bounds = np.searchsorted(row[new], np.arange(len(first) + 1)).astype(np.int32)
        columns = [shard[name].combine_chunks() for name in ("doc_id", "stretch", "anchor")]
        return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(bounds), spans)], ["doc_id", "stretch", "anchor", "held"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch.column(2).to_numpy()
            # An anchor's stretches stay together; a shard closes at the first new anchor once it is full.
            if size >= SHARD_BYTES and (cuts := np.flatnonzero(anchors != held[-1].column(2)[-1].as_py())).size:
                held.append(batch.slice(0, int(cuts[0])))
                yield judge(pa.Table.from_batches(held))
                batch, held, size = batch.slice(int(cuts[0])), [], 0
            held.append(batch)
            size += batch.column(3).nbytes
        if held:
            yield judge(pa.Table.from_batches(held))

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, kept = [], [], []
        for text, spans in zip(text_bytes(batch.column(1)), batch.column(2)):
            words = text.split()
            gone = np.zeros(len(words) + 1, dtype=np.int64)
            if spans.is_valid:
                ends = spans.values
                np.add.at(gone, ends.field(0).to_numpy(), 1)
                np.add.at(gone, ends.field(1).to_numpy(), -1)
                free = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
                left = [words[i] for i in free.tolist()]
            else:
                left = words
            totals.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left))
        columns = [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word under a window of ``window`` words that a document with a smaller id also holds.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``
    and ``kept``, the remaining words joined by single spaces. Words are compared
    as they are, on the input: a passage removed from one document still counts as
    held by it. Ids are integers; rows with a NULL id lose nothing and count for no
    other. A NULL or empty text has no words, one shorter than the window keeps
    all. Rows that share an id are no repeats of each other. An empty table gives
    an empty result. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    numbered = texts.where("doc_id IS NOT NULL")
    anchors = numbered.select("doc_id", "text").mapInArrow(_document_anchors(window), "doc_id bigint, anchor bigint, n bigint")
    repeated = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.sum("n").alias("n")).where("a < b")
    repeated = materialize(repeated.select("anchor", "n"), "anchors")
    kind = "doc_id bigint, text_hash bigint, anchor bigint, stretch bigint, start int, end int"
    crowded = repeated.where(F.col("n") > SHARD_STRETCHES)
    if crowded.isEmpty():
        crowded = None
    else:
        # Only different stretches fill a shard, however often each of them stands in the corpus.
        different = numbered.mapInArrow(_stretch_places(window, bit_filter(crowded, "anchor", FILTER_BITS)), kind).select("anchor", "stretch").distinct()
        crowded = bit_filter(different.groupBy("anchor").count().where(F.col("count") > SHARD_STRETCHES), "anchor", FILTER_BITS)
    repeated = bit_filter(repeated, "anchor", FILTER_BITS)
    stretches = numbered.select("doc_id", "text").mapInArrow(_stretch_words(window, repeated, crowded), "doc_id bigint, stretch bigint, anchor bigint, words binary")
    stretches = stretches.groupBy("stretch", "anchor", "words").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "stretch", "anchor", "words")
    judged = (
        stretches.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_repeats(window), "doc_id bigint, stretch bigint, anchor bigint, held array<struct<start:int,end:int>>")
    )
    # The first document is part of the key, so a stretch in very many documents is spread over all tasks.
    places = numbered.mapInArrow(_stretch_places(window, repeated, crowded), kind).join(judged, ["doc_id", "stretch", "anchor"], "left")
    in_text = F.transform("held", lambda span: F.struct((span["start"] + F.col("start")).alias("start"), (span["end"] + F.col("start")).alias("end")))
    spans = places.select("doc_id", "text_hash", F.explode(F.coalesce(in_text, F.array(F.struct("start", "end")))).alias("span"))
    spans = spans.groupBy("doc_id", "text_hash").agg(F.collect_set("span").alias("spans"))
    found = texts.join(materialize(spans, "spans"), ["doc_id", "text_hash"], "left").select("doc_id", "text", "spans")
    return found.mapInArrow(_cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
