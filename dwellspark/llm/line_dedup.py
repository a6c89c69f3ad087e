"""Repeated and nearly repeated lines, found by a segment-partition edit join.

A line is removed when the same line, or one within ``max_edits`` character
edits, stands earlier in the corpus. A line cut into ``max_edits + 1`` segments
keeps one segment whole under that many edits, so near lines meet on a segment:
each line is indexed by its own segments and its length, and looks up, for every
length up to its own, the few substrings that could match there. Lines that meet
are verified with a banded bit-parallel edit distance.

Lines travel as hashes. Texts are fetched only for lines that met another one,
through a bit filter of fixed size. Lines that meet on one key are packed into
blocks of bounded size, and blocks are compared inside tasks. A line needs only
one earlier line near it to go, so a key shared by thousands of lines gives as
many results as it has lines, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.config import materialize
from dwellspark.llm.bitfilter import bit_filter, passes

SEEN_LINES = 500_000
BLOCK_CHARS = 100_000
MASK_CHARS = 512
BINS = 32  # of characters, for a quick bound on the distance of two lines
CHAR = 4  # bytes of a character in UTF-32


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether ``most`` insertions, deletions and replacements turn ``a`` into ``b``.

    ``reach[e]`` is a band of ``2 * most + 1`` diagonals as bits: a set bit says
    that the prefixes ending there are within ``e`` edits.
    """
    if abs(len(a) - len(b)) > most:
        return False
    places: dict[str, int] = {}
    band = (1 << (2 * most + 1)) - 1
    reach = [((1 << (e + 1)) - 1) << most & band for e in range(most + 1)]
    for at, char in enumerate(b):
        if at % MASK_CHARS == 0:  # masks of the next stretch of a only, so that they stay short whatever its length
            places.clear()
            for bit, other in enumerate(a[max(0, at - most) : at + MASK_CHARS + most], max(0, most - at)):
                places[other] = places.get(other, 0) | 1 << bit
        same = places.get(char, 0) >> at % MASK_CHARS & band
        above, new = 0, 0
        for e, now in enumerate(reach):
            new = now & same if not e else (now & same) | above | above >> 1 | new << 1 & band
            above, reach[e] = now, new
        if not new:
            return False
    return bool(reach[most] >> (len(a) - len(b) + most) & 1)


def segments(length: int, parts: int) -> list[tuple[int, int]]:
    """Start and size of the segments of a line of ``length``; their sizes differ by one at most."""
    cuts = [length * i // parts for i in range(parts + 1)]
    return [(start, end - start) for start, end in zip(cuts, cuts[1:])]


def key_spans(length: int, most: int) -> list[tuple[int, int, int, bool]]:
    """Substrings that can equal a segment of a line no longer than this one within ``most`` edits.

    Edits left of a segment move it by so many places at most, and those right of
    it have to make up the rest of the difference in length. The line's own
    segments are among them, marked by the last value.
    """
    spans = []
    for shorter in range(max(0, length - most), length + 1):
        gap = length - shorter
        for part, (start, size) in enumerate(segments(shorter, most + 1)):
            left, right = part, most - part
            first, last = max(start - left, start + gap - right, 0), min(start + left, start + gap + right, length - size)
            spans += [(part * 65_537 + shorter, at, size, shorter == length and at == start) for at in range(first, last + 1)]
    return spans


def _line_hash(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass"))


def _occurrences(min_chars: int):
    """``(doc, line_no, line)`` of every line long enough to take part, as a hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers, hashes = [], [], []
            for row, text in enumerate(batch.column(1)):
                for number, line in enumerate((text.as_py() or "").split("\n")):
                    if len(line) >= min_chars:
                        rows.append(row)
                        numbers.append(number)
                        hashes.append(_line_hash(line))
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(np.array(hashes, dtype=np.uint64).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "line_no", "line"])

    return run


def _keys(min_chars: int, most: int, wanted: Broadcast | None = None):
    """``(key, line, own)`` for every span of every line, or those whose key passes the filter.

    A task passes a line it has seen lately only once.
    """

    def pack(keys: list[int], own: list[bool], hashes: list[int], counts: list[int]) -> pa.RecordBatch:
        found = np.array(keys, dtype=np.uint64)
        lines = np.repeat(np.array(hashes, dtype=np.uint64), np.array(counts, dtype=np.int64))
        kept = passes(wanted.value, found) if wanted else np.ones(len(found), dtype=bool)
        columns = found[kept].view(np.int64), lines[kept].view(np.int64), np.array(own, dtype=bool)[kept]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "line", "own"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        known: dict[int, list[tuple[int, int, int, bool]]] = {}
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            keys, own, hashes, counts = [], [], [], []
            for text in batch.column(0):
                for line in (text.as_py() or "").split("\n"):
                    if len(line) < min_chars or (hash_ := _line_hash(line)) in seen:
                        continue
                    if len(seen) >= SEEN_LINES:
                        seen.clear()
                    seen.add(hash_)
                    if len(line) not in known:
                        if len(known) > 10_000:
                            known.clear()
                        known[len(line)] = key_spans(len(line), most)
                    wide = line.encode("utf-32-le", "surrogatepass")
                    spans = known[len(line)]
                    keys += [digest(wide[CHAR * start : CHAR * (start + size)], seed) for seed, start, size, _ in spans]
                    own += [span[3] for span in spans]
                    hashes.append(hash_)
                    counts.append(len(spans))
                if len(keys) > 500_000:
                    yield pack(keys, own, hashes, counts)
                    keys, own, hashes, counts = [], [], [], []
            yield pack(keys, own, hashes, counts)

    return run


def _texts(min_chars: int, wanted):
    """``(line, line_text)`` of the lines that pass the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            lines = [x for text in batch.column(0) for x in (text.as_py() or "").split("\n") if len(x) >= min_chars]
            hashes = np.fromiter(map(_line_hash, lines), dtype=np.uint64, count=len(lines))
            kept = []
            for at in np.flatnonzero(passes(wanted.value, hashes)).tolist():
                if (hash_ := int(hashes[at])) not in seen:
                    if len(seen) >= SEEN_LINES:
                        seen.clear()
                    seen.add(hash_)
                    kept.append(at)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[kept].view(np.int64)), pa.array([lines[i] for i in kept], pa.string())], ["line", "line_text"])

    return run


def _letter_counts(texts: list[str]) -> np.ndarray:
    """How many characters of each text fall into each of ``BINS`` bins; one edit changes two counts at most."""
    wide = (np.frombuffer(t.encode("utf-32-le", "surrogatepass"), dtype=np.uint32) % BINS for t in texts)
    return np.array([np.bincount(x, minlength=BINS) for x in wide])


def later_near_lines(looking: list[dict], own: list[dict], most: int) -> set[int]:
    """Places in the corpus of the lines of two blocks that have an earlier line within ``most`` edits in the other."""
    gone: set[int] = set()
    places = np.array([x["place"] for x in own])
    counts = _letter_counts([x["line_text"] for x in own])
    open_ = np.ones(len(own), dtype=bool)
    for line, letters in zip(looking, _letter_counts([x["line_text"] for x in looking])):
        place, text = line["place"], line["line_text"]
        near = np.abs(counts - letters).sum(axis=1) <= 2 * most
        if place not in gone and any(within_edits(own[i]["line_text"], text, most) for i in np.flatnonzero(near & (places < place))):
            gone.add(place)
            open_[places == place] = False
        for i in np.flatnonzero(near & open_ & (places > place)):
            if within_edits(own[i]["line_text"], text, most):
                gone.add(int(places[i]))
                open_[i] = False
    return gone


def _compare_blocks(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone: set[int] = set()
            for looking, own in zip(batch.column(0), batch.column(1)):
                gone |= later_near_lines(looking.as_py(), own.as_py(), most)
            yield pa.RecordBatch.from_arrays([pa.array(sorted(gone), pa.int64())], ["place"])

    return run


def later_lines(texts: DataFrame, firsts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """The hash, ``line``, of each line that has an earlier, different line within ``max_edits`` edits.

    ``firsts`` gives for each line its ``first`` occurrence, by which lines are ordered.
    """
    kind = "key bigint, line bigint, own boolean"
    per_key = texts.mapInArrow(_keys(min_chars, max_edits), kind).groupBy("key").agg(
        F.min("line").alias("low"), F.max("line").alias("high"), F.max("own").alias("own")
    )
    shared = materialize(per_key.where("own AND low <> high").select("key"), "shared_keys")
    met = texts.mapInArrow(_keys(min_chars, max_edits, bit_filter(shared, "key")), kind).groupBy("key", "line").agg(F.max("own").alias("own"))
    met = materialize(met.join(shared, "key", "left_semi"), "met")
    found = texts.mapInArrow(_texts(min_chars, bit_filter(met, "line")), "line bigint, line_text string").dropDuplicates(["line"])
    found = materialize(found.join(firsts, "line"), "lines")
    found = materialize(found.orderBy("first").select("line", "line_text", F.monotonically_increasing_id().alias("place")), "places")

    members = materialize(met.join(found, "line").select("key", "own", "place", "line_text"), "members")
    blocks = members.groupBy("key").agg(F.ceil(F.sum(F.length("line_text")) / BLOCK_CHARS).alias("blocks"))
    members = members.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("place"), F.col("blocks")))
    packed = F.collect_list(F.struct("place", "line_text"))
    own = members.where("own").groupBy("key", "block").agg(packed.alias("own_lines"))
    looking = members.groupBy("key", "blocks", "block").agg(packed.alias("lines"))
    looking = looking.select("key", "lines", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    later = looking.join(own, ["key", "block"]).select("lines", "own_lines").mapInArrow(_compare_blocks(max_edits), "place bigint")
    return found.join(later.distinct(), "place", "left_semi").select("line")


def dedup_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines that repeat an earlier line of the corpus, exactly or within ``max_edits`` character edits.

    Returns the columns of ``docs`` with the remaining lines as ``text_col``, plus
    ``n_lines`` and ``n_removed``; input columns with these two names, or named
    ``cut``, are left out. Earlier means a smaller id, or a higher place in the same text;
    NULL ids come first. Lines shorter than ``min_chars`` repeat for good reasons
    (headings, list marks, brackets) and always stay. A NULL text stays NULL with
    no lines; a text whose lines all go is empty. Rows equal in id and text count
    as one document. An empty table gives an empty result.
    """
    docs = docs.drop("n_lines", "n_removed", "cut")
    doc = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("doc")
    kind = docs.schema[id_col].dataType.simpleString()
    lines = materialize(
        docs.select(doc, text_col).mapInArrow(_occurrences(min_chars), f"doc struct<id:{kind},text:bigint>, line_no int, line bigint"), "occurrences"
    )
    firsts = materialize(lines.groupBy("line").agg(F.min(F.struct("doc", "line_no")).alias("first")), "firsts")
    later = later_lines(docs.select(text_col), firsts, max_edits, min_chars)
    # All but the first occurrences of lines without a near earlier one go. Matched by place, a line in very many documents stays spread.
    stay = firsts.join(later, "line", "left_anti").select("first.doc", "first.line_no")
    gone = lines.join(stay, ["doc", "line_no"], "left_anti").groupBy("doc").agg(F.collect_set("line_no").alias("gone"))
    gone = gone.select(F.struct("doc", "gone").alias("cut"))
    joined = docs.join(gone, doc == F.col("cut.doc"), "left")
    split = F.split(F.col(text_col), "\n")
    kept = F.filter(split, lambda line, at: ~F.array_contains("cut.gone", at))
    counts = {
        "n_lines": F.when(F.col(text_col).isNull(), 0).otherwise(F.size(split)),
        "n_removed": F.when(F.col("cut").isNull(), 0).otherwise(F.size("cut.gone")),
    }
    return joined.withColumns(counts).withColumn(text_col, F.when(F.col("cut").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))).drop("cut")
