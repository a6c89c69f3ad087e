"""Packing of tokenized documents into as few training sequences as can be.

Spark tokenizes the documents, cuts those longer than a sequence into pieces and
counts the pieces of each length. That histogram, never longer than a sequence,
is all that decides a packing: it is solved once as a list of fillings, each with
the number of sequences that repeat it, and Spark deals the pieces of each
length to the places the fillings hold for them.

The fillings come from bin completion. The largest piece left opens a sequence,
the undominated ways to fill the rest are tried in order of waste, and a branch
ends when its waste alone rules out beating the best packing known, which at first
is the best-fit decreasing one. The search ends once a lower bound is met.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.llm.words import text_bytes
from dwellspark.operators.places import place_in_groups

# A letter before other ASCII characters always ends a token; an apostrophe may begin a contraction.
LETTERS_THEN_SIGNS = re.compile(rb"(.*[a-z])([^a-z'\x00-\x20\x7f-\xff]+)", re.S)
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 64
BATCH_BYTES = 32 << 20

# How many sequences are filled alike, and with which lengths, each how many times.
Filling = tuple[int, list[tuple[int, int]]]


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, remembered up to a bounded size.

    This suits tokenizers that lower-case, drop white space, never join tokens
    across it and keep a run of letters whole until its pairs are merged: the ids of
    a text are then those of its words, and plain words go to the model directly.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        low = word if b"<|" in word else word.lower()  # special tokens keep their case
        parts = LETTERS_THEN_SIGNS.fullmatch(low) if b"<|" not in word else None
        if low != word:
            ids = self[low]
        elif parts:
            ids = self[parts[1]] + self[parts[2]]
        elif word.isalpha():  # ASCII letters only
            ids = np.array([token.id for token in self.model.tokenize(word.decode())], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids


_word_ids: dict[str, WordIds] = {}  # outlives a task, as its worker process does


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, piece, start, length, ids)``: the token ids of each text and ``end_id``, cut after every ``capacity`` ids.

    ``ids`` holds little-endian 32-bit numbers. Whole texts are read; a NULL, empty
    or blank one has ``end_id`` alone. Rows are taken one by one, so repeated ids or
    texts each give their pieces; other columns are not read. The tokenizer's file
    must be at ``tokenizer_path`` on every executor; see ``WordIds`` for which kind it may be.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "piece", "start", "length", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _word_ids:
            _word_ids[tokenizer_path] = WordIds(tokenizer_path)
        words = _word_ids[tokenizer_path]

        def pack(owners: list[int], pieces: list[int], ids: list[bytes]) -> pa.RecordBatch:
            numbers = np.array(pieces, dtype=np.int32)
            lengths = pa.array([len(part) // 4 for part in ids], pa.int64())
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(numbers), pa.array(numbers.astype(np.int64) * capacity), lengths, pa.array(ids, pa.binary())], names
            )

        for batch in batches:
            owners, pieces, ids, size = [], [], [], 0
            for row, text in enumerate(text_bytes(batch.column(1))):
                whole = b"".join([*map(words.__getitem__, text.split()), end])
                for piece, at in enumerate(range(0, len(whole), 4 * capacity)):
                    owners.append(row)
                    pieces.append(piece)
                    ids.append(whole[at : at + 4 * capacity])
                size += len(whole)
                if size > BATCH_BYTES:
                    yield pack(owners, pieces, ids)
                    owners, pieces, ids, size = [], [], [], 0
            yield pack(owners, pieces, ids)

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids binary")


def n_bins(fillings: list[Filling]) -> int:
    return sum(n for n, _ in fillings)


def least_bins(counts: dict[int, int], capacity: int) -> int:
    """A number of bins no packing can beat.

    For each size k up to half a bin, items above ``capacity - k`` fill a bin alone as
    far as items of k or more go, the others above half a bin need one each, and what
    of the smaller ones doesn't fit beside those needs more.
    """
    sizes = np.zeros(capacity + 1, dtype=object)
    for length, n in counts.items():
        sizes[length] = n
    number, volume = np.cumsum(sizes), np.cumsum(sizes * np.arange(capacity + 1))
    half = capacity // 2
    bound = -(-volume[-1] // capacity)
    for k in range(1, half + 1):
        alone = number[-1] - number[capacity - k]
        beside = number[capacity - k] - number[half]
        rest = volume[capacity - k] - volume[k - 1]
        bound = max(bound, alone + beside + max(0, -(-(rest - beside * capacity) // capacity)))
    return int(bound)


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Best-fit decreasing on a histogram: equal items go to equally filled bins in one step."""
    spaces: list[int] = []
    filled: dict[int, list[Filling]] = {}

    def put(space: int, n: int, items: list[tuple[int, int]]) -> None:
        if n:
            if space not in filled:
                insort(spaces, space)
            filled.setdefault(space, []).append((n, items))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(spaces, length)
            space = spaces[at] if at < len(spaces) else capacity
            n, items = filled[space].pop() if at < len(spaces) else (left, [])
            if at < len(spaces) and not filled[space]:
                del filled[space], spaces[at]
            each = min(space // length, left)  # the fullest bin stays the fullest, so it takes all it can
            full = min(n, left // each)
            put(space - each * length, full, [*items, (length, each)])
            left -= full * each
            if at < len(spaces) or items:
                put(space, n - full, items)
    return [filling for space in spaces for filling in filled[space]]


def undominated_fillings(counts: dict[int, int], lengths: list[int], space: int, steps: int = 400) -> list[tuple[int, tuple[int, ...]]]:
    """``(waste, lengths)`` of the ways to fill ``space``, least waste first, large items first among equals.

    A filling is left out if an item at hand could take the place of nothing, of
    one item or of two in it without going over: what it would free packs at least
    as well elsewhere. ``steps`` bounds the search; its first filling is the greedy one.
    """
    found: list[tuple[int, tuple[int, ...]]] = []

    def better_item(used: Counter, low: int, high: int) -> bool:
        return any(counts[x] > used[x] for x in lengths[bisect_left(lengths, low) : bisect_right(lengths, high)])

    def dominated(items: tuple[int, ...], waste: int) -> bool:
        used, kinds = Counter(items), sorted(set(items))
        if better_item(used, 1, waste) or any(better_item(used, x + 1, x + waste) for x in kinds):
            return True
        pairs = {x + y for i, x in enumerate(kinds) for y in kinds[i:] if x != y or used[x] > 1}
        return any(better_item(used, total, total + waste) for total in pairs)

    stack: list[tuple[int, int, tuple[int, ...]]] = [(space, bisect_right(lengths, space) - 1, ())]
    while stack and steps and len(found) < 8:
        steps -= 1
        left, at, items = stack.pop()
        while at >= 0 and (lengths[at] > left or counts[lengths[at]] <= items.count(lengths[at])):
            at = min(at - 1, bisect_right(lengths, left) - 1)
        if at < 0:
            if not dominated(items, left):
                found.append((left, items))
            continue
        stack.append((left, at - 1, items))  # without this length, later
        stack.append((left - lengths[at], at, (*items, lengths[at])))
    return sorted(found, key=lambda filling: filling[0])


def fill_bins(counts: dict[int, int], capacity: int, max_branches: int = 20_000) -> list[Filling]:
    """Fillings that hold every item of a histogram of lengths in few bins.

    The result is the fewest possible wherever it meets ``least_bins`` or the search
    ends within ``max_branches``; otherwise it is the best found by then, at worst best fit.
    """
    best, bound = best_fit(counts, capacity), least_bins(counts, capacity)
    counts, fewest = dict(counts), n_bins(best)
    volume = sum(length * n for length, n in counts.items())
    lengths = sorted(counts)
    chosen: list[Filling] = []
    used = waste = 0
    # Per open branch: its largest item and the fillings still to be tried.
    branches: list[tuple[int, list[tuple[int, tuple[int, ...]]]]] = []
    deeper = True
    while max_branches and fewest > bound:
        max_branches -= 1
        spare = (fewest - 1) * capacity - volume  # what a better packing may waste
        if deeper:
            if not lengths:
                best, fewest, deeper = list(chosen), used, False  # no branch goes on that can't beat the best
                continue
            fillings = undominated_fillings({**counts, lengths[-1]: counts[lengths[-1]] - 1}, lengths, capacity - lengths[-1])
            branches.append((lengths[-1], fillings[::-1]))
        elif not chosen:
            break
        else:
            n, items = chosen.pop()
            used -= n
            waste -= n * (capacity - sum(length * times for length, times in items))
            for length, times in items:
                if length not in counts or not counts[length]:
                    insort(lengths, length)
                counts[length] = counts.get(length, 0) + n * times
        if not branches:
            break
        largest, fillings = branches[-1]
        deeper = bool(fillings) and waste + fillings[-1][0] <= spare
        if not deeper:
            branches.pop()
            continue
        lost, rest = fillings.pop()
        items = sorted(Counter((largest, *rest)).items(), reverse=True)
        n = min(counts[length] // times for length, times in items)
        n = max(1, n - 1)  # the last one may take other items
        n = min(n, (spare - waste) // lost) if lost else n
        for length, times in items:
            counts[length] -= n * times
            if not counts[length]:
                lengths.remove(length)
        chosen.append((n, items))
        used, waste = used + n, waste + n * lost
    return best


def pack_pieces(pieces: DataFrame, capacity: int = 4096, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, in few sequences of at most ``capacity``.

    Only the column ``length`` (1 to ``capacity``) decides; within a length, pieces
    take their places in ``order``, so equal tables are packed alike. ``pieces`` should be
    written out, as it is read three times. An empty table gives an empty result.
    """
    histogram = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Rows of the plan: length, first place it holds, first sequence, first offset, items per sequence.
    plan, taken, sequence = [], Counter(), 0
    for n, items in fill_bins(histogram, capacity):
        offset = 0
        for length, times in items:
            plan.append((length, taken[length], sequence, offset, times))
            taken[length] += n * times
            offset += length * times
        sequence += n
    length, first, sequences, offsets, times = np.array(sorted(plan), dtype=np.int64).reshape(-1, 5).T
    names = pieces.columns
    shared = pieces.sparkSession.sparkContext.broadcast((length << 48 | first, first, sequences, offsets, times))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, first, sequences, offsets, times = shared.value
        for batch in batches:
            lengths, places = batch.column("length").to_numpy(), batch.column("place").to_numpy()
            row = np.searchsorted(keys, lengths << 48 | places, side="right") - 1
            nth = places - first[row]
            columns = [*(batch.column(name) for name in names), pa.array(sequences[row] + nth // times[row]), pa.array(offsets[row] + nth % times[row] * lengths)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    placed = place_in_groups(pieces, "length", list(order))
    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return placed.mapInArrow(run, f"{kinds}, sequence_id bigint, offset bigint")


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, length, ids)``: the token ids of every sequence, from packed pieces that kept their ``ids``."""
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"))
