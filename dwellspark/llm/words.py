"""Words as the text operators count them: runs of bytes other than ASCII white space."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPACE = re.compile(rb"[\x20\x09-\x0D]")
PIECE_BYTES = 1 << 20
_draw = np.random.default_rng(64)
LETTERS = _draw.integers(0, 2**64, 256, dtype=np.uint64)
LETTERS[[0x20, *range(0x09, 0x0E)]] = 0
PLACES = _draw.integers(0, 2**64, 4096, dtype=np.uint64) | np.uint64(1)
MIX = np.uint64(0xD6E8FEB86659FD93)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a NULL text counts as empty. ``bytes.split()`` gives its words."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def _hash_piece(text: np.ndarray) -> np.ndarray:
    letters = LETTERS[text]
    inside = letters != 0
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    # Each letter counts by its place in the word; the white space after a word adds nothing.
    place = np.arange(starts[0], len(text)) - np.repeat(starts, np.diff(np.append(starts, len(text))))
    sums = np.add.reduceat(letters[starts[0] :] * PLACES[place & 4095], starts - starts[0])
    return (sums ^ (sums >> np.uint64(32))) * MIX


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text, worked out in pieces of bounded size cut between words."""
    hashes, at = [np.zeros(0, dtype=np.uint64)], 0
    while at < len(text):
        gap = SPACE.search(text, at + PIECE_BYTES) if at + PIECE_BYTES < len(text) else None
        end = gap.start() if gap else len(text)
        hashes.append(_hash_piece(np.frombuffer(text, np.uint8, end - at, at)))
        at = end
    return np.concatenate(hashes)
