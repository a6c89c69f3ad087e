"""A compressed full-text index over word numbers: a wavelet matrix of the Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Rank queries over a sequence of small numbers, one bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for digit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> digit & 1).astype(bool)
            bits = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, dtype=bool)), bitorder="little").view("<u8")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))
            self.levels.append((digit, bits, before, len(ones) - int(before[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        self.starts = self._follow(np.arange(n_symbols), np.zeros(n_symbols, dtype=np.int64))

    def _follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for digit, bits, before, zeros in self.levels:
            block = at >> 6
            ones = before[block] + np.bitwise_count(bits[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbols >> digit & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place ``at``."""
        return self._follow(symbols, at) - self.starts[symbols]


def sort_suffixes(words: np.ndarray, depth: int) -> np.ndarray:
    """Start of every suffix in the order of its first ``depth`` words or more, by doubling sorted prefixes."""
    order, known = words, 1
    while known < depth:
        following = np.append(order[known:], np.zeros(min(known, len(order)), dtype=np.int64))
        order = np.unique(order.astype(np.int64) * (int(following.max()) + 1) + following, return_inverse=True)[1]
        known *= 2
    return np.argsort(order, kind="stable")


class FMIndex:
    """Finds runs of up to ``depth`` words by backward search; word 0 separates texts and is never searched."""

    def __init__(self, words: np.ndarray, depth: int):
        self.suffixes = sort_suffixes(words, depth)
        n_words = int(words.max()) + 1
        self.below = np.concatenate(([0], np.cumsum(np.bincount(words, minlength=n_words))))
        self.matrix = WaveletMatrix(words[self.suffixes - 1], n_words)

    def search(self, words: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of the runs of ``words`` that end at ``ends``, cut off at ``length``.

        Extends all runs by one word at a time, backwards. Returns the runs whose
        match reaches ``length`` at two places or more, as positions in ``ends``,
        and the range of suffixes that start with each; others leave early.
        """
        run = np.arange(len(ends))
        last = words[ends]
        low, high = self.below[last], self.below[last + 1]
        for back in range(1, length):
            many = high - low > 1
            run, low, high = run[many], low[many], high[many]
            word = words[ends[run] - back]
            found = self.matrix.rank(np.concatenate((word, word)), np.concatenate((low, high)))
            low, high = self.below[word] + found[: len(run)], self.below[word] + found[len(run) :]
        many = high - low > 1
        return run[many], low[many], high[many]
