"""An FM-index over integer sequences: find and locate many phrases at once.

The index holds the Burrows-Wheeler transform of the text in a wavelet matrix, so that the
rank of a symbol takes one step per bit, and every eighth suffix position. All functions are
vectorised over the phrases that are being searched.
"""

from __future__ import annotations

import numpy as np


class BitRanks:
    """Counts the ones before a position in a bit sequence."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        part = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(part)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0


class WaveletMatrix:
    """Symbol ranks and access over a sequence of small non-negative integers."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for shift in range(max(1, int(largest).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift) & 1 == 1
            self.levels.append((shift, BitRanks(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.base = self._descend(np.arange(largest + 1), np.zeros(largest + 1, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((symbol >> shift) & 1 == 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before position ``at``."""
        return self._descend(symbol, at) - self.base[symbol]

    def access(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros(len(at), np.int64)
        for shift, bits, zeros in self.levels:
            one, ones = bits.get(at), bits.ones(at)
            symbol |= one.astype(np.int64) << shift
            at = np.where(one, zeros + ones, at - ones)
        return symbol


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The start of every suffix in order, by doubling the compared length until none tie.
    Zeros end a run; they compare by position, so no comparison goes past the end of a run."""
    ends = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    size = 1
    while True:
        later = np.zeros(len(rank), np.int64)
        later[:-size] = rank[size:] + 1
        pair = rank * (int(rank.max(initial=0)) + 2) + later
        order = np.argsort(pair, kind="stable")
        new = np.concatenate([[False], np.diff(pair[order]) != 0])
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(new)
        if new.sum() == len(order) - 1:
            return order
        size *= 2


class FmIndex:
    """``text``: symbols from 1 to ``largest``, with a 0 behind every run."""

    SAMPLING = 8

    def __init__(self, text: np.ndarray, largest: int):
        order = suffix_order(text)
        self.transformed = WaveletMatrix(text[order - 1], largest)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=largest + 1))])
        # The walk back to a sample must not leave a run, so run starts are sampled too.
        sampled = (order % self.SAMPLING == 0) | (text[order - 1] == 0)
        self.is_sampled, self.samples = BitRanks(sampled), order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range of each phrase. ``phrases``: one row each, filled up with zeros in front."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), int(self.smaller[-1]), np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((low < high) & (phrases[:, column] > 0))
            symbol = phrases[live, column]
            low[live] = self.smaller[symbol] + self.transformed.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.transformed.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each suffix, by walking back to the nearest sample."""
        found, steps, at = np.empty(len(rows), np.int64), 0, rows
        waiting = np.arange(len(rows))
        while len(waiting):
            here = self.is_sampled.get(at)
            found[waiting[here]] = self.samples[self.is_sampled.ones(at[here])] + steps
            waiting, at = waiting[~here], at[~here]
            symbol = self.transformed.access(at)
            at = self.smaller[symbol] + self.transformed.rank(symbol, at)
            steps += 1
        return found
