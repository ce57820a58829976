"""Elias-Fano coded sets of numbers, laid out to be read from a mapped file.

Each number is split: its low bits are stored as they are, and its high bits as a run of marks
in a bit vector, with a zero after each run. n numbers below u take about 2 + log2(u / n) bits
each, and a number is found by locating the run of its high bits and searching that run.
"""

from __future__ import annotations

import numpy as np

ONE, SIX, WORD = np.uint64(1), np.uint64(6), np.uint64(63)
PARTS = ("shape", "low", "high", "zeros")


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays that hold sorted distinct unsigned 64-bit numbers: the number of low bits and of
    numbers, the low bits, the marks, and the zeros before each word of marks."""
    n = len(values)
    top = int(values[-1]) if n else 0
    bits = max(0, min(60, (top // n if n else 0).bit_length() - 1))
    marks = np.zeros(-(-((top >> bits) + n + 2) // 64), np.uint64)
    place = (values >> np.uint64(bits)) + np.arange(n, dtype=np.uint64)
    np.bitwise_or.at(marks, (place >> SIX).astype(np.int64), ONE << (place & WORD))
    low = np.zeros(n * bits // 64 + 2, np.uint64)
    if bits:
        rest = values & np.uint64((1 << bits) - 1)
        at = np.arange(n, dtype=np.uint64) * np.uint64(bits)
        word, shift = (at >> SIX).astype(np.int64), at & WORD
        np.bitwise_or.at(low, word, rest << shift)
        np.bitwise_or.at(low, word + 1, (rest >> ONE) >> (WORD - shift))
    zeros = 64 - np.bitwise_count(marks).astype(np.int64)
    return {"shape": np.array([bits, n], np.int64), "low": low, "high": marks,
            "zeros": (np.cumsum(zeros) - zeros).astype(np.uint32)}


class EliasFanoSet:
    """Looks numbers up in the arrays made by `encode`."""

    def __init__(self, parts: dict[str, np.ndarray]):
        (self.bits, self.n), self.low, self.high, self.zeros = (parts[name] for name in PARTS)

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Place of the k-th zero among the marks."""
        which = np.searchsorted(self.zeros, k.astype(np.uint32), side="right") - 1
        left = (k - self.zeros[which]).astype(np.uint8)
        word, at = ~self.high[which], np.zeros(len(k), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count((word >> at) & np.uint64((1 << width) - 1))
            beyond = left >= count
            left -= count * beyond
            at += beyond * np.uint64(width)
        return which * 64 + at.astype(np.int64)

    def _run_start(self, zero: np.ndarray, run: np.ndarray) -> np.ndarray:
        """Place after the zero before a given one, which mostly lies in the same word."""
        below = ~self.high[zero >> 6] & ((ONE << (zero & 63).astype(np.uint64)) - ONE)
        for width in (1, 2, 4, 8, 16, 32):
            below |= below >> np.uint64(width)
        start = (zero & ~63) + np.bitwise_count(below)
        far = np.flatnonzero((below == 0) & (run > 0))
        start[far] = self._zero(run[far] - 1) + 1
        start[(below == 0) & (run == 0)] = 0
        return start

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(i), np.uint64)
        at = i.astype(np.uint64) * np.uint64(self.bits)
        word, shift = (at >> SIX).astype(np.int64), at & WORD
        found = (self.low[word] >> shift) | ((self.low[word + 1] << ONE) << (WORD - shift))
        return found & np.uint64((1 << int(self.bits)) - 1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each number in the set, or -1."""
        out = np.full(len(values), -1, np.int64)
        if not self.n or not len(values):
            return out
        run = (values >> np.uint64(self.bits)).astype(np.int64)
        possible = np.flatnonzero(run <= len(self.high) * 64 - self.n - 1)
        run, values = run[possible], values[possible]
        zero = self._zero(run)
        start, end = self._run_start(zero, run) - run, zero - run
        rest, stop = values & np.uint64((1 << int(self.bits)) - 1), end.copy()
        while len(todo := np.flatnonzero(start < stop)):
            middle = (start[todo] + stop[todo]) // 2
            below = self._low(middle) < rest[todo]
            start[todo] = np.where(below, middle + 1, start[todo])
            stop[todo] = np.where(below, stop[todo], middle)
        there = np.flatnonzero(start < end)
        there = there[self._low(start[there]) == rest[there]]
        out[possible[there]] = start[there]
        return out
