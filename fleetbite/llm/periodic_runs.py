"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a shortest period q that no neighbouring word extends. To find
the runs of period q, the words at places 0, q, 2q, ... are compared with those q further on: how
far do the two suffixes agree? Over all periods that asks about n log n times. Each answer takes
a few steps only. Of the suffixes, just those at a difference cover of places are sorted. Any two
places reach two sorted suffixes after the same few words, and the rest of the answer is the
least of the common lengths between those two in sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 7
COVER = (0, 1, 3)  # Every difference modulo 7 is one between two of these.
SHIFT = np.array([[next(k for k in range(BLOCK) if (i + k) % BLOCK in COVER and (j + k) % BLOCK in COVER)
                   for j in range(BLOCK)] for i in range(BLOCK)])
PAIRS = 1 << 21
WORDS = 1 << 19
FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


class CommonLengths:
    """How many words two suffixes of a text have in common."""

    def __init__(self, words: np.ndarray):
        """`words` are numbers from 0; equal words have equal numbers."""
        blocks = len(words) // BLOCK + 3
        self.words = np.full(blocks * BLOCK, -1, np.int64)
        self.words[:len(words)] = words
        self.blocks = blocks
        self.first = np.full(BLOCK, -1)
        self.first[list(COVER)] = np.arange(len(COVER)) * blocks
        ranks = self._sort()
        order = np.argsort(ranks[-1])
        self.place = np.empty_like(order)
        self.place[order] = np.arange(len(order))
        # Blocks that neighbours in sorted order share, found from the longest step down.
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int32)
        for level in range(len(ranks) - 2, -1, -1):
            step = (ranks[level][a] == ranks[level][b]) << level
            a, b, common = a + step, b + step, common + step.astype(np.int32)
        self.least = [common]
        while (1 << len(self.least)) <= len(common):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _sort(self) -> list[np.ndarray]:
        """Ranks of the suffixes at covered places by their first 1, 2, 4, ... blocks, until all
        ranks differ. Suffixes with the same place modulo BLOCK lie side by side."""
        padded = np.concatenate([self.words, np.full(BLOCK, -1)])
        blocks = np.concatenate([padded[c:c + len(self.words)].reshape(-1, BLOCK) for c in COVER])
        # The last block of each remainder is like no other, so no two suffixes agree to the end.
        top = int(self.words.max())
        for i in range(len(COVER)):
            blocks[(i + 1) * self.blocks - 1] = top + 1 + i
        bits = (top + 1 + len(COVER)).bit_length()
        keys = []
        for start in range(0, BLOCK, 63 // bits):
            key = np.zeros(len(blocks), np.int64)
            for word in blocks[:, start:start + 63 // bits].T:
                key = key << bits | word + 1
            keys.append(key)
        rank, open_ = self._rank(np.zeros(len(blocks), np.int64), np.arange(len(blocks)), keys)
        ranks, step = [rank], 1
        while len(open_):
            rank, open_ = self._rank(rank, open_, [rank[open_ + step]])
            ranks.append(rank)
            step *= 2
        return ranks

    @staticmethod
    def _rank(rank: np.ndarray, open_: np.ndarray, keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Tell apart the suffixes `open_`, which share their rank with others, by `keys`. A rank
        is the number of lower suffixes. Returns the new ranks, and which are still shared."""
        order = np.lexsort([*keys, rank[open_]])
        old = rank[open_][order]
        group = np.ones(len(order), bool)
        group[1:] = old[1:] != old[:-1]
        new = group.copy()
        for key in keys:
            sorted_key = key[order]
            new[1:] |= sorted_key[1:] != sorted_key[:-1]
        at = np.arange(len(order))
        offset = at - np.maximum.accumulate(np.where(group, at, 0))
        found = np.maximum.accumulate(np.where(new, at, 0))
        rank = rank.copy()
        rank[open_[order]] = old + offset[found]
        alone = new & np.append(new[1:], True)
        return rank, open_[order][~alone]

    def _compare(self, a: np.ndarray, b: np.ndarray, most) -> np.ndarray:
        """Number of words that agree from a and b on, up to `most` (less than BLOCK)."""
        common = np.zeros(len(a), np.int64)
        going = np.flatnonzero(common < most)
        for i in range(BLOCK - 1):
            going = going[self.words[a[going] + i] == self.words[b[going] + i]]
            if not len(going):
                break
            common[going] += 1
            going = going[common[going] < (most if np.isscalar(most) else most[going])]
        return common

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For places a < b."""
        shift = SHIFT[a % BLOCK, b % BLOCK]
        common = self._compare(a, b, shift)
        far = np.flatnonzero(common == shift)
        a, b = a[far] + shift[far], b[far] + shift[far]
        place = np.sort([self.place[self.first[x % BLOCK] + x // BLOCK] for x in (a, b)], axis=0)
        level = np.frexp((place[1] - place[0]).astype(float))[1] - 1
        blocks = np.empty(len(far), np.int64)
        for i in np.unique(level):
            here = level == i
            low, high = place[:, here]
            blocks[here] = np.minimum(self.least[i][low], self.least[i][high - (1 << int(i))])
        a, b = a + blocks * BLOCK, b + blocks * BLOCK
        common[far] += blocks * BLOCK + self._compare(a, b, BLOCK - 1)
        return common


def grid(sizes: np.ndarray, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For texts that lie one after another: places 0, q, 2q, ... of each text for each period q
    that fits into it `repeats` times, the periods, and where the texts start."""
    periods = sizes // repeats
    text = np.repeat(np.arange(len(sizes)), periods)
    start = (np.cumsum(sizes) - sizes)[text]
    period = np.arange(len(text)) - (np.cumsum(periods) - periods)[text] + 1
    places = (sizes[text] - 1) // period
    cuts = np.flatnonzero(np.diff(np.cumsum(places) // PAIRS, prepend=-1, append=-1))
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        n = places[low:high]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        q, begin = np.repeat(period[low:high], n), np.repeat(start[low:high], n)
        yield begin + step * q, q, begin


def find_runs(words: np.ndarray, sizes: np.ndarray, repeats: int = 4, least: int = 6) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least `least` words and `repeats` periods.

    `words` holds texts of the given sizes one after another. Different texts must not share a
    number, so that no run leaves its text. Rows are sorted by start and period.
    """
    common, found = None, []
    for place, q, begin in grid(sizes, repeats):
        same = words[place] == words[place + q]
        if not same.any():
            continue
        common = common or CommonLengths(words)
        place, q, begin = place[same], q[same], begin[same]
        length = common(place, place + q)
        # A run of enough periods holds several places of its grid; the first has this much left.
        long = length > (repeats - 2) * q
        place, q, begin, length = place[long], q[long], begin[long], length[long]
        later = place > begin
        later[later] = common(place[later] - q[later], place[later]) >= q[later]
        place, q, begin, length = place[~later], q[~later], begin[~later], length[~later]
        low, high = np.maximum(place - q + 1, begin), place.copy()
        while (low < high).any():
            middle = (low + high) // 2
            reaches = common(middle, middle + q) >= place - middle
            low, high = np.where(reaches, low, middle + 1), np.where(reaches, middle, high)
        found.append(np.stack([low, place + length + q - low, q], axis=1))
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = runs[runs[:, 1] >= np.maximum(least, repeats * runs[:, 2])]
    # A stretch also repeats with each multiple of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    shortest = np.ones(len(runs), bool)
    shortest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[shortest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _groups(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """Words of the texts, in groups of about WORDS words."""
    held, size = [], 0
    for text in texts:
        held.append((text.as_py() or "").encode("utf-8", "replace").split())
        size += len(held[-1])
        if size >= WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _runs_of(texts: list[list[bytes]], repeats: int, least: int) -> Iterator[dict]:
    numbers: list[int] = []
    total = 0
    for words in texts:
        known = dict(zip(dict.fromkeys(words), count(total), strict=False))
        numbers += map(known.__getitem__, words)
        total += len(known)
    sizes = np.array([len(words) for words in texts], np.int64)
    runs = find_runs(np.array(numbers, np.int64), sizes, repeats, least)
    begins = np.cumsum(sizes) - sizes
    cuts = np.searchsorted(runs[:, 0], np.append(begins, sizes.sum()))
    for words, begin, low, high in zip(texts, begins, cuts[:-1], cuts[1:], strict=True):
        rows = runs[low:high] - [begin, 0, 0]
        if len(rows):
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, rows[:, 0] + rows[:, 2], 1)
            np.add.at(edges, rows[:, 0] + rows[:, 1], -1)
            words = compress(words, np.cumsum(edges)[:-1] == 0)
        yield {"runs": [dict(zip(("start", "length", "period"), r, strict=True)) for r in rows.tolist()],
               "collapsed": b" ".join(words).decode()}


def collapse_runs(docs: DataFrame, text: str = "text", out: str = "found", repeats: int = 4,
                  least: int = 6) -> DataFrame:
    """Add column `out` with the runs of a text (start, length, period, in words; sorted by start
    and period) and the text without their repetitions: of each run its first period stays.

    Words are parted by ASCII white space, and by one space in the collapsed text. A null text,
    one without words and one without repetitions have no runs. Every row is judged by itself,
    so repeated rows have equal results; a table without rows gives none. A column named like
    `out` is replaced. A task holds the words of one text, and some 100 bytes for each.
    """
    @F.arrow_udf(f"struct<{FOUND}>")
    def runs(texts: pa.Array) -> pa.Array:
        found = [row for group in _groups(texts) for row in _runs_of(group, repeats, least)]
        return pa.StructArray.from_arrays([pa.array([r["runs"] for r in found], RUNS),
                                           pa.array([r["collapsed"] for r in found], pa.string())],
                                          ["runs", "collapsed"])
    return docs.withColumn(out, runs(text))


def strongest_run(found: str = "found") -> Column:
    """The run with the most repetitions, exactly; of equals the first, then the shortest period."""
    runs = F.col(found)["runs"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
