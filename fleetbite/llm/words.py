"""Words of a text as 64-bit codes, computed with numpy a whole stretch of text at a time.

Words are runs without ASCII white space; A-Z count as a-z. Two different words share a code
with a probability of about 2**-64.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

STRETCH = 1 << 20
SPACE = re.compile(r"[\x20\x09-\x0D]")


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit words (the finishing steps of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return np.flatnonzero(starts)


BYTES = np.arange(256)
IS_WORD = ~((BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13)))
BYTE_CODES = scramble(np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint64)
                      + np.uint64(0x9E3779B97F4A7C15))
FACTOR = np.uint64(0xD6E8FEB86659FD93)
powers = np.cumprod(np.full(256, FACTOR))


def stretches(text: str) -> Iterator[str]:
    """A long text in parts that end at white space, to bound the memory of one step."""
    start = 0
    while len(text) - start > STRETCH:
        space = SPACE.search(text, start + STRETCH)
        if not space:
            break
        yield text[start:space.start()]
        start = space.end()
    yield text[start:]


def word_codes(text: str) -> np.ndarray:
    """One code per word, in order."""
    return np.concatenate([_codes(part) for part in stretches(text)])


def _codes(text: str) -> np.ndarray:
    global powers
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    framed = np.zeros(len(raw) + 2, bool)
    is_word = framed[1:-1]
    is_word[:] = IS_WORD[raw]
    edges = np.flatnonzero(framed[1:] != framed[:-1])
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.zeros(0, np.uint64)
    if lengths.max() > len(powers):
        powers = np.cumprod(np.full(int(lengths.max()), FACTOR))
    firsts = np.cumsum(lengths) - lengths
    letters = raw[is_word]
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    return scramble(np.add.reduceat(BYTE_CODES[letters] * powers[place], firsts))


def shingles(text: str, size: int = 5) -> np.ndarray:
    """Sorted distinct codes of all runs of `size` words; of all words together if there are
    fewer; none for a text without words."""
    codes = word_codes(text)
    n = min(size, len(codes))
    if not n:
        return codes
    total = np.full(len(codes) - n + 1, n, np.uint64)
    for i in range(n):
        total = total * FACTOR + codes[i:len(codes) - n + 1 + i]
    codes = scramble(total)
    codes.sort()
    return codes[run_starts(codes)]


def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
    """Ids and texts of Arrow batches with these two columns; a null text becomes empty."""
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            yield doc_id.as_py(), text.as_py() or ""
