"""Passages of test questions and answers that occur in documents.

Every window of ten consecutive words of an item is a pattern, and one Aho-Corasick automaton
holds them all. It runs over the words of a document once, however many items there are, and
what it finds is mapped back to characters of the text as it was written.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbite.session import ensure_checkpoint_dir

WINDOW = 10
MAX_PATTERNS = 50_000
STRETCH = 1 << 20
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BREAK = re.compile(r"[^0-9A-Za-z\x80-\U0010FFFF]")
# Bytes of a text, lower-cased and with a space for every byte that no word has.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
FOUND = ("n_words bigint, passages array<struct<word: bigint, words: bigint, start: bigint, end: bigint>>, "
         "items array<string>")
FOUND_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("passages", pa.list_(pa.struct([(name, pa.int64()) for name in ("word", "words", "start", "end")]))),
    ("items", pa.list_(pa.string()))])


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct (words, item_id) of all windows of `size` words, parted by a space; an item of
    fewer words is one window, one without words or text has none."""
    folded = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                         "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(folded, F.lit(WORD), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    return (items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(
                starts, lambda i: F.array_join(F.slice("words", i, size), " "))).alias("words"))
            .distinct())


def stretches(text: str) -> Iterator[str]:
    """A long text in parts that end between words, to bound the memory of one step."""
    start = 0
    while len(text) - start > STRETCH:
        gap = BREAK.search(text, start + STRETCH)
        if not gap:
            break
        yield text[start:gap.end()]
        start = gap.end()
    yield text[start:]


def folded_bytes(text: str) -> bytes:
    return text.encode("utf-8", "replace").translate(FOLDED)


class PassageFinder:
    """An automaton over words. Each word of the patterns has a number, written with `width`
    digits. Nodes so have few branches, and as first digits differ from later ones, patterns are
    only found where words start."""

    def __init__(self, windows: Iterable[tuple[str, str | None]]):
        items = defaultdict(set)
        for words, item in windows:
            items[tuple(words.encode().split(b" "))].add(item)
        known = sorted({word for window in items for word in window})
        self.width = max(1, -(-len(known).bit_length() // 4))
        self.codes = {word: "".join(chr((i >> 4 * k & 15) + (1 if k == 0 else 17)) for k in range(self.width))
                      for i, word in enumerate(known)}
        self.longest = max(map(len, items), default=1)
        self.automaton = Automaton()
        for window, names in items.items():
            self.automaton.add_word("".join(self.codes[w] for w in window), (len(window), names - {None}))
        self.automaton.make_automaton()

    def find(self, text: str, earlier: dict | None = None) -> dict:
        """Number of words, passages and item ids found in a text, added to earlier ones."""
        n, items = 0, set(earlier["items"] if earlier else ())
        hits = [(p["word"], p["word"] + p["words"]) for p in earlier["passages"]] if earlier else []
        coded, unknown = "", "\0" * self.width
        for part in stretches(text):
            words = folded_bytes(part).split()
            # A pattern may have begun in the part before.
            coded = coded[max(len(coded) - (self.longest - 1) * self.width, 0):]
            start = n - len(coded) // self.width
            coded += "".join(map(self.codes.get, words, repeat(unknown)))
            for last, (length, names) in self.automaton.iter(coded) if self.codes else ():
                end = start + (last + 1) // self.width
                hits.append((end - length, end))
                items |= names
            n += len(words)
        return {"n_words": n, "passages": passages(text, merged(hits)), "items": sorted(items)}


def merged(hits: list[tuple[int, int]]) -> np.ndarray:
    """Stretches (first word, word after the last) that overlap or touch, made one."""
    out: list[list[int]] = []
    for first, end in sorted(hits):
        if out and first <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([first, end])
    return np.array(out, np.int64).reshape(-1, 2)


def passages(text: str, words: np.ndarray) -> list[dict]:
    """The characters from `start` to before `end` of the original text for ranges of words."""
    spans = np.zeros_like(words)
    n = chars = 0
    for part in stretches(text) if len(words) else ():
        raw = np.frombuffer(folded_bytes(part), np.uint8)
        edges = np.flatnonzero(np.diff(raw != 32, prepend=False, append=False))
        place = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)]) + chars
        for side, number in enumerate((words[:, 0], words[:, 1] - 1)):
            here = (number >= n) & (number < n + len(edges) // 2)
            spans[here, side] = place[edges[2 * (number[here] - n) + side]]
        n += len(edges) // 2
        chars += len(part)
    return [{"word": first, "words": end - first, "start": start, "end": stop}
            for (first, end), (start, stop) in zip(words.tolist(), spans.tolist(), strict=True)]


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", out: str = "found",
                  size: int = WINDOW, max_patterns: int = MAX_PATTERNS) -> DataFrame:
    """Add column `out` to documents: how many words the text has (n_words), its passages that
    are in an item (first word, number of words, start and end in characters) and the ids of
    those items, sorted as strings.

    Words are runs of ASCII letters and digits and of characters beyond ASCII; A-Z count as a-z.
    A null text has no words. Passages that overlap or touch are one. Items with a null id
    mark passages but are not named; repeated items count once. Without items nothing is found,
    and a table without rows gives none. A column named like `out` is replaced.

    An automaton holds at most about `max_patterns` pairs of window and item, which bounds what
    is broadcast. More of them are dealt to several automata, which read the documents in turn.
    """
    windows = item_windows(items, size)
    parts = max(1, -(-windows.count() // max_patterns))
    found = F.lit(None).cast(f"struct<{FOUND}>")
    for part in range(parts):
        here = windows.where(F.pmod(F.xxhash64("words", "item_id"), F.lit(parts)) == part)
        finder = PassageFinder((r["words"], r["item_id"]) for r in here.toLocalIterator())
        docs = docs.withColumn(out, _scan(docs.sparkSession.sparkContext.broadcast(finder))(text, found))
        if part + 1 < parts:
            ensure_checkpoint_dir(docs.sparkSession)
            docs, found = docs.checkpoint(), F.col(out)
    return docs


def _scan(finder):
    @F.arrow_udf(f"struct<{FOUND}>")
    def scan(text: pa.Array, earlier: pa.Array) -> pa.Array:
        return pa.array([finder.value.find(t.as_py() or "", e.as_py())
                         for t, e in zip(text, earlier, strict=True)], FOUND_TYPE)
    return scan


def words_found(found: str = "found") -> Column:
    """Number of words inside passages."""
    return F.aggregate(F.col(found)["passages"], F.lit(0).cast("bigint"), lambda n, p: n + p["words"])
