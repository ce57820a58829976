"""Training examples in which a model fills in the middle of a text.

A text is cut at two places, counted in characters, into prefix, middle and suffix. The places
are found in its UTF-8 bytes, eight at a time: arithmetic on 64-bit words marks the last byte of
every character, the marks are counted per word and added up, a search finds the word in which
a character ends, and a product of that word's marks finds the byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LOW = np.uint64(0x0101010101010101)
HIGH = np.uint64(0x8080808080808080)


class CharacterIndex:
    """Where characters end in a stretch of UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        words = np.zeros(len(data) // 8 + 2, np.uint64)
        words.view(np.uint8)[:len(data)] = data
        starts = ~(words >> np.uint64(7) & ~(words >> np.uint64(6))) & LOW
        # A character ends before the next one starts.
        self.ends = starts >> np.uint64(8)
        self.ends[:-1] |= starts[1:] << np.uint64(56)
        self.before = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.ends), out=self.before[1:])

    def count(self, byte: np.ndarray) -> np.ndarray:
        """Number of characters that end before each byte."""
        word, rest = byte >> 3, (byte & 7).astype(np.uint64)
        earlier = self.ends[word] & ((np.uint64(1) << (rest * np.uint64(8))) - np.uint64(1))
        return self.before[word] + np.bitwise_count(earlier)

    def after(self, number: np.ndarray) -> np.ndarray:
        """The byte after each of these characters, the first one being number 1."""
        word = np.searchsorted(self.before, number) - 1
        wanted = (number - self.before[word]).astype(np.uint64)
        # Byte i of the product: how many characters end in bytes 0 to i of the word.
        reached = ((self.ends[word] * LOW | HIGH) - wanted * LOW) & HIGH
        return 8 * word + 9 - np.bitwise_count(reached)


def cut_places(text: pa.Array, a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
    """Per text its number n of characters and two places, a and b modulo n + 1, in order: in
    characters (first, second) and in bytes (first_byte, second_byte)."""
    text = text.cast(pa.large_binary())
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    index = CharacterIndex(data)
    passed = index.count(offsets)
    n = np.diff(passed)
    found = {"n": n}
    places = np.sort([a % (n + 1), b % (n + 1)], axis=0)
    for name, place in zip(("first", "second"), places, strict=True):
        byte = index.after(np.maximum(passed[:-1] + place, 1)) - offsets[:-1]
        found |= {name: place, f"{name}_byte": np.where(place > 0, byte, 0)}
    return found


def _cuts(text: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
    found = cut_places(text, a.to_numpy(zero_copy_only=False), b.to_numpy(zero_copy_only=False))
    return pa.StructArray.from_arrays([pa.array(v) for v in found.values()], list(found))


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", out: str = "example",
                   seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Add column `out` with n, form, prefix_chars, middle_chars and output.

    The SHA-256 digest of seed and key decides everything, so an example depends on its own row
    only. `plain` percent of the texts stay as they are, and so does an empty text or one that
    holds one of the marks; they have no prefix and middle. Of the others, `suffix_first`
    percent put the suffix before the prefix (form spm), the rest the prefix first (psm). The
    middle always comes last.

    A null text counts as empty, a null key as an empty one. Rows that repeat a key are cut by
    the same draw. A table without rows gives none; a column named like `out` is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = (F.when((whole == "") | marked | (draws[2] % 100 >= 100 - plain), "plain")
            .when(draws[3] % 100 < suffix_first, "spm").otherwise("psm"))
    cuts = F.arrow_udf(_cuts, "n bigint, first bigint, first_byte bigint, second bigint, second_byte bigint")
    cut = docs.withColumn(out, F.struct(whole.alias("text"), form.alias("form"),
                                        cuts(whole, draws[0], draws[1]).alias("cut")))
    whole, form, cuts = [F.col(out)[name] for name in ("text", "form", "cut")]
    data, first, second = whole.cast("binary"), cuts["first_byte"].cast("int"), cuts["second_byte"].cast("int")
    prefix = F.substring(data, F.lit(1), first)
    middle = F.substring(data, first + 1, second - first)
    suffix = F.substring(data, second + 1, F.octet_length(whole) - second)
    marks = [F.lit(mark).cast("binary") for mark in (PREFIX, SUFFIX, MIDDLE)]
    output = (F.when(form == "plain", whole)
              .when(form == "psm", F.concat(marks[0], prefix, marks[1], suffix, marks[2], middle).cast("string"))
              .otherwise(F.concat(marks[1], suffix, marks[0], prefix, marks[2], middle).cast("string")))
    return cut.withColumn(out, F.struct(
        cuts["n"].alias("n"), form.alias("form"),
        F.when(form != "plain", cuts["first"]).alias("prefix_chars"),
        F.when(form != "plain", cuts["second"] - cuts["first"]).alias("middle_chars"),
        output.alias("output")))


def original_text(example: str = "example") -> Column:
    """The text that an example was made of, from its output and form alone."""
    output, form = F.col(example)["output"], F.col(example)["form"]
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))
