"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 3
BUCKETS = 1 << 15
CHUNK_CHARS = 500_000


def _stretches(texts: Iterable[tuple[int, str]]) -> Iterator[list[tuple[int, str, int]]]:
    """Groups of (row, stretch, n): about CHUNK_CHARS characters of lower-cased texts, to bound
    the memory of one step. n-grams begin at the first n characters of a stretch; the others
    only complete them, and begin n-grams of the next stretch."""
    held, room = [], CHUNK_CHARS
    for row, text in texts:
        text, start = text.lower(), 0
        while start < len(text):
            n = min(room, len(text) - start)
            held.append((row, text[start:start + n + LONGEST - 1], n))
            start, room = start + n, room - n
            if not room:
                yield held
                held, room = [], CHUNK_CHARS
    if held:
        yield held


def ngram_counts(texts: Iterable[tuple[int, str]], buckets: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows, buckets and counts of all n-grams of texts, each given with the number of its row.
    Rows come in order of the texts; a long text may have its counts in several parts."""
    for held in _stretches(texts):
        rows, parts, own = zip(*held, strict=True)
        lengths = np.array([len(part) for part in parts])
        chars = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        begins = np.repeat(np.cumsum(lengths) - lengths, lengths)
        place = np.arange(len(chars)) - begins
        first = place < np.repeat(own, lengths)
        left = np.repeat(lengths, lengths) - place
        row = np.repeat(np.array(rows, np.int64), lengths) * buckets
        found, code = [], np.zeros(len(chars), np.uint64)
        for n in range(1, LONGEST + 1):
            code = code[:len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1:] + np.uint64(n)
            mixed = code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
            within = (first & (left >= n))[:len(code)]
            found.append((row[:len(code)] + (mixed % np.uint64(buckets)).astype(np.int64))[within])
        keys = np.sort(np.concatenate(found))
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        yield keys[starts] // buckets, keys[starts] % buckets, np.diff(starts, append=len(keys))


@dataclass
class LanguageModel:
    """Log probability of each bucket in each language, one row per bucket."""

    languages: list[str]
    log_probs: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Log probability of each text in each language, one row per text."""
        total = np.zeros((len(texts), len(self.languages)))
        for row, bucket, n in ngram_counts(enumerate(texts), len(self.log_probs)):
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            total[row[starts]] += np.add.reduceat(n[:, None] * self.log_probs[bucket], starts)
        return total

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; "und" and 0.0 for a null text
        or one without a letter, or if the model knows no language."""
        known = np.array([bool(self.languages) and any(map(str.isalpha, t or "")) for t in texts], bool)
        names, chance = np.full(len(texts), "und", object), np.zeros(len(texts))
        if known.any():
            scores = self.scores([t for t, k in zip(texts, known, strict=True) if k])
            names[known] = np.array(self.languages, object)[scores.argmax(axis=1)]
            chance[known] = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return names.tolist(), chance


def fit_languages(docs: DataFrame, buckets: int = BUCKETS) -> LanguageModel:
    """Learn from the text and lang of all rows; rows where either is null teach nothing.

    Every task adds up its own counts, so the shuffle carries at most one row per task,
    language and bucket, and the model one number per language and bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, int] = {}
        totals: list[np.ndarray] = []

        def texts():
            for batch in batches:
                for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                    number = numbers.setdefault(lang.as_py(), len(numbers))
                    if number == len(totals):
                        totals.append(np.zeros(buckets, np.int64))
                    yield number, text.as_py()

        for row, bucket, n in ngram_counts(texts(), buckets):
            for number in np.unique(row):
                totals[number][bucket[row == number]] += n[row == number]
        for lang, number in numbers.items():
            used = np.flatnonzero(totals[number])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                 pa.array(totals[number][used])], ["lang", "bucket", "n"])

    rows = docs.where("lang is not null and text is not null and text <> ''").select("lang", "text")
    found = (rows.mapInArrow(count, "lang string, bucket int, n bigint")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    counts = np.full((buckets, len(languages)), 0.5)
    column = found["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
    counts[found["bucket"].to_numpy(np.int64), column] += found["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)) if languages else counts)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column with the struct (lang, score) that the model gives column `text`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        names, chance = shared.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(chance)], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(F.col(text))
