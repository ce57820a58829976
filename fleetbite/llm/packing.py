"""Packing tokenised documents into training sequences of equal attention cost.

The time a sequence takes grows with the length of each document in it and with its square.
Documents are placed longest first, each into the cheapest sequence that still has room, so
that sequences, and the workers that train on them, finish together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
CHUNK_CHARS = 2_000_000
MAX_WORDS = 1_000_000


class WordEncoder:
    """Token ids of whole texts, for tokenizers that drop white space and part words from
    punctuation: each distinct word is encoded once and remembered."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        vocab = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or "</w>"
        self.ends_word = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.at: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = self.lengths = np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember new words. The tokenizer sees a word of letters as one unit, and a closing
        dot or comma as another. So many such words are encoded as one text, and told apart by
        the ids that end a unit."""
        plain, other, known, parts, lengths = [], [], [], [], []
        for word in words:
            stem = word[:-1] if word[-1] in ".," else word
            (plain if stem.isalpha() and stem.lower().isalpha() else other).append(word)
        for i in range(0, len(plain), 1000):
            group = plain[i:i + 1000]
            ids = self._encode([" ".join(group)])[0]
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            last = np.cumsum([2 if word[-1] in ".," else 1 for word in group]) - 1
            if len(ends) == last[-1] + 1:
                known += group
                parts.append(ids)
                lengths.append(np.diff(ends[last], prepend=0))
            else:
                other += group
        for word, ids in zip(other, self._encode(other), strict=True):
            known.append(word)
            parts.append(ids)
            lengths.append(np.array([len(ids)]))
        self.at.update(zip(known, range(len(self.at), len(self.at) + len(known)), strict=True))
        self.ids = np.concatenate([self.ids, *parts])
        self.lengths = np.concatenate([self.lengths, *lengths])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        split = [[w for w in t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
                  if w] for t in texts]
        if len(self.at) > MAX_WORDS:
            self._forget()
        if new := list(set(chain.from_iterable(split)).difference(self.at)):
            self._learn(new)
        n_words = np.array([len(words) for words in split])
        index = np.fromiter(map(self.at.__getitem__, chain.from_iterable(split)), np.int64, n_words.sum())
        lengths = self.lengths[index]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[index] - ends + lengths, lengths)
                       + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[np.cumsum(n_words)[:-1]]
        return np.split(ids, cuts)


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that words stay known."""
    return WordEncoder(path)


def sequence_lengths(tokens: int, longest: int) -> np.ndarray:
    """Lengths of sequences that hold exactly so many tokens: full ones, then at most one of
    each lower power of two, which need no padding either."""
    rest = tokens % longest
    tail = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return np.array([longest] * (tokens // longest) + tail, np.int64)


def pack(lengths: list[int], longest: int, linear: float, quadratic: float) -> list[tuple]:
    """Place documents of these lengths; gives (document, start, length, sequence, offset).

    A document's full stretches of `longest` tokens fill sequences of their own. All other
    pieces go, longest first, to the cheapest sequence with room for the whole piece. Where
    none has room, the emptiest sequence is filled up and the piece's end is placed next.
    """
    placed, pieces, n = [], [], 0
    for doc, length in enumerate(lengths):
        full = length // longest
        placed += [(doc, i * longest, longest, n + i, 0) for i in range(full)]
        n += full
        if length % longest:
            pieces.append((length % longest, doc, full * longest))
    size = sequence_lengths(sum(p[0] for p in pieces), longest)
    room, cost = size.copy(), np.zeros(len(size))
    pieces.sort(key=lambda p: (-p[0], p[1]))
    for left, doc, start in pieces:
        while left:
            fits = np.flatnonzero(room >= left)
            best = fits[cost[fits].argmin()] if len(fits) else room.argmax()
            take = min(left, int(room[best]))
            placed.append((doc, start, take, n + int(best), int(size[best] - room[best])))
            room[best] -= take
            cost[best] += linear * take + quadratic * take * take
            left, start = left - take, start + take
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 4096,
                   group_tokens: int = 2_000_000, linear: float = 1.0,
                   quadratic: float = 1 / 4096) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of at most `longest` tokens, a power of two.

    Returns one row per piece: doc_id, start (the document's tokens before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (place in the sequence).
    `tokenizer` is a file of the tokenizers library that every executor can read, for a
    tokenizer that drops white space; `end_id` closes each document. Documents are packed in
    groups of about `group_tokens` where they are read, so nothing is shuffled. A null text is
    empty and takes one token; repeated rows are packed each. Other columns are ignored.
    """
    def pack_group(part: int, group: int, ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
        rows = pack([len(t) for t in texts], longest, linear, quadratic)
        first = (part << 40) | (group << 20)
        columns = [
            pa.array([ids[d] for d, *_ in rows], pa.int64()),
            pa.array([r[1] for r in rows], pa.int64()),
            pa.array([r[2] for r in rows], pa.int64()),
            pa.array([texts[d][s:s + n].astype("<u4").tobytes() for d, s, n, *_ in rows], pa.binary()),
            pa.array([len(texts[d]) for d, *_ in rows], pa.int64()),
            pa.array([first + r[3] for r in rows], pa.int64()),
            pa.array([r[4] for r in rows], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        group, size, ids, texts = 0, 0, [], []
        end = np.array([end_id], np.uint32)
        for doc_ids, chunk in text_chunks(batches):
            for doc_id, tokens in zip(doc_ids, encode(chunk), strict=True):
                ids.append(doc_id)
                texts.append(np.concatenate([tokens, end]))
                size += len(tokens) + 1
                if size >= group_tokens:
                    yield pack_group(part, group, ids, texts)
                    group, size, ids, texts = group + 1, 0, [], []
        if ids:
            yield pack_group(part, group, ids, texts)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts in lists of about CHUNK_CHARS characters; a null text becomes empty."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= CHUNK_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts
