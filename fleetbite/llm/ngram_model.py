"""A smoothed trigram model of a corpus, kept as a trie in mapped files.

Words are numbered. The first level of the trie holds words, the second the words that follow
each of them, the third the words that follow each such pair. Every level is an Elias-Fano set of
numbers made of a place in the level above and a word: the marks of its high bits point from each
context to the range of its successors, and only that range is searched. Probabilities are
discounted counts, rounded down to 16 bits, and what they leave is shared out by the shorter
context (interpolated absolute discounting).

The trie is cut into parts of about equal numbers of tokens, in the order of its word sequences. A
frequent word or pair is therefore spread over as many parts as it needs. Only the first and the last
context of a part can go on in another one; their totals are added up and kept with the model.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbite.llm.elias_fano import PARTS, EliasFanoSet, encode
from fleetbite.llm.words import run_starts, scramble, texts, word_codes
from fleetbite.session import scratch_path

DISCOUNT = 0.75
CHUNK_TOKENS = 500_000
COUNTED_TOKENS = 1_000_000
PART_TOKENS = 4_000_000
HELD = 2_000_000
HELD_BYTES = 300_000_000
END = scramble(np.array([1], np.uint64))
STEPS = 2048
PROBABILITIES = np.append(2.0 ** (-np.arange(65535) / STEPS), 0.0)


def quantise(p: np.ndarray) -> np.ndarray:
    """16-bit codes of probabilities, rounded down so that a context never exceeds 1."""
    with np.errstate(divide="ignore"):
        steps = np.ceil(-np.log2(p) * STEPS)
    return np.minimum(steps, 65535).astype(np.uint16)


def write_part(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays as one file that can be mapped. A task that runs again replaces it whole."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(os.path.dirname(path))
    batch = pa.RecordBatch.from_arrays(
        [pa.array([a.tobytes()], pa.large_binary()) for a in arrays.values()], list(arrays))
    made = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(made) as out, pa.ipc.new_file(out, batch.schema) as file:
        file.write_batch(batch)
    store.move(made, path)


def map_part(uri: str, types: dict[str, type]) -> dict[str, np.ndarray] | None:
    """Arrays of a part, mapped from a file system or read from another store; None if no
    number of the level falls into it."""
    store, path = fs.FileSystem.from_uri(uri)
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return None
    source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
    batch = pa.ipc.open_file(source).get_batch(0)
    # A value taken from the column would be a copy; its buffer is the mapped file itself.
    return {name: np.frombuffer(batch.column(name).buffers()[2], kind) for name, kind in types.items()}


SET = dict(zip(PARTS, (np.int64, np.uint64, np.uint64, np.uint32), strict=True))


def level(name: str) -> dict[str, type]:
    return {f"{name}_{part}": kind for part, kind in SET.items()}


def named(name: str, parts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {f"{name}_{part}": array for part, array in parts.items()}


def opened(name: str, arrays: dict[str, np.ndarray]) -> EliasFanoSet:
    return EliasFanoSet({part: arrays[f"{name}_{part}"] for part in PARTS})


class Tally:
    """Counts keys inside a task. When it holds HELD different keys it gives them up."""

    def __init__(self):
        self.keys, self.counts, self.new, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.new.append(keys)
        self.size += len(keys)
        if self.size > HELD:
            self._merge()
            if len(self.keys) > HELD:
                yield from self.rows()

    def _merge(self) -> None:
        new, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.new]), return_counts=True)
        keys = np.concatenate([self.keys, new])
        self.keys, place = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(place, np.concatenate([self.counts, counts])).astype(np.int64)
        self.new, self.size = [], 0

    def rows(self) -> Iterator[pa.RecordBatch]:
        self._merge()
        for i in range(0, len(self.keys), 200_000):
            yield pa.RecordBatch.from_arrays([pa.array(self.keys[i:i + 200_000].view(np.int64)),
                                              pa.array(self.counts[i:i + 200_000])], ["key", "n"])
        self.keys, self.counts = self.keys[:0], self.counts[:0]


def token_chunks(batches: Iterator[pa.RecordBatch], most: int = CHUNK_TOKENS,
                 ) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Documents in groups of about `most` tokens: ids, numbers of tokens, and all tokens. The
    tokens of a document are its words and one end."""
    ids, held, size = [], [], 0
    for doc_id, text in texts(batches):
        ids.append(doc_id)
        held.append(np.concatenate([word_codes(text), END]))
        size += len(held[-1])
        if size >= most:
            yield ids, np.array([len(h) for h in held]), np.concatenate(held)
            ids, held, size = [], [], 0
    if ids:
        yield ids, np.array([len(h) for h in held]), np.concatenate(held)


def pack(values: np.ndarray) -> bytes:
    """Rising numbers as differences, all lowest bytes first, which leaves long runs of zeros for
    the compression of a shuffle."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


@dataclass
class NgramModel:
    """Where the parts of a model lie, and what every task needs to know of it: a few numbers for
    each part. Words are numbered from 1 in the order of the word level."""

    folder: str
    parts: int
    tokens: int
    distinct: int
    before: np.ndarray         # words in front of each part of the word level
    tokens_before: np.ndarray  # occurrences of these words
    cut: np.ndarray            # contexts at the edges of parts, sorted
    cut_left: np.ndarray       # what each of them leaves to the shorter context
    scales: np.ndarray         # per part: its share of the first and last word, first and last pair

    @property
    def bits(self) -> int:
        """Length of the highest word number."""
        return max(1, self.distinct.bit_length())

    def part(self, kind: str, number: int) -> str:
        return f"{self.folder}/{kind}-{number:05d}.arrow"

    def part_of(self, first: Words, second: Words, third: np.ndarray | float) -> np.ndarray:
        """The part of a sequence of words. All tokens stand in a line in the order of their words;
        a word's stretch is divided among its successors as the whole line is, and so is theirs.
        `third` is the third word's place in the line."""
        n = max(self.tokens, 1)
        at = first.start + first.count * ((second.start + second.count * (third / n)) / n)
        return np.minimum(at / n * self.parts, self.parts - 1).astype(np.int64)


@dataclass
class Words:
    """Numbers of words, how often they occur in the training texts, and how many tokens stand
    before theirs; all 0 for words that do not occur."""

    number: np.ndarray
    count: np.ndarray
    start: np.ndarray

    def __getitem__(self, which) -> Words:
        return Words(self.number[which], self.count[which], self.start[which])


class Pairs:
    """The distinct pairs of neighbouring words in a stretch of text. An end also stands before each
    document. `place` tells each token's pair (the word before and itself)."""

    def __init__(self, model: NgramModel, distinct: Words, which: np.ndarray, lengths: np.ndarray):
        self.model, self.distinct = model, distinct
        self.bits = np.uint64(model.bits)
        self.number = distinct.number[which]
        starts = np.cumsum(lengths) - lengths
        before = np.arange(-1, len(which) - 1)
        before[starts] = lengths[0] - 1
        self.known, self.place = np.unique(self.number[before] << self.bits | self.number, return_inverse=True)
        token = np.empty(len(self.known), np.int64)
        token[self.place] = np.arange(len(which))
        self.first, self.second = distinct[which[before[token]]], distinct[which[token]]
        self.later = np.ones(len(which), bool)  # tokens with two words before them
        self.later[starts] = False

    def triples(self) -> np.ndarray:
        """For each token with two words before it, the place of their pair and its own number."""
        return self.place[np.flatnonzero(self.later) - 1].astype(np.uint64) << self.bits | self.number[self.later]

    def with_pairs(self, triples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted triples with each pair put before its own, as a triple without a third word; and
        where in the triples the pairs go."""
        pairs = np.arange(len(self.known), dtype=np.uint64) << self.bits
        at = np.searchsorted(triples, pairs)
        return np.insert(triples, at, pairs), at

    def by_part(self, grams: np.ndarray) -> Iterator[tuple[int, slice, slice]]:
        """Parts, with the stretches of pairs and of sorted grams that belong to each."""
        low = self.model.part_of(self.first, self.second, 0.0)
        high = self.model.part_of(self.first, self.second, float(max(self.model.tokens, 1)))
        pair = (grams >> self.bits).astype(np.int64)
        part = low[pair]
        spread = np.flatnonzero((low < high)[pair])
        order = np.argsort(self.distinct.number)
        third = order[np.searchsorted(self.distinct.number, grams[spread] & np.uint64(2**self.model.bits - 1),
                                      sorter=order).clip(max=len(order) - 1)]
        third = np.where(grams[spread] & np.uint64(2**self.model.bits - 1), self.distinct.start[third], 0)
        part[spread] = self.model.part_of(self.first[pair[spread]], self.second[pair[spread]], third)
        edges = np.append(run_starts(part), len(part))
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            yield int(part[start]), slice(pair[start], pair[end - 1] + 1), slice(start, end)


def _count_words(batches):
    tally = Tally()
    for _, _, tokens in token_chunks(batches):
        yield from tally.add(tokens)
    yield from tally.rows()


def _count_followers(model: NgramModel) -> Callable:
    """Counts of all pairs and triples in a stretch of text, one row for each part."""
    def run(batches):
        scorer, bits = Scorer(model), np.uint64(model.bits)
        for _, lengths, tokens in token_chunks(batches, COUNTED_TOKENS):
            pairs = Pairs(model, *scorer.words(tokens), lengths)
            triples = pairs.triples()
            triples.sort()
            starts = run_starts(triples)
            n = np.diff(starts, append=len(triples)).astype(np.uint32)
            grams, at = pairs.with_pairs(triples[starts])
            n = np.insert(n, at, np.bincount(pairs.place))
            for part, some, theirs in pairs.by_part(grams):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int64()),
                     *(pa.array([packed], pa.binary()) for packed in (
                         pack(pairs.known[some]), pack(grams[theirs] - (np.uint64(some.start) << bits)),
                         n[theirs].tobytes()))],
                    ["part", "pairs", "grams", "counts"])
    return run


def _write_words(model: NgramModel) -> Callable:
    def run(key, rows):
        code = rows["key"].to_numpy().view(np.uint64)
        order = np.argsort(code)
        start = np.append(0, np.cumsum(rows["n"].to_numpy()[order]))
        write_part(model.part("words", key[0].as_py()), named("word", encode(code[order])) | {"start": start})
        return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "n": pa.array([len(code)], pa.int64()),
                         "tokens": pa.array(start[-1:], pa.int64())})
    return run


def _write_followers(model: NgramModel, discount: float) -> Callable:
    """Write one part of the trie. Returns how many successors its first and last contexts have
    there, and how often these occur."""
    bits, mask = np.uint64(model.bits), np.uint64(2**model.bits - 1)

    def shares(context, n, contexts):
        """What each successor gets and each context leaves, with successors and totals."""
        several, total = np.bincount(context, minlength=contexts), np.bincount(context, n, contexts)
        left = np.divide(discount * several, total, out=np.ones(contexts), where=total > 0)
        return quantise((n - discount) / total[context]), quantise(left), several, total

    def run(key, rows):
        held = [unpack(p.as_py()) for p in rows["pairs"]]
        known, place = np.unique(np.concatenate(held), return_inverse=True)
        place = place.astype(np.uint64)
        firsts = np.cumsum([0, *map(len, held)])
        grams = [unpack(g.as_py()) for g in rows["grams"]]
        grams = np.concatenate([place[first + (g >> bits).astype(np.int64)] << bits | g & mask
                                for first, g in zip(firsts[:-1], grams, strict=True)])
        n = np.concatenate([np.frombuffer(c.as_py(), np.uint32) for c in rows["counts"]])
        order = np.argsort(grams)
        grams = grams[order]
        starts = run_starts(grams)
        grams, n = grams[starts], np.add.reduceat(n[order], starts, dtype=np.int64)

        pair, is_pair = (grams >> bits).astype(np.int64), grams & mask == 0
        words, word = np.unique(known >> bits, return_inverse=True)
        here = pair[is_pair]  # a pair cut by the edge of the part is counted where it starts
        share, word_left, *of_words = shares(word[here], n[is_pair], len(words))
        pair_share = np.full(len(known), len(PROBABILITIES) - 1, np.uint16)
        pair_share[here] = share
        share, pair_left, *of_pairs = shares(pair[~is_pair], n[~is_pair], len(known))
        write_part(model.part("followers", key[0].as_py()),
                   named("first", encode(words)) | {"first_left": word_left}
                   | named("second", encode(word.astype(np.uint64) << bits | known & mask))
                   | {"second_share": pair_share, "second_left": pair_left}
                   | named("third", encode(grams[~is_pair])) | {"third_share": share})
        edges = [(key[0].as_py(), slot + end, int(contexts[i].astype(np.int64)), int(several[i]), int(total[i]))
                 for slot, contexts, (several, total) in ((0, words, of_words), (2, known, of_pairs))
                 for end, i in enumerate(sorted({0, len(contexts) - 1})) if total[i]]
        return pa.table([pa.array([e[i] for e in edges], pa.int64()) for i in range(5)],
                        ["part", "slot", "context", "successors", "total"])
    return run


def train(docs: DataFrame, discount: float = DISCOUNT, parts: int = 64) -> NgramModel:
    """Learn a model from all texts of (doc_id, text); a null text is an empty document.

    All words are counted, and every word that follows another one or two, however rare. The
    model grows by one more part for every PART_TOKENS tokens. It holds up to 2**32 - 1 words.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    words = (docs.mapInArrow(_count_words, "key bigint, n bigint").groupBy("key")
             .agg(F.sum("n").alias("n"))).checkpoint()
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    if distinct >= 2**32:
        raise ValueError(f"{distinct} different words are more than a model can number")
    parts += tokens // PART_TOKENS
    none = np.zeros(parts, np.int64)
    model = NgramModel(scratch_path(spark, "ngrams"), parts, tokens, distinct, none, none,
                       np.zeros(0, np.uint64), np.zeros(0), np.ones((parts, 4)))

    part = F.shiftrightunsigned("key", 1) % parts  # as in Scorer.words
    sizes = np.zeros((2, parts), np.int64)
    for row in words.groupBy(part.alias("part")).applyInArrow(
            _write_words(model), "part bigint, n bigint, tokens bigint").collect():
        sizes[:, row["part"]] = row["n"], row["tokens"]
    model.before, model.tokens_before = np.cumsum(sizes, axis=1) - sizes
    followers = docs.mapInArrow(_count_followers(model),
                                "part bigint, pairs binary, grams binary, counts binary")
    # At most four rows a part.
    edges = followers.groupBy("part").applyInArrow(
        _write_followers(model, discount),
        "part bigint, slot bigint, context bigint, successors bigint, total bigint").toPandas()
    context = edges["context"].to_numpy(np.int64).view(np.uint64)
    model.cut, place = np.unique(context, return_inverse=True)
    total = np.bincount(place, edges["total"], len(model.cut))
    model.cut_left = discount * np.bincount(place, edges["successors"], len(model.cut)) / total
    model.scales[edges["part"].to_numpy(np.int64), edges["slot"].to_numpy(np.int64)] = edges["total"] / total[place]
    return model


class Scorer:
    """Scores documents inside a task, from the mapped parts of a model. It keeps up to HELD_BYTES
    of them open; others are opened when a stretch of text needs them."""

    def __init__(self, model: NgramModel):
        self.model, self.open, self.room = model, {}, HELD_BYTES
        self.spread = model.tokens + 0.5 * (model.distinct + 1)

    def part(self, kind: str, number: int, types: dict[str, type]) -> dict[str, np.ndarray] | None:
        if (kind, number) in self.open:
            return self.open[kind, number]
        arrays = map_part(self.model.part(kind, number), types)
        size = sum(a.nbytes for a in arrays.values()) if arrays else 0
        if size <= self.room:
            self.room -= size
            self.open[kind, number] = arrays
        return arrays

    def words(self, tokens: np.ndarray) -> tuple[Words, np.ndarray]:
        """The distinct words among tokens, and which of them each token is."""
        codes, which = np.unique(tokens, return_inverse=True)
        found = Words(np.zeros(len(codes), np.uint64), *np.zeros((2, len(codes)), np.int64))
        part = ((codes >> np.uint64(1)) % np.uint64(self.model.parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        for at in np.split(order, run_starts(part[order])[1:]):
            k = int(part[at[0]])
            if arrays := self.part("words", k, level("word") | {"start": np.int64}):
                i = opened("word", arrays).find(codes[at])
                at, i = at[i >= 0], i[i >= 0]
                start = arrays["start"]
                found.number[at] = self.model.before[k] + i + 1
                found.count[at], found.start[at] = start[i + 1] - start[i], self.model.tokens_before[k] + start[i]
        return found, which

    def _left(self, contexts: np.ndarray, left: np.ndarray) -> np.ndarray:
        """What contexts leave to shorter ones, with the totals of those that parts have in common."""
        if len(self.model.cut):
            i = np.searchsorted(self.model.cut, contexts).clip(max=len(self.model.cut) - 1)
            return np.where(self.model.cut[i] == contexts, self.model.cut_left[i], left)
        return left

    def _scaled(self, share: np.ndarray, context: np.ndarray, contexts: int, ends: np.ndarray) -> np.ndarray:
        """Shares of successors, given within a part, of all that follows their contexts."""
        return share * np.where(context == 0, ends[0], np.where(context == contexts - 1, ends[1], 1.0))

    def probabilities(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per token: its count, and its probability by single words and by the model."""
        distinct, which = self.words(tokens)
        counts = distinct.count[which]
        single = (counts + 0.5) / self.spread
        pairs = Pairs(self.model, distinct, which, lengths)
        bits, mask = pairs.bits, np.uint64(2**self.model.bits - 1)
        triples, triple = np.unique(pairs.triples(), return_inverse=True)
        grams, at = pairs.with_pairs(triples)
        is_pair = np.zeros(len(grams), bool)
        is_pair[at + np.arange(len(at))] = True
        share = np.zeros(len(grams))
        word_left, pair_left = np.ones((2, len(pairs.known)))
        for part, some, theirs in pairs.by_part(grams):
            trie = self.part("followers", part, level("first") | {"first_left": np.uint16} | level("second")
                             | {"second_share": np.uint16, "second_left": np.uint16} | level("third")
                             | {"third_share": np.uint16})
            if not trie:
                continue
            first, second, third = (opened(name, trie) for name in ("first", "second", "third"))
            word = pairs.known[some] >> bits
            runs = run_starts(word)
            i = np.repeat(first.find(word[runs]), np.diff(runs, append=len(word)))
            there = np.flatnonzero(i >= 0)
            word_left[some][there] = PROBABILITIES[trie["first_left"][i[there]]]
            j = np.full(len(i), -1)
            j[there] = second.find(i[there].astype(np.uint64) << bits | pairs.known[some][there] & mask)
            there = np.flatnonzero(j >= 0)
            pair_left[some][there] = PROBABILITIES[trie["second_left"][j[there]]]

            pair, ends = (grams[theirs] >> bits).astype(np.int64) - some.start, self.model.scales[part]
            own = np.flatnonzero(is_pair[theirs] & (j[pair] >= 0))
            share[theirs][own] = self._scaled(PROBABILITIES[trie["second_share"][j[pair[own]]]],
                                              i[pair[own]], first.n, ends[:2])
            rest = np.flatnonzero(~is_pair[theirs] & (j[pair] >= 0))
            k = third.find(j[pair[rest]].astype(np.uint64) << bits | grams[theirs][rest] & mask)
            rest, k = rest[k >= 0], k[k >= 0]
            share[theirs][rest] = self._scaled(PROBABILITIES[trie["third_share"][k]], j[pair[rest]], second.n, ends[2:])
        word_left = self._left(pairs.known >> bits, word_left)
        pair_left = np.where(pairs.known >> bits > 0, self._left(pairs.known, pair_left), 1)
        p = share[is_pair][pairs.place] + word_left[pairs.place] * single
        p[pairs.later] = (share[~is_pair][triple]
                          + pair_left[pairs.place[np.flatnonzero(pairs.later) - 1]] * p[pairs.later])
        return counts, single, p

    def __call__(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per document: known tokens, and log10 probability by single words and by the model."""
        starts = np.cumsum(lengths) - lengths
        counts, single, p = self.probabilities(tokens, lengths)
        return (np.add.reduceat((counts > 0).astype(np.int64), starts),
                np.add.reduceat(np.log10(single), starts), np.add.reduceat(np.log10(p), starts))


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """For every row of (doc_id, text): doc_id, n_tokens (words and one end), n_known (tokens
    seen in training), base_score (log10 probability by word counts alone) and score (log10
    probability by the model). A null or empty text is an end alone; a word never seen gets
    the share of half an occurrence. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        scorer = Scorer(shared.value)
        for ids, lengths, tokens in token_chunks(batches):
            known, base, full = scorer(tokens, lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths), pa.array(known), pa.array(base), pa.array(full)],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
