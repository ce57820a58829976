"""Groups of documents whose word shingles overlap, found by joining parity sketches.

A document's shingles are dealt to a fixed number of blocks by their hash, and each block keeps
only the parity of its bits: every shingle flips one bit of a very long bit vector, stored as
the exclusive or of the shingles' codes. A shingle that only one of two documents has changes
one block at most, so the number of blocks that differ never exceeds the number of shingles
that differ. Two documents that are alike enough must therefore agree in many blocks. Each
document offers just as many of its blocks, rarest first, as it takes to meet every partner in
at least one. Pairs that meet are first held against a short sketch, whose Hamming distance is no
more than the number of shingles that differ either, and then verified on their full sets.
Documents with the same set of shingles are told by its digest, and one of them stands for all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbite.llm.components import connected_components
from fleetbite.llm.words import run_starts, scramble, shingles, texts
from fleetbite.session import ensure_checkpoint_dir

COUNTERS = 1 << 18
FILTER_BITS = 1 << 25
SKETCH_WORDS = 16
ROWS = 200_000


def size_bands(n: int, percent: int) -> Iterator[tuple[int, int]]:
    """Bands in which a set of n shingles can have partners, and the most differences it can
    have with one there. A band holds pairs with 2**(band-1) to 2**band - 1 differences at most."""
    def differences(partner: int) -> int:
        return (n + partner) * (100 - percent) // (100 + percent)

    low, high = differences(-(-n * percent // 100)), differences(n * 100 // percent)
    for band in range(low.bit_length(), high.bit_length() + 1):
        yield band, min(high, (1 << band) - 1)


def parity_blocks(codes: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys of the blocks that hold shingles, the blocks' numbers, and the number of blocks.
    Codes are sorted, and so are their blocks. There are twice as many blocks as differences,
    so common blocks can be left out."""
    blocks = (2 << band) + 6
    block = (codes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    first = run_starts(block)
    parity = np.bitwise_xor.reduceat(scramble(codes), first)
    return scramble(parity + (block[first] << np.uint64(8)) + np.uint64(band)), block[first], blocks


def offered_keys(codes: np.ndarray, band: int, differences: int, seen: np.ndarray) -> np.ndarray:
    """The first differences + 1 blocks in an order shared by all documents: rarest first by
    the estimate in `seen`, empty blocks last. Partners agree in all but `differences` blocks,
    so the first so many of both have one in common."""
    keys, used, blocks = parity_blocks(codes, band)
    need = differences + 1
    if len(keys) > need:
        rarity = seen[keys % np.uint64(len(seen))]
        return keys[np.lexsort((keys, rarity))[:need]]
    empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), used)[:need - len(keys)]
    return np.concatenate([keys, scramble((empty << np.uint64(8)) + np.uint64(band))])


def short_sketch(codes: np.ndarray) -> np.ndarray:
    """Bits that each tell the parity of the number of shingles that fall on them: a power of two
    of at least one bit for a shingle, and SKETCH_WORDS * 64 or more."""
    bits = max(SKETCH_WORDS * 64, 1 << (len(codes) - 1).bit_length())
    flips = np.bincount((codes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").view(np.int64)


def in_batches(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ROWS rows from tuples of equally long 64-bit arrays."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[0])
        if size >= ROWS:
            yield _batch(held, names)
            held, size = [], 0
    if held:
        yield _batch(held, names)


def _batch(held: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = [np.concatenate(c).astype(np.int64, copy=False) for c in zip(*held, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _described(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of (counter or doc_id, number, sketch, digest); counters have neither of the last."""
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
         pa.array([r[2] for r in rows], pa.list_(pa.int64())), pa.array([r[3] for r in rows], pa.binary())],
        ["id", "n", "sketch", "digest"])


def _sizes_and_blocks(percent: int) -> Callable:
    """Per document its number of shingles, short sketch and digest; per task how often the blocks of
    each counter occur."""
    def run(batches):
        counts, rows = np.zeros(COUNTERS, np.int64), []
        for doc_id, text in texts(batches):
            codes = shingles(text)
            for band, _ in size_bands(len(codes), percent) if len(codes) else ():
                np.add.at(counts, parity_blocks(codes, band)[0] % np.uint64(COUNTERS), 1)
            rows.append((doc_id, len(codes), short_sketch(codes), blake2b(codes, digest_size=16).digest()))
            if len(rows) == 5000:
                yield _described(rows)
                rows = []
        yield _described(rows)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.nulls(len(used), pa.list_(pa.int64())),
             pa.nulls(len(used), pa.binary())], ["id", "n", "sketch", "digest"])
    return run


def _keys(percent: int, seen, wanted) -> Callable:
    """Keys that the documents offer whose id may be among the wanted ones."""
    def run(batches):
        def rows():
            for doc_id, text in texts(only_wanted(batch, wanted.value) for batch in batches):
                codes = shingles(text)
                for band, differences in size_bands(len(codes), percent) if len(codes) else ():
                    keys = offered_keys(codes, band, differences, seen.value)
                    yield keys.view(np.int64), np.full(len(keys), doc_id)
        yield from in_batches(rows(), ["key", "doc_id"])
    return run


def id_filter(ids: DataFrame):
    """A broadcast filter of FILTER_BITS bits that lets these ids through, and few others as
    long as there are not many more ids than bits."""
    def bits(batches):
        found = np.zeros(FILTER_BITS // 8, np.uint8)
        for batch in batches:
            bit = scramble(np.unique(batch.column(0).to_numpy()).astype(np.uint64)) % np.uint64(FILTER_BITS)
            np.bitwise_or.at(found, (bit >> np.uint64(3)).astype(np.int64),
                             (1 << (bit & np.uint64(7))).astype(np.uint8))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used].astype(np.int64))],
                                         ["at", "bits"])

    found = ids.mapInArrow(bits, "at bigint, bits bigint").groupBy("at").agg(
        F.bit_or("bits").alias("bits")).toPandas()
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    wanted[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return ids.sparkSession.sparkContext.broadcast(wanted)


def only_wanted(batch: pa.RecordBatch, wanted: np.ndarray) -> pa.RecordBatch:
    ids = batch.column(0).to_numpy()
    bit = (scramble(ids.astype(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)
    return batch.filter(pa.array((wanted[bit >> 3] >> (bit & 7) & 1).astype(bool)))


def _sets(wanted) -> Callable:
    """Shingles of the documents whose id may be among the wanted ones."""
    def run(batches):
        for batch in batches:
            batch = only_wanted(batch, wanted.value)
            for start in range(0, batch.num_rows, 200):
                found = [(i, shingles(t).view(np.int64)) for i, t in texts([batch.slice(start, 200)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in found], pa.int64()),
                     pa.array([s for _, s in found], pa.list_(pa.int64()))], ["doc_id", "shingles"])
    return run


def linked(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets of shingles overlap by at least `percent` of their union.

    Sets are made only for documents that a fixed-size filter of the pairs' ids lets through.
    """
    wanted = id_filter(pairs.select(F.explode(F.array("a", "b")).alias("id")))
    sets = docs.mapInArrow(_sets(wanted), "doc_id bigint, shingles array<bigint>")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b").where(
        100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b"))


def bits_apart(a: str, b: str) -> Column:
    """Hamming distance of two sketches. The longer one is folded to the width of the other: its
    parts, laid over each other, are the sketch that the same shingles have at that width."""
    width = F.least(F.size(a), F.size(b))

    def folded(sketch: str) -> Column:
        parts = F.sequence(F.lit(0), (F.size(sketch) / width).cast("int") - 1)
        return F.when(F.size(sketch) == width, F.col(sketch)).otherwise(F.transform(
            F.sequence(F.lit(0), width - 1), lambda i: F.aggregate(
                parts, F.lit(0).cast("bigint"), lambda bits, part: bits.bitwiseXOR(F.get(sketch, i + part * width)))))

    return F.aggregate(F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda total, n: total + n)


def may_link(percent: int) -> Column:
    """Whether the sizes n_a, n_b and sketches sketch_a, sketch_b of two documents allow a link."""
    low, high = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    return F.when(100 * low >= percent * high, bits_apart("sketch_a", "sketch_b") * (100 + percent)
                  <= (low + high) * (100 - percent)).otherwise(False)


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """For every row of (doc_id, text): doc_id, n_shingles and component_id, the lowest doc_id
    that links lead to. Two documents are linked when their sets of distinct five-word
    shingles have at least `percent` of their union in common.

    A null text or one without words has no shingles and no links. A row without an id has no
    component; rows that share an id are taken for one document. Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select("doc_id", "text")
    described = docs.mapInArrow(_sizes_and_blocks(percent),
                                "id bigint, n bigint, sketch array<bigint>, digest binary").checkpoint()
    counts = described.where("sketch is null").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(COUNTERS, np.int64)
    seen[counts["id"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    sizes = described.where("sketch is not null")
    docs = docs.where("doc_id is not null")
    # Of documents with one set of shingles, the lowest looks for partners.
    copies = sizes.where("id is not null and n > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("n").alias("n"),
        F.any_value("sketch").alias("sketch")).checkpoint()
    keys = docs.mapInArrow(_keys(percent, spark.sparkContext.broadcast(seen), id_filter(copies.select("id"))),
                           "key bigint, doc_id bigint")
    same = Window.partitionBy("key")
    shared = keys.withColumn("members", F.count(F.lit(1)).over(same)).where("members > 1").checkpoint()
    # Each key's documents are compared with one of them: the one that shares most blocks with
    # others, as the original of many edited copies does. Where that leaves more than one
    # component among them, documents of different components are compared as well.
    common = shared.groupBy("doc_id").agg(F.sum("members").alias("common"))
    centres = shared.join(common, "doc_id").groupBy("key").agg(
        F.max(F.struct("common", (-F.col("doc_id")).alias("id"))).alias("best")).select("key", (-F.col("best.id")).alias("centre"))
    a, b = [copies.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"),
                         F.col("sketch").alias(f"sketch_{x}")) for x in "ab"]
    pairs = (shared.join(centres, "key").where("centre <> doc_id")
             .select(F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b"))
             .distinct().join(a, "a").join(b, "b").where(may_link(percent)).select("a", "b").checkpoint())
    repeated = copies.where("copies > 1").select("digest", F.col("id").alias("first"))
    several = sizes.groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low <> high")
    one_id = (sizes.select("id", "digest").join(several.select("id"), "id").join(repeated, "digest")
              .select(F.col("id").alias("a"), F.col("first").alias("b")))
    links = linked(docs, pairs, percent).unionByName(one_id).checkpoint()
    groups = connected_components(links).checkpoint()
    more = remaining_pairs(shared, groups, copies.drop("digest", "copies"), percent).checkpoint()
    if not more.isEmpty():
        links = links.unionByName(linked(docs, more, percent)).checkpoint()
        groups = connected_components(links)
    of_copies = repeated.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("of_copies"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("of_copies", "component", "id"))
    return (sizes.select("id", "n", "digest").join(of_copies, "digest", "left").join(groups, "id", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id")))


def remaining_pairs(shared: DataFrame, groups: DataFrame, sizes: DataFrame,
                    percent: int) -> DataFrame:
    """Pairs that share a key but no component, and may be linked. Most documents of a key
    usually form one component; only those outside it are compared with the others, so a
    large group of copies costs no more than its size."""
    rows = (shared.where("members > 2").select("key", F.col("doc_id").alias("id")).distinct()
            .join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")))
    open_keys = (rows.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("key").agg(
        F.max_by("component", "n").alias("main"), F.count(F.lit(1)).alias("components"))
        .where("components > 1").select("key", "main"))
    rows = rows.join(open_keys, "key").join(sizes, "id")
    left, right = [rows.select("key", "main", *[F.col(c).alias(f"{c}_{x}") for c in (
        "id", "component", "n", "sketch")]) for x in "ab"]
    return (left.where("component_a <> main").join(right.drop("main"), "key")
            .where((F.col("component_a") != F.col("component_b")) & may_link(percent))
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())
