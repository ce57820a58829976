"""Mixing the sources of a corpus to target weights, in words.

Each source gets a budget of words in proportion to its weight. A source whose budget exceeds
its size is repeated in complete passes first; what remains is filled with documents sampled
without replacement, better documents more likely (Efraimidis-Spirakis keys).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbite.llm.ordering import running_total
from fleetbite.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words, parted by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_order() -> list[Column]:
    """Sources by code point, null last."""
    return [F.col("source").isNull(), F.col("source")]


def source_targets(sources: DataFrame, max_passes: float) -> DataFrame:
    """Add `target` to rows of (source, weight, source_size): all words shared by weight, no
    source above `max_passes` times its size, the excess shared again among the others.

    The share per unit of weight only rises as sources reach their limit, so a few rounds over
    this small table settle it. Null weights count as 0; if every source reaches its limit,
    the total stays below the corpus size.
    """
    limit, weight = F.col("source_size") * F.lit(float(max_passes)), F.coalesce("weight", F.lit(0.0))
    share, full_before = 0.0, -1
    while True:
        full = (limit <= weight * F.lit(share)) if share else F.lit(False)
        now = sources.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("total"),
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)).alias("fixed"),
            F.coalesce(F.sum(F.when(~full, weight)), F.lit(0.0)).alias("open"),
            F.coalesce(F.sum(full.cast("int")), F.lit(0)).alias("full")).first()
        if now["full"] == full_before or not now["open"]:
            break
        share, full_before = (now["total"] - now["fixed"]) / now["open"], now["full"]
    return sources.withColumn("target", F.least(limit, weight * F.lit(float(share))))


def mix_sources(docs: DataFrame, weights: DataFrame, max_passes: float = 3.0,
                seed: int = 0) -> DataFrame:
    """How often each document enters the mix.

    `docs` has doc_id, source, size (words) and quality (a sampling weight; null counts as 1,
    and documents at or below 0 come last); `weights` has source and weight, one row each.
    Returns doc_id, source, size, source_size, target (both of its source), copies and taken
    (copies times size). The documents of a source add up to its target within half the size
    of one document. A null source is a source like any other, null sizes count as 0, and rows
    with equal ids are sampled separately. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "size"), 11)
    uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
    quality = F.greatest(F.coalesce("quality", F.lit(1.0)), F.lit(1e-9))
    rows = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
                       (-F.log(uniform) / quality).alias("_key"))
    ranked = running_total(rows, [*source_order(), F.col("_key"), F.col("doc_id")],
                           F.col("size"), "_before")
    ranked = ranked.checkpoint()
    sources = ranked.groupBy("source").agg(F.sum("size").alias("source_size"),
                                           F.min("_before").alias("_start"))
    sources = sources.join(weights.select(F.col("source").alias("_of"), F.col("weight").cast("double")),
                           F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of").checkpoint()
    targets = source_targets(sources, max_passes).withColumnRenamed("source", "_of")
    size_of = F.greatest(F.col("source_size"), F.lit(1))
    passes = F.floor(F.col("target") / size_of + F.lit(1e-9))
    rest = F.col("target") - passes * F.col("source_size")
    middle = F.col("_before") - F.col("_start") + F.col("size") / 2
    return (ranked.join(targets, F.col("source").eqNullSafe(F.col("_of")))
            .withColumn("copies", (passes + (middle < rest).cast("int")).cast("bigint"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
