"""One function per corpus job, taking a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbite.llm import (decontamination, exact_dedup, fill_in_middle, languages, licenses, mixing,
                           ngram_model, packing, sharding)
from fleetbite.llm.near_duplicates import near_duplicate_groups
from fleetbite.llm.ordering import running_total

TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = 2
SHARDS = 24


def documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/documents.parquet")


def held_out(parts: int, part: int):
    """True for one part in `parts` of all documents, chosen by the CRC-32 of doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Sampling weight by quality label: good documents weigh four times as much as bad ones."""
    labels = spark.read.parquet(f"{path}/labels.parquet")
    return labels.select("doc_id", F.when(F.col("quality") == 1, 2.0).when(
        F.col("quality") == 0, 0.5).otherwise(1.0).alias("quality"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 and again for the sources in order of code point, null last."""
    sources = running_total(docs.select("source").distinct(), mixing.source_order(), F.lit(1), "rank")
    cycle = F.array(*[F.lit(w) for w in (5.0, 2.0, 1.0)])
    return sources.select("source", F.get(cycle, (F.col("rank") % 3).cast("int")).alias("weight"))


def mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = documents(spark, path).select("doc_id", "source", mixing.word_count("text").alias("size"))
    docs = docs.join(document_quality(spark, path), "doc_id", "left")
    mixed = mixing.mix_sources(docs, source_weights(docs), max_passes=3.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def license_scan(spark: SparkSession, path: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return licenses.scan_licenses(documents(spark, path))


def pack(spark: SparkSession, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each token of the corpus lies in training sequences of at most 4096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = packing.pack_documents(documents(spark, path), f"{folder}/{TOKENIZER}", END_OF_TEXT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def shard(spark: SparkSession, path: str) -> DataFrame:
    """A reproducible shuffle of all documents into shards of equally many rows."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, path).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(docs, ["doc_id"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """The group of identical texts that each document belongs to, and which one stays."""
    return exact_dedup.duplicate_groups(documents(spark, path))


def identify_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, path)
    model = languages.fit_languages(docs.where(~held_out(4, 2)))
    predicted = docs.select("doc_id", held_out(4, 2).alias("held_out"),
                            languages.predict_language(docs, model).alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                            F.col("found.score").alias("score"))


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(documents(spark, path))


def score_texts(spark: SparkSession, path: str) -> DataFrame:
    """How well a model of four fifths of the documents predicts each document."""
    docs = documents(spark, path)
    model = ngram_model.train(docs.where(~held_out(5, 1)))
    scores = ngram_model.score(docs, model)
    return scores.select("doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def find_benchmark_passages(spark: SparkSession, path: str) -> DataFrame:
    """How much of each document is taken from test questions and answers, and from which."""
    items = spark.read.parquet(f"{path}/benchmark.parquet")
    found = decontamination.find_passages(documents(spark, path).select("doc_id", "text"), items)
    hit = decontamination.words_found()
    return found.select("doc_id", "found.n_words", hit.alias("n_hit"),
                        F.size("found.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def middle_examples(spark: SparkSession, path: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, each proved to hold its whole text."""
    made = fill_in_middle.fill_in_middle(documents(spark, path).select("doc_id", "text"))
    return made.select("doc_id", "example.n", "example.form", "example.prefix_chars",
                       "example.middle_chars", F.sha2("example.output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.original_text(), 256).alias("restored_sha256"))
