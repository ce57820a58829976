"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, folder of the tables): documents without a known
language go; of identical texts one stays; of each group of near copies one stays; the sources
are mixed by weight; and what is left is tokenised and packed. All stages but the last return
documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbite.llm import exact_dedup, jobs, languages, mixing, near_duplicates, packing
from fleetbite.session import scratch_path

LEAST_CERTAINTY = 0.5


def unused(docs: DataFrame, name: str) -> str:
    """A name for a helper column that no column of `docs` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised: those without text or letters, and
    those that no language fits with a probability of at least LEAST_CERTAINTY. Where no
    document names its language, only those without text or letters go."""
    model = languages.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = unused(docs, "found")
    return docs.withColumn(found, languages.predict_language(docs, model)).where(
        (F.col(found)["lang"] != "und") & (F.col(found)["score"] >= LEAST_CERTAINTY)).drop(found)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of identical texts, keep the document with the largest id."""
    size = unused(docs, "group_size")
    return exact_dedup.merge_copies(docs, size=size).drop(size)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the lowest id. Documents without
    an id stay."""
    groups = near_duplicates.near_duplicate_groups(docs)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its share of all words.
    Documents without an id stay once."""
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size")).join(
        jobs.document_quality(spark, sf_dir), "doc_id", "left")
    mixed = mixing.mix_sources(sized, jobs.source_weights(docs))
    copies, copy = unused(docs, "copies"), unused(docs, "copy")
    drawn = mixed.where("doc_id is not null").groupBy("doc_id").agg(F.max("copies").alias(copies))
    times = F.coalesce(copies, F.lit(1)).cast("int")
    return (docs.join(drawn, "doc_id", "left").where(times > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), times))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of equal cost."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    return packing.pack_documents(docs, tokenizer, jobs.END_OF_TEXT)


STAGES = [
    ("languages", keep_known_languages),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("mix", mix_by_weight),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. What a stage keeps is written to the shared folder
    and read again by the next one."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        kept = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return STAGES[-1][1](spark, docs, sf_dir)
