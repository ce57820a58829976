"""Exact de-duplication of texts that stays even when one text makes up much of the corpus.

Equal texts are merged in three steps: inside each task, then per group of tasks (the salt),
then over the whole corpus. Each step groups by the full text, so texts are only ever merged
when identical, and no task receives more rows of one text than there are tasks or salts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def merge_copies(docs: DataFrame, salts: int = SALTS, size: str = "group_size") -> DataFrame:
    """One row per distinct text: the columns of the row with the largest doc_id, and column
    `size`, the number of rows with that text.

    A null text counts as empty. A null doc_id is lower than any other; rows with equal ids
    are decided by their other columns. An empty table gives an empty result. A column named
    like `size` is replaced; all other columns must be of types that Spark can order.
    """
    docs = docs.drop(size)
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select(
        F.coalesce("text", F.lit("")).alias("_text"),
        F.struct("doc_id", F.col("text").isNotNull().alias("filled"), F.struct(
            F.lit(0).alias("_"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(rest)]).alias("rest")).alias("_row"),
        F.lit(1).cast("bigint").alias("_n"),
        (F.spark_partition_id() % salts).alias("_salt"))
    keep = [F.max("_row").alias("_row"), F.sum("_n").alias("_n")]
    by_salt = rows.groupBy("_salt", F.xxhash64("_text").alias("_digest"), "_text").agg(*keep)
    merged = by_salt.groupBy("_digest", "_text").agg(*keep)
    kept = {c: F.col(f"_row.rest.c{i}") for i, c in enumerate(rest)}
    kept |= {"doc_id": F.col("_row.doc_id"), "text": F.when(F.col("_row.filled"), F.col("_text"))}
    return merged.select(*[kept[c].alias(c) for c in docs.columns], F.col("_n").alias(size))


def duplicate_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """For every row: doc_id, keep_id (the row of its group that stays), group_size, kept and
    text_sha256. Columns other than doc_id and text are ignored.

    Groups come from `merge_copies`. Rows find theirs by SHA-256, and only texts that occur
    more than once take part in that join; two different texts with one digest stop the job.
    """
    docs = docs.select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    merged = merge_copies(docs, salts).where("group_size > 1").select(
        digest.alias("text_sha256"), F.col("doc_id").alias("_keep"), "group_size")
    groups = merged.groupBy("text_sha256").agg(
        F.max("_keep").alias("_keep"), F.max("group_size").alias("_size"),
        F.count(F.lit(1)).alias("_texts"))
    checked = groups.withColumn("_size", F.when(F.col("_texts") == 1, F.col("_size")).otherwise(
        F.raise_error(F.lit("two different texts share one SHA-256 digest")).cast("bigint")))
    found = docs.select("doc_id", digest.alias("text_sha256")).join(checked, "text_sha256", "left")
    keep = F.when(F.col("_size").isNull(), F.col("doc_id")).otherwise(F.col("_keep"))
    return found.select("doc_id", keep.alias("keep_id"),
                        F.coalesce("_size", F.lit(1)).alias("group_size"),
                        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")
