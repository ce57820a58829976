"""Profiles of tables that grow by files: only new files are read, and their figures merged.

What is stored of a column has a fixed size, however many rows it had: counts, the least and
greatest value, a HyperLogLog sketch of its distinct values and a KLL sketch of its quantiles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetbite.plans import commits

# 2**14 registers: a standard error of 0.8% in the number of distinct values.
DISTINCT_BITS = 14
# Ranks are off by less than half a percent.
QUANTILE_SIZE = 800


def _column_profile(field: T.StructField):
    """One struct of figures for a column; numbers are compared as numbers, all else as text."""
    value, number = F.col(field.name), isinstance(field.dataType, T.NumericType)
    ordered = F.struct((value if number else F.lit(None)).cast("decimal(38,6)").alias("number"),
                       value.cast("string").alias("text"))
    present = F.when(value.isNotNull(), ordered)
    quantiles = F.kll_sketch_agg_double(value.cast("double"), QUANTILE_SIZE) if number else F.lit(None).cast("binary")
    return F.struct(
        F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"), F.min(present).alias("least"), F.max(present).alias("greatest"),
        # The sketch skips empty strings, so no value goes in without a mark.
        F.hll_sketch_agg(F.concat(F.lit("="), value.cast("string")), DISTINCT_BITS).alias("distinct_sketch"), quantiles.alias("quantile_sketch"))


def profile_rows(df: DataFrame, table: str) -> DataFrame:
    """One row of mergeable figures per column, from one pass over the rows."""
    figures = F.array(*[_column_profile(field) for field in df.schema.fields])
    return df.agg(figures.alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns"))


def add_files(spark: SparkSession, store: str, files: Mapping[str, Sequence[str]]) -> int:
    """Profile the Parquet files of each table that `store` does not know yet, and add their
    figures to it. Returns how many there were. Files are known by their path; a run that stops
    adds none of them."""
    parts = commits.entries(spark, store)
    known = {r["file"] for r in spark.read.parquet(*[f"{part}/files" for _, part in parts]).collect()} if parts else set()
    new = {table: sorted(set(paths) - known) for table, paths in files.items()}
    rows = [(table, path) for table, paths in new.items() for path in paths]
    if not rows:
        return 0
    folder, profiles = commits.new_folder(store), None
    for table, paths in new.items():
        if paths:
            found = profile_rows(spark.read.parquet(*paths), table)
            profiles = profiles.unionByName(found) if profiles else found
    profiles.write.parquet(f"{folder}/profiles")
    spark.createDataFrame(rows, "table_name string, file string").coalesce(1).write.parquet(f"{folder}/files")
    commits.complete(spark, store, parts[-1][0] + 1 if parts else 1, folder)
    return len(rows)


def table_profiles(spark: SparkSession, store: str) -> DataFrame:
    """Per table and column, over all files added: row_count, null_count, distinct_count (about),
    min_value and max_value as text, and for numbers the median (about)."""
    stored = spark.read.parquet(*[f"{part}/profiles" for _, part in commits.entries(spark, store)])
    merged = stored.groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.min("least").alias("least"), F.max("greatest").alias("greatest"),
        F.hll_union_agg("distinct_sketch").alias("distinct_sketch"),
        F.kll_merge_agg_double("quantile_sketch").alias("quantile_sketch"))
    filled = F.col("row_count") > F.col("null_count")
    median = F.when(filled & F.col("least.number").isNotNull(),
                    F.kll_sketch_get_quantile_double("quantile_sketch", F.lit(0.5)))
    return merged.select("table_name", "column_name", "row_count", "null_count",
                         F.when(filled, F.hll_sketch_estimate("distinct_sketch")).otherwise(0).alias("distinct_count"),
                         F.col("least.text").alias("min_value"), F.col("greatest.text").alias("max_value"),
                         median.alias("median"))
