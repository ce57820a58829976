"""Distributed prefix aggregates without a global window.

A window without PARTITION BY puts every row in one task. Instead, the distinct keys are
aggregated, range-partitioned across the cluster and materialized; each key then gets the
aggregate of all keys before it as a running aggregate inside its partition, combined with
the aggregate of all earlier partitions. Those partition totals are one row per partition
(bounded by the partition count, not by the data), so they are combined on the driver, the
same way `RDD.zipWithIndex` numbers rows. Only distinct keys are ranked, so a key held by a
third of the rows is still one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbite.session import ensure_checkpoint_dir


def prefix_before(
    df: DataFrame,
    key: str,
    out: str,
    value: str | None = None,
    how: str = "sum",
    descending: bool = False,
) -> DataFrame:
    """Add column `out`: over rows whose `key` is strictly lower (strictly greater with
    `descending`), the sum (`how="sum"`, row count when `value` is None) or the maximum
    (`how="max"`) of `value`. Rows with a null key get null; with no earlier rows the sum is 0
    and the maximum null."""
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    spark = df.sparkSession
    if how == "sum":
        per_key = F.count(F.lit(1)) if value is None else F.sum(value)
    else:
        per_key = F.max(value)
    agg = F.sum if how == "sum" else F.max
    keys = df.where(F.col(key).isNotNull()).groupBy(key).agg(per_key.alias("_w"))
    order = F.col(key).desc() if descending else F.col(key).asc()
    # No fixed partition count: adaptive execution may merge neighbouring ranges of a small
    # key set, and merged ranges are still contiguous in key order.
    ranged = keys.repartitionByRange(order).withColumn("_pid", F.spark_partition_id())
    # The range split is sampled; materialize it so every use below sees the same split.
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    totals = sorted((r["_pid"], r["_t"]) for r in
                    ranged.groupBy("_pid").agg(agg("_w").alias("_t")).collect())
    offsets, running = [], None
    for pid, total in totals:
        offsets.append((pid, running))
        if total is not None:
            running = total if running is None else (running + total if how == "sum" else max(running, total))
    offset_type = ranged.schema["_w"].dataType.simpleString()
    offset_df = spark.createDataFrame(offsets, f"_pid int, _offset {offset_type}")
    in_part = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_before", agg("_w").over(in_part)).join(offset_df, "_pid")
    if how == "sum":
        result = F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0))
        result = result.cast("bigint") if value is None else result
    else:
        result = F.greatest(F.col("_offset"), F.col("_before"))
    return df.join(within.select(key, result.alias(out)), key, "left")


def weight_before(df: DataFrame, key: str, out: str, weight: str | None = None,
                  descending: bool = False) -> DataFrame:
    """Add column `out`: the total `weight` (row count when None) of rows whose `key` is
    strictly lower (strictly greater with `descending`). Null keys get a null result."""
    return prefix_before(df, key, out, weight, "sum", descending)


def dense_index(df: DataFrame, key: str, out: str) -> DataFrame:
    """Number the distinct non-null values of `key` 0, 1, 2, ... in ascending order."""
    distinct = df.select(key).where(F.col(key).isNotNull()).distinct()
    return weight_before(distinct, key, out)
