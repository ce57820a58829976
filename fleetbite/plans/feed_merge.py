"""Upsert of the order feed into the order table.

Accepted feed rows (typed by `conform_feed`) with an order id replace the stored order of
that id; new ids are added. For an id the feed row of the highest batch wins; within that
batch the greatest points win (nulls lowest), then the greatest date, time, type and
customer. Merging the same feed again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbite.sources.feed import conform_feed, reject_feed

ORDER_COLUMNS = ["order_id", "order_date", "order_time", "order_type", "points", "customer_id"]


def feed_winners(accepted: DataFrame, *keys: str) -> DataFrame:
    """batch_id and order columns of the feed row that wins, per key."""
    ranked = F.struct("batch_id", "points", "order_date", "order_time", "order_type", "customer_id")
    return (accepted.where(F.col("order_id").isNotNull())
            .groupBy(*keys).agg(F.max(ranked).alias("_w"))
            .select("order_id", *[f"_w.{c}" for c in ("batch_id", *ORDER_COLUMNS[1:])]))


def order_versions(orders: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every version of each order: the stored one, then each batch whose merge changed it.

    Returns order_id, version (from 1), from_batch (null for the stored row), to_batch (the
    batch that replaced it, null while it holds) and the other order columns. A re-sent order
    that changes nothing adds no version.
    """
    stored = orders.select(F.lit(None).cast("bigint").alias("batch_id"), *ORDER_COLUMNS).dropDuplicates(
        ["order_id"])
    in_time = Window.partitionBy("order_id").orderBy(F.col("batch_id").asc_nulls_first())
    values = F.struct(*ORDER_COLUMNS[1:])
    changes = (stored.unionByName(feed_winners(accepted, "order_id", "batch_id"))
               .withColumn("_before", F.lag(values).over(in_time))
               .where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before"))))
    return changes.select(
        "order_id", F.row_number().over(in_time).alias("version"), F.col("batch_id").alias("from_batch"),
        F.lead("batch_id").over(in_time).alias("to_batch"), *ORDER_COLUMNS[1:])


def merge_order_feed(orders: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per order id of either input, feed winners replacing stored rows.

    The winner per id is a max over a struct ordered by the tie rules, an aggregate with
    map-side partial results, so an id re-sent many times is still combined per task.
    """
    winners = feed_winners(accepted, "order_id").select(*ORDER_COLUMNS)
    kept = (orders.select(*ORDER_COLUMNS).dropDuplicates(["order_id"])
            .join(winners.select("order_id"), "order_id", "left_anti"))
    return kept.unionByName(winners)


def order_feed_merge(spark: SparkSession, orders: DataFrame, feed: DataFrame, target: str,
                     quarantine: str) -> DataFrame:
    """Quarantine the rejected feed rows, write the merged order table to `target`
    (replacing it as a whole, so a rerun gives the same table) and return it."""
    reject_feed(feed).write.mode("overwrite").parquet(quarantine)
    merge_order_feed(orders, conform_feed(feed)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
