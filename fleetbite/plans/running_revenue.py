"""Orders, points and revenue per truck and month, kept current as order exports arrive.

Every version of an order adds its own figures and takes back those of the version before. The
changes of a batch are summed and added to the stored totals, so a batch costs what it changes,
not a new count. What is stored: the figures of each order (one row per version), the value of
each order's lines, and the totals after each batch that changed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbite.functions.exprs import left_join_keyed, line_value
from fleetbite.operators.sales import distinct_lines, distinct_orders, distinct_patrons
from fleetbite.plans import commits
from fleetbite.plans.feed_merge import feed_winners
from fleetbite.schema import Tables
from fleetbite.sources.feed import conform_feed

# What an order adds to the totals of its truck and month.
FIGURES = {"order_count": "bigint", "points": "bigint", "revenue": "decimal(27,2)"}
START = 0


def _figures(orders: DataFrame, patrons: DataFrame, values: DataFrame) -> DataFrame:
    """order_id, batch_id, truck_id, month and the figures. An order without a date or a known
    customer adds nothing."""
    known = patrons.select("customer_id", "truck_id", F.lit(True).alias("known"))
    found = left_join_keyed(orders, known, "customer_id").join(values, "order_id", "left")
    counts = F.coalesce("known", F.lit(False)) & F.col("order_date").isNotNull()
    amounts = {"order_count": F.lit(1), "points": F.col("points"), "revenue": F.col("value")}
    return found.select("order_id", "batch_id", "truck_id", F.trunc("order_date", "month").alias("month"), *[
        F.when(counts, F.coalesce(amounts[name], F.lit(0))).otherwise(0).cast(dtype).alias(name)
        for name, dtype in FIGURES.items()])


def _summed(changes: DataFrame) -> DataFrame:
    return (changes.groupBy("batch_id", "truck_id", "month")
            .agg(*[F.sum(name).cast(dtype).alias(name) for name, dtype in FIGURES.items()])
            .where(" or ".join(f"{name} <> 0" for name in FIGURES)))


def start_totals(t: Tables, root: str) -> None:
    """Count all stored orders once. Does nothing if `root` already holds totals."""
    spark = t.food_order.sparkSession
    if commits.entries(spark, root):
        return
    folder = commits.new_folder(root)
    prices = t.menu_item.select("menu_item_id", "price").dropDuplicates(["menu_item_id"])
    (distinct_lines(t).join(prices, "menu_item_id").groupBy("order_id")
     .agg(F.sum(line_value()).cast("decimal(27,2)").alias("value")).write.parquet(f"{root}/order_values-{folder[-12:]}"))
    values = spark.read.parquet(f"{root}/order_values-{folder[-12:]}")
    orders = distinct_orders(t, "order_date", "points", "customer_id").withColumn("batch_id", F.lit(START).cast("bigint"))
    _figures(orders, distinct_patrons(t, "truck_id"), values).write.parquet(f"{folder}/orders")
    _summed(spark.read.parquet(f"{folder}/orders")).write.parquet(f"{folder}/totals")
    commits.complete(spark, root, START, folder)


def add_batches(t: Tables, feed: DataFrame, root: str) -> None:
    """Bring the totals up to date with the batches of `feed` that came after the last one added.

    Any number of batches may be added at once; the totals after each are the same. A run that
    stops leaves the stored totals as they were, and the next one adds its batches again.
    """
    spark = feed.sparkSession
    parts = commits.entries(spark, root)
    last = parts[-1][0]
    feed = feed.where(F.col("batch_id") > last)
    newest = feed.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return
    folder = commits.new_folder(root)
    values = spark.read.parquet(f"{root}/order_values-{parts[0][1][-12:]}")
    sent = feed_winners(conform_feed(feed), "order_id", "batch_id")
    _figures(sent, distinct_patrons(t, "truck_id"), values).write.parquet(f"{folder}/orders")
    new = spark.read.parquet(f"{folder}/orders")
    versions = spark.read.parquet(*[f"{part}/orders" for _, part in parts])
    replaced = (versions.join(new.select("order_id").distinct(), "order_id", "left_semi").groupBy("order_id")
                .agg(F.max_by(F.struct(*versions.columns[1:]), "batch_id").alias("row")).select("order_id", "row.*"))
    # Each version is taken back in the batch that brings the next one.
    following = F.lead("batch_id").over(Window.partitionBy("order_id").orderBy("batch_id"))
    every = new.unionByName(replaced).withColumn("next_batch", following)
    back = every.where("next_batch is not null").select(
        "order_id", F.col("next_batch").alias("batch_id"), "truck_id", "month",
        *[(-F.col(name)).cast(dtype).alias(name) for name, dtype in FIGURES.items()])
    changes = _summed(new.unionByName(back))
    before = current_totals(spark, root).withColumn("batch_id", F.lit(last))
    so_far = Window.partitionBy("truck_id", "month").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    (changes.unionByName(before).select("batch_id", "truck_id", "month", *[
        F.sum(name).over(so_far).cast(dtype).alias(name) for name, dtype in FIGURES.items()])
     .where(F.col("batch_id") > last).write.parquet(f"{folder}/totals"))
    commits.complete(spark, root, newest, folder)


def total_changes(spark: SparkSession, root: str) -> DataFrame:
    """batch_id, truck_id, month and the totals after that batch, for each total it changed. The
    first count has batch_id 0."""
    return spark.read.parquet(*[f"{part}/totals" for _, part in commits.entries(spark, root)])


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """truck_id, month and the totals after the last batch."""
    latest = F.max_by(F.struct(*FIGURES), "batch_id").alias("latest")
    return total_changes(spark, root).groupBy("truck_id", "month").agg(latest).select("truck_id", "month", "latest.*")
