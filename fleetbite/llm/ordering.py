"""Running totals and row numbers over a whole table, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbite.session import ensure_checkpoint_dir


def running_total(df: DataFrame, order: list, value, out: str = "before") -> DataFrame:
    """Add column `out`: the total of `value` over all rows that come earlier in `order`.

    Rows are dealt to partitions by range, each partition adds up its own rows, and the
    totals of earlier partitions (one number per partition) are added on top. `order` must
    tell any two different rows apart; rows equal in it may take each other's place. Pass
    narrow rows: they are written once to the checkpoint folder, so that every later step
    sees the same ranges.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.withColumn("_value", value).repartitionByRange(*order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    totals = {r["_part"]: r["_total"] for r in
              ranged.groupBy("_part").agg(F.sum("_value").alias("_total")).collect()}
    starts, total = [], 0
    for part in sorted(totals):
        starts.append((part, total))
        total += totals[part] or 0
    offsets = df.sparkSession.createDataFrame(starts, "_part int, _start bigint")
    earlier = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("_value").over(earlier), F.lit(0))
    return (ranged.withColumn("_within", within).join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_start") + F.col("_within"))
            .drop("_part", "_value", "_start", "_within"))
