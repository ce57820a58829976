"""Approximate aggregates: distinct customers per month (HyperLogLog++), quantiles of order
totals (Greenwald-Khanna), and heavy-hitter menu items.

All three merge partial states per partition, so they need one pass and a small shuffle
whatever the data size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbite.functions.exprs import month_start
from fleetbite.operators.derive import order_points


def approx_distinct_customers(food_order: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null customers per month, with relative standard deviation `rsd`."""
    return food_order.groupBy(month_start("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers")
    )


def approx_order_total_quantiles(lines: DataFrame, menu_item: DataFrame,
                                 quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of order totals; the rank error is at most n / accuracy."""
    totals = order_points(lines, menu_item).where(F.col("order_total").isNotNull())
    qs = [float(q) for q in quantiles]
    return totals.agg(
        F.percentile_approx(F.col("order_total").cast("double"), qs, accuracy).alias("_v")
    ).select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                   F.col("_v").alias("order_total"))))


def approx_top_items(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Menu items holding at least `share` of all units sold.

    Units are counted per item with map-side partial aggregation, so each task sends at
    most one row per item it saw; the catalog of items bounds the shuffle, and the counts
    reported are exact.
    """
    units = lines.where(F.col("quantity").isNotNull()).groupBy("menu_item_id").agg(
        F.sum("quantity").cast("bigint").alias("units"))
    total = units.agg(F.sum("units")).scalar()
    return units.where(F.col("units") >= F.lit(share) * total).select("menu_item_id", "units")
