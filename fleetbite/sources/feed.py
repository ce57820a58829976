"""Typing of the raw order feed: every value arrives as text, exactly as written in the
export file. A row is accepted when each value fits its declared type and length; otherwise
it is quarantined with the names of the failing columns.

Rules: an empty field is null and always valid; ids must be an optional minus sign and
digits fitting bigint (points: int), spaces around the number ignored; dates must be
YYYY-MM-DD and exist; times HH:mm:ss within the day; order types at most 40 characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbite.schema import FOOD_ORDER
from fleetbite.sources.conform import typed_value

FEED_COLUMNS = ["order_id", "order_date", "order_time", "order_type", "points", "customer_id"]
TYPED_COLUMNS = ["batch_id"] + FEED_COLUMNS
ORDER_VALUES = {c.name: c for c in FOOD_ORDER.columns}


def type_feed(feed: DataFrame) -> DataFrame:
    """Raw feed columns plus `_t_<column>` typed values and `failed_columns`."""
    typed, failed = [], []
    for c in FEED_COLUMNS:
        value, bad = typed_value(F.col(c), ORDER_VALUES[c])
        typed.append(value.alias(f"_t_{c}"))
        failed.append(F.when(bad, F.lit(c)))
    return feed.select("batch_id", *FEED_COLUMNS, *typed,
                       F.array_compact(F.array(*failed)).alias("failed_columns"))


def conform_feed(feed: DataFrame) -> DataFrame:
    """Feed rows whose every value fits, typed to the order schema (repeats kept)."""
    return type_feed(feed).where(F.size("failed_columns") == 0).select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        *[F.col(f"_t_{c}").alias(c) for c in FEED_COLUMNS])


def reject_feed(feed: DataFrame) -> DataFrame:
    """Feed rows failing at least one rule, raw text unchanged, with the failed columns."""
    return type_feed(feed).where(F.size("failed_columns") > 0).select(
        F.col("batch_id").cast("bigint").alias("batch_id"), *FEED_COLUMNS, "failed_columns")
