"""Reusable column expressions, all Spark built-ins so they stay inside generated code."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end at \z, as $ also matches before a final line break.
# HH:mm:ss with hour 00-23 and minute and second 00-59.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# YYYY-MM-DD shape; whether the day exists is checked by parsing.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A whole number with an optional minus sign.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# A well-formed loyalty number: LP in capitals, then ASCII digits.
LOYALTY_PATTERN = r"^LP[0-9]+\z"


def as_date(value) -> Column:
    """A date literal from a `date` or an ISO string, or today's UTC date when None."""
    if value is None:
        return F.to_date(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()))
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def name_key(col) -> Column:
    """Outer white space removed, inner runs made one space, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))


def trimmed_lower(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def valid_time(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(TIME_PATTERN)


def order_type_label(col) -> Column:
    """Fold spelling variants of an order type: trim, ignore case, drop spaces and hyphens."""
    c = F.col(col) if isinstance(col, str) else col
    folded = F.regexp_replace(F.lower(c), r"[\s-]", "")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(folded == "dinein", "Dine-In")
        .when(folded == "pickup", "Pickup")
        .when(folded == "delivery", "Delivery")
        .otherwise("Other")
    )


def month_start(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def week_start(col) -> Column:
    """The Monday that starts the ISO week of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_sub(c, F.weekday(c))


def line_value() -> Column:
    """price * quantity of an order line joined to its menu item (decimal, null-propagating)."""
    return F.col("price") * F.col("quantity")


def to_points(total: Column) -> Column:
    """Loyalty points: ten times the order total, rounded down to an integer."""
    return F.floor(total * F.lit(10)).cast("int")


def draw(seed: int, tag: str, *parts) -> Column:
    """A keyed pseudo-random non-negative bigint, stable across partitionings.

    It is the first 15 hex digits of md5('seed:tag:part...') read as a number, so the same
    row always draws the same value, whatever the partition count or task order.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def draw_between(seed: int, tag: str, low: int, high: int, *parts) -> Column:
    """A keyed draw of an integer in [low, high]."""
    return F.lit(low) + F.pmod(draw(seed, tag, *parts), F.lit(high - low + 1))


def left_join_keyed(left, right, key: str):
    """Left outer join on a nullable key, with null-key rows routed around the join.

    Null keys never match, but a sort-merge join would still hash all of them into one
    partition; if a large share of rows lacks the key that partition becomes the bottleneck.
    Those rows are instead padded with null right-hand columns and added back by union.
    """
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key]
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    unmatched = left.where(F.col(key).isNull()).select(*left.columns, *extra)
    return matched.unionByName(unmatched.select(*matched.columns))
