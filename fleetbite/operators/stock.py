"""Stock analyses: expired lots, shelf life per ingredient, and lots booked on the wrong truck.

A lot is a distinct item_id (inventory rows equal in item_id are copies)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbite.functions.exprs import as_date, trimmed_lower
from fleetbite.functions.partitions import deal
from fleetbite.operators.sales import distinct_lines, distinct_orders
from fleetbite.schema import Tables


def _lots(t: Tables, *columns: str, rows: int | None = None) -> DataFrame:
    """One row per lot, dealt by item_id to as many partitions as `rows` rows need, by default those
    of the table."""
    rows = t.inventory.count() if rows is None else rows
    return deal(t.inventory.select("item_id", *columns), rows, "item_id").dropDuplicates(["item_id"])


def counts_by_lot(stock_count: DataFrame, rows: int) -> DataFrame:
    """The counts that name a lot, dealt like the lots."""
    return deal(stock_count.where(F.col("item_id").isNotNull()), rows, "item_id")


def expired_stock(t: Tables, as_of=None) -> DataFrame:
    """Per inventory truck (null grouped): lots bought by `as_of`, those already expired on
    that date, and the expired share."""
    day = as_date(as_of)
    return (
        _lots(t, "truck_id", "date_purchased", "expiration_date")
        .where(F.col("date_purchased") <= day)
        .groupBy("truck_id")
        .agg(F.count(F.lit(1)).alias("lots_bought"),
             F.count_if(F.col("expiration_date") < day).alias("lots_expired"))
        .withColumn("expired_share", F.col("lots_expired") / F.col("lots_bought"))
    )


EXPIRED_STOCK_SQL = """
WITH l AS (SELECT DISTINCT ON (item_id) item_id, truck_id, date_purchased, expiration_date
           FROM inventory)
SELECT truck_id, COUNT(*) AS lots_bought,
       COUNT(*) FILTER (WHERE expiration_date < DATE '{as_of}') AS lots_expired,
       COUNT(*) FILTER (WHERE expiration_date < DATE '{as_of}') / COUNT(*) AS expired_share
FROM l WHERE date_purchased <= DATE '{as_of}' GROUP BY truck_id
"""


def inventory_shelf_life(t: Tables) -> DataFrame:
    """Shelf life in days per ingredient (name trimmed and lower-cased)."""
    days = F.datediff("expiration_date", "date_purchased")
    return (
        _lots(t, "item_name", "date_purchased", "expiration_date")
        .where(F.col("item_name").isNotNull())
        .groupBy(trimmed_lower("item_name").alias("ingredient"))
        .agg(F.count(F.lit(1)).alias("lots"), F.avg(days).alias("avg_days"),
             F.min(days).alias("min_days"), F.max(days).alias("max_days"))
    )


INVENTORY_SHELF_LIFE_SQL = """
WITH l AS (SELECT DISTINCT ON (item_id) item_id, item_name, date_purchased, expiration_date
           FROM inventory)
SELECT lower(regexp_replace(item_name, '^\\s+|\\s+$', '', 'g')) AS ingredient, COUNT(*) AS lots,
       avg(expiration_date - date_purchased) AS avg_days,
       CAST(min(expiration_date - date_purchased) AS INTEGER) AS min_days,
       CAST(max(expiration_date - date_purchased) AS INTEGER) AS max_days
FROM l WHERE item_name IS NOT NULL GROUP BY 1
"""


def stock_truck_mismatch(t: Tables) -> DataFrame:
    """Lots recorded on a truck other than the one whose menu holds the lot's dish."""
    return (
        _lots(t, "truck_id", "menu_item_id")
        .where(F.col("truck_id").isNotNull() & F.col("menu_item_id").isNotNull())
        .join(t.menu_item.select("menu_item_id", F.col("truck_id").alias("item_truck_id")),
              "menu_item_id")
        .where(F.col("truck_id") != F.col("item_truck_id"))
        .select("item_id", "truck_id", "menu_item_id", "item_truck_id")
    )


STOCK_TRUCK_MISMATCH_SQL = """
WITH l AS (SELECT DISTINCT ON (item_id) item_id, truck_id, menu_item_id FROM inventory)
SELECT l.item_id, l.truck_id, l.menu_item_id, mi.truck_id AS item_truck_id
FROM l JOIN menu_item mi ON l.menu_item_id = mi.menu_item_id
WHERE l.truck_id IS NOT NULL AND l.truck_id <> mi.truck_id
"""


def lots_on_hand(t: Tables, stock_count: DataFrame, as_of=None) -> DataFrame:
    """Lots that have not expired on `as_of`, with the servings of their latest count by then (of
    counts on one day, the one entered last). Lots without a count are left out."""
    day = as_date(as_of)
    rows = max(stock_count.count(), t.inventory.count())
    counted = (counts_by_lot(stock_count.where(F.col("servings").isNotNull() & (F.col("count_date") <= day)), rows)
               .groupBy("item_id").agg(F.max(F.struct("count_date", "count_id", "servings")).alias("last"))
               .select("item_id", "last.servings"))
    return (_lots(t, "expiration_date", "truck_id", "menu_item_id", rows=rows)
            .where(F.col("expiration_date").isNull() | (F.col("expiration_date") >= day))
            .join(counted, "item_id"))


def stock_cover_days(t: Tables, stock_count: DataFrame, as_of=None, window: int = 28) -> DataFrame:
    """Per menu item, how many days its stock on hand lasts at the rate of sale of the last
    `window` days.

    A lot holds the servings of its latest count by `as_of` (of counts on one day, the one
    entered last) and is on hand until it expires. Only lots on the item's own truck count.
    `cover_days` is null for items without sales.
    """
    day = as_date(as_of)
    on_hand = (lots_on_hand(t, stock_count, day).groupBy("menu_item_id", "truck_id")
               .agg(F.sum("servings").alias("servings")))
    recent = distinct_orders(t, "order_date").where(
        F.col("order_date").between(F.date_sub(day, window - 1), day)).select("order_id")
    sold = (distinct_lines(t).join(recent, "order_id", "left_semi")
            .groupBy("menu_item_id").agg(F.sum("quantity").alias("units")))
    daily = F.coalesce("units", F.lit(0)) / F.lit(window)
    return (t.menu_item.select("menu_item_id", "truck_id").dropDuplicates(["menu_item_id"])
            .join(on_hand, ["menu_item_id", "truck_id"], "left").join(sold, "menu_item_id", "left")
            .select("truck_id", "menu_item_id",
                    F.coalesce("servings", F.lit(0)).cast("bigint").alias("servings_on_hand"),
                    daily.alias("daily_units"))
            .withColumn("cover_days", F.when(F.col("daily_units") > 0,
                                             F.col("servings_on_hand") / F.col("daily_units"))))
