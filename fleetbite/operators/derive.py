"""Derivations that apply to any input table: order totals and loyalty points, points
audits, de-duplicated order lines, menus flattened to rows, and truck-name groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbite.functions.exprs import line_value, name_key, to_points
from fleetbite.functions.ranking import weight_before
from fleetbite.operators.sales import by_order, distinct_orders
from fleetbite.schema import Tables


def order_points(lines: DataFrame, menu_item: DataFrame) -> DataFrame:
    """Order totals from their lines at current menu prices, and points = 10 x total,
    rounded down once per order (2.25 gives 22; two lines of 2.25 give 45)."""
    return (
        lines.select("order_id", "menu_item_id", "quantity")
        .join(menu_item.select("menu_item_id", "price"), "menu_item_id")
        .groupBy("order_id")
        .agg(F.sum(line_value()).cast("decimal(27,2)").alias("order_total"))
        .withColumn("points", to_points(F.col("order_total")))
    )


ORDER_POINTS_SQL = """
SELECT l.order_id, CAST(SUM(mi.price * l.quantity) AS DECIMAL(27,2)) AS order_total,
       CAST(floor(SUM(mi.price * l.quantity) * 10) AS INTEGER) AS points
FROM order_has_menu_item l JOIN menu_item mi ON l.menu_item_id = mi.menu_item_id
GROUP BY l.order_id
"""


def points_audit(t: Tables) -> DataFrame:
    """Orders whose stored points are null or differ from 10 x the total of their lines."""
    lines = by_order(t, t.order_has_menu_item.where("order_id is not null"))
    totals = order_points(lines, t.menu_item).select("order_id", "order_total")
    return (
        distinct_orders(t, "points").withColumnRenamed("points", "stored_points")
        .join(totals, "order_id", "left")
        .withColumn("computed_points",
                    to_points(F.coalesce("order_total", F.lit(0).cast("decimal(27,2)"))))
        .where(F.col("stored_points").isNull() | (F.col("stored_points") != F.col("computed_points")))
        .select("order_id", "stored_points", "computed_points")
    )


POINTS_AUDIT_SQL = """
WITH v AS (SELECT l.order_id, SUM(mi.price * l.quantity) AS total
           FROM order_has_menu_item l JOIN menu_item mi ON l.menu_item_id = mi.menu_item_id
           GROUP BY l.order_id),
o AS (SELECT DISTINCT ON (order_id) order_id, points FROM food_order),
c AS (SELECT o.order_id, o.points AS stored_points,
             CAST(floor(coalesce(v.total, 0) * 10) AS INTEGER) AS computed_points
      FROM o LEFT JOIN v ON o.order_id = v.order_id)
SELECT * FROM c WHERE stored_points IS NULL OR stored_points <> computed_points
"""


def dedup_order_lines(lines: DataFrame) -> DataFrame:
    """One row per (order_id, menu_item_id) pair (nulls equal), with one of its quantities
    (the greatest) and the number of input rows that carried the pair."""
    return lines.groupBy("order_id", "menu_item_id").agg(
        F.max("quantity").alias("quantity"), F.count(F.lit(1)).alias("copies")
    )


def flatten_menu(menus: DataFrame) -> DataFrame:
    """Menu lists to menu item rows with consecutive ids from 1, in truck order then list order.

    `menus` has `truck_id` and `items`, an array of (menu_item_name, price, calories). An
    entry's id is 1 + the entries of all trucks with a lower truck_id + its list position.
    The offsets come from `weight_before`, not from a window over all trucks.
    """
    sized = menus.select("truck_id", "items", F.size("items").alias("_size"))
    offsets = weight_before(sized.select("truck_id", "_size"), "truck_id", "_offset", weight="_size")
    return (
        offsets.join(sized.select("truck_id", "items"), "truck_id")
        .select("truck_id", "_offset", F.posexplode("items").alias("_pos", "_item"))
        .select(
            (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias("menu_item_id"),
            F.col("_item.menu_item_name").alias("menu_item_name"),
            F.col("_item.price").cast("decimal(6,2)").alias("price"),
            F.col("_item.calories").cast("int").alias("calories"),
            "truck_id",
        )
    )


def truck_name_groups(truck: DataFrame) -> DataFrame:
    """Trucks whose names agree apart from case and spacing: count, ids and spellings."""
    return truck.groupBy(name_key("restaurant_name").alias("name_key")).agg(
        F.count(F.lit(1)).alias("truck_count"),
        F.array_sort(F.collect_list("truck_id")).alias("truck_ids"),
        F.array_sort(F.collect_set("restaurant_name")).alias("spellings"),
    )


TRUCK_NAME_GROUPS_SQL = """
SELECT lower(regexp_replace(regexp_replace(restaurant_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS name_key,
       COUNT(*) AS truck_count, list_sort(list(truck_id)) AS truck_ids,
       list_sort(list(DISTINCT restaurant_name)) AS spellings
FROM truck GROUP BY 1
"""
