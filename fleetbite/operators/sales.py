"""Sales analyses: revenue by selling truck and month, daily and hourly order profiles,
order-type mix, basket sizes, cross-truck buying, items bought together, monthly item
ranks and menu price statistics.

Where a question says exact repeated rows count once, lines are de-duplicated on the full
row, and orders and patrons on their id (rows equal in that id are copies).
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbite.functions.exprs import (left_join_keyed, line_value, month_start, order_type_label,
                                       valid_time)
from fleetbite.functions.partitions import deal
from fleetbite.schema import Tables
from fleetbite.session import ensure_checkpoint_dir


def by_order(t: Tables, rows: DataFrame) -> DataFrame:
    """Rows with an order_id, dealt by it: orders and their lines meet without another shuffle."""
    return deal(rows, t.order_rows, "order_id")


def distinct_lines(t: Tables) -> DataFrame:
    """Distinct lines that name an order, dealt by order."""
    return by_order(t, t.order_has_menu_item.where("order_id is not null")
                    .select("order_id", "menu_item_id", "quantity")).distinct()


def distinct_orders(t: Tables, *columns: str) -> DataFrame:
    """One row per order_id, dealt by it."""
    return by_order(t, t.food_order.select("order_id", *columns)).dropDuplicates(["order_id"])


def distinct_patrons(t: Tables, *columns: str) -> DataFrame:
    return t.patron.select("customer_id", *columns).dropDuplicates(["customer_id"])


def distinct_order_values(t: Tables) -> DataFrame:
    """Per order_id: the decimal sum of price * quantity over its distinct line rows joined
    to a menu item, for orders with at least one such line."""
    return (
        distinct_lines(t)
        .join(t.menu_item.select("menu_item_id", "price"), "menu_item_id")
        .groupBy("order_id")
        .agg(F.sum(line_value()).alias("order_value"))
    )


def revenue_by_item_truck(t: Tables) -> DataFrame:
    """Revenue and orders per truck, each line credited to the truck whose menu holds the
    item. The order table only needs to confirm that the order exists (a semi-join). Lines are
    summed per order and truck where they lie, which leaves one row for each order to count."""
    per_order = (
        distinct_lines(t)
        .join(by_order(t, t.food_order.select("order_id")), "order_id", "left_semi")
        .join(t.menu_item.select("menu_item_id", "price", "truck_id"), "menu_item_id")
        .groupBy("order_id", "truck_id").agg(F.sum(line_value()).alias("order_value"))
    )
    per_truck = per_order.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_value").cast("decimal(27,2)").alias("total_revenue"),
    )
    return per_truck.join(t.truck.select("truck_id", "restaurant_name"), "truck_id").select(
        "truck_id", "restaurant_name", "order_count", "total_revenue"
    )


REVENUE_BY_ITEM_TRUCK_SQL = """
WITH l AS (SELECT DISTINCT order_id, menu_item_id, quantity FROM order_has_menu_item),
o AS (SELECT DISTINCT order_id FROM food_order)
SELECT t.truck_id, t.restaurant_name, COUNT(DISTINCT l.order_id) AS order_count,
       CAST(SUM(mi.price * l.quantity) AS DECIMAL(27,2)) AS total_revenue
FROM l JOIN o ON l.order_id = o.order_id
JOIN menu_item mi ON l.menu_item_id = mi.menu_item_id
JOIN truck t ON mi.truck_id = t.truck_id
GROUP BY t.truck_id, t.restaurant_name
"""


def revenue_by_truck_month(t: Tables) -> DataFrame:
    """Monthly orders and revenue per home truck of the customer (null trucks grouped)."""
    per_order = distinct_order_values(t).join(
        distinct_orders(t, "order_date", "customer_id"), "order_id"
    )
    return (
        per_order.join(distinct_patrons(t, "truck_id"), "customer_id")
        .groupBy("truck_id", month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("order_count"),
             F.sum("order_value").cast("decimal(27,2)").alias("total_revenue"))
    )


REVENUE_BY_TRUCK_MONTH_SQL = """
WITH l AS (SELECT DISTINCT order_id, menu_item_id, quantity FROM order_has_menu_item),
o AS (SELECT DISTINCT ON (order_id) order_id, order_date, customer_id FROM food_order),
p AS (SELECT DISTINCT ON (customer_id) customer_id, truck_id FROM patron)
SELECT p.truck_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       COUNT(DISTINCT o.order_id) AS order_count,
       CAST(SUM(mi.price * l.quantity) AS DECIMAL(27,2)) AS total_revenue
FROM o JOIN p ON o.customer_id = p.customer_id
JOIN l ON l.order_id = o.order_id
JOIN menu_item mi ON mi.menu_item_id = l.menu_item_id
GROUP BY ALL
"""


def daily_orders_by_truck(t: Tables) -> DataFrame:
    """Orders and distinct customers per day for each customer home truck; orders of an
    unknown customer, or of a patron without a truck, fall under a null truck."""
    homed = left_join_keyed(t.food_order.select("order_id", "order_date", "customer_id"),
                            distinct_patrons(t, "truck_id"), "customer_id")
    return (
        deal(homed, t.order_rows, "truck_id", "order_date")
        .groupBy("truck_id", "order_date")
        .agg(F.countDistinct("order_id").alias("order_count"),
             F.countDistinct("customer_id").alias("patron_count"))
    )


DAILY_ORDERS_BY_TRUCK_SQL = """
WITH p AS (SELECT DISTINCT ON (customer_id) customer_id, truck_id FROM patron)
SELECT p.truck_id, o.order_date, COUNT(DISTINCT o.order_id) AS order_count,
       COUNT(DISTINCT o.customer_id) AS patron_count
FROM food_order o LEFT JOIN p ON o.customer_id = p.customer_id
GROUP BY ALL
"""


def order_type_mix(t: Tables) -> DataFrame:
    """Monthly share of Dine-In, Pickup, Delivery and Other orders, spelling variants folded.

    The month totals come from a window over the small (month, type) result, not the orders.
    """
    counts = (
        distinct_orders(t, "order_date", "order_type")
        .groupBy(month_start("order_date").alias("month"),
                 order_type_label("order_type").alias("order_type"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    month_total = F.sum("order_count").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("order_count") / month_total)


ORDER_TYPE_MIX_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, order_date, order_type FROM food_order),
n AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
        CASE WHEN order_type IS NULL THEN NULL
             WHEN regexp_replace(lower(order_type), '[\\s-]', '', 'g') = 'dinein' THEN 'Dine-In'
             WHEN regexp_replace(lower(order_type), '[\\s-]', '', 'g') = 'pickup' THEN 'Pickup'
             WHEN regexp_replace(lower(order_type), '[\\s-]', '', 'g') = 'delivery' THEN 'Delivery'
             ELSE 'Other' END AS order_type
      FROM o)
SELECT month, order_type, COUNT(*) AS order_count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY month) AS share
FROM n GROUP BY month, order_type
"""


def hourly_order_profile(t: Tables) -> DataFrame:
    """Distinct orders by ISO weekday (1 Monday .. 7 Sunday) and hour of a valid time."""
    return (
        t.food_order.where(valid_time("order_time"))
        .groupBy((F.weekday("order_date") + 1).alias("day_of_week"),
                 F.substring("order_time", 1, 2).cast("int").alias("hour"))
        .agg(F.countDistinct("order_id").alias("order_count"))
    )


HOURLY_ORDER_PROFILE_SQL = """
SELECT CAST(isodow(order_date) AS INTEGER) AS day_of_week,
       CAST(substr(order_time, 1, 2) AS INTEGER) AS hour,
       COUNT(DISTINCT order_id) AS order_count
FROM food_order
WHERE regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY ALL
"""


def basket_size_distribution(t: Tables) -> DataFrame:
    """How many orders hold 0, 1, 2, ... different menu items."""
    sizes = (
        by_order(t, t.order_has_menu_item.where("order_id is not null and menu_item_id is not null")
                 .select("order_id", "menu_item_id"))
        .groupBy("order_id")
        .agg(F.countDistinct("menu_item_id").alias("items"))
    )
    return (
        distinct_orders(t)
        .join(sizes, "order_id", "left")
        .groupBy(F.coalesce("items", F.lit(0)).cast("int").alias("items_per_order"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH s AS (SELECT order_id, COUNT(DISTINCT menu_item_id) AS items
           FROM order_has_menu_item GROUP BY order_id),
o AS (SELECT DISTINCT order_id FROM food_order)
SELECT CAST(coalesce(s.items, 0) AS INTEGER) AS items_per_order, COUNT(*) AS order_count
FROM o LEFT JOIN s ON o.order_id = s.order_id
GROUP BY ALL
"""


def cross_truck_purchases(t: Tables) -> DataFrame:
    """Lines, units and orders per (home truck of the patron, truck selling the item) pair
    where the two differ.

    Lines are first summed per (order, selling truck), so the joins to orders and patrons
    carry about one row per order; a patron who places a large share of all orders then
    brings partial sums, not every line, into the customer-keyed join.
    """
    per_order = (
        distinct_lines(t)
        .join(t.menu_item.select("menu_item_id", F.col("truck_id").alias("item_truck_id")),
              "menu_item_id")
        .groupBy("order_id", "item_truck_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty"))
    )
    homes = (distinct_patrons(t, "truck_id").where(F.col("truck_id").isNotNull())
             .withColumnRenamed("truck_id", "home_truck_id"))
    return (
        per_order.join(distinct_orders(t, "customer_id"), "order_id")
        .join(homes, "customer_id")
        .where(F.col("home_truck_id") != F.col("item_truck_id"))
        .groupBy("home_truck_id", "item_truck_id")
        .agg(F.sum("lines").cast("bigint").alias("line_count"),
             F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"),
             F.count(F.lit(1)).alias("order_count"))
    )


CROSS_TRUCK_PURCHASES_SQL = """
WITH l AS (SELECT DISTINCT order_id, menu_item_id, quantity FROM order_has_menu_item),
o AS (SELECT DISTINCT ON (order_id) order_id, customer_id FROM food_order),
p AS (SELECT DISTINCT ON (customer_id) customer_id, truck_id FROM patron)
SELECT p.truck_id AS home_truck_id, mi.truck_id AS item_truck_id, COUNT(*) AS line_count,
       CAST(coalesce(SUM(l.quantity), 0) AS BIGINT) AS units,
       COUNT(DISTINCT l.order_id) AS order_count
FROM l JOIN o ON l.order_id = o.order_id
JOIN p ON o.customer_id = p.customer_id
JOIN menu_item mi ON l.menu_item_id = mi.menu_item_id
WHERE p.truck_id IS NOT NULL AND p.truck_id <> mi.truck_id
GROUP BY ALL
"""


def item_pairs(t: Tables, min_orders: int = 5) -> DataFrame:
    """Pairs of items (item_a < item_b) found together in at least `min_orders` orders.

    Each order's distinct items are collected into a sorted set, which can never exceed the
    menu catalog. Each item is then paired with those after it, row by row, and the pairs are
    counted with map-side partial aggregation.
    """
    baskets = (
        t.order_has_menu_item.where(F.col("menu_item_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("menu_item_id")).alias("items"))
    )
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    return (
        baskets.select("items", F.posexplode("items").alias("at", "item_a"))
        .select("item_a", F.explode(later).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") >= min_orders)
    )


def full_baskets(t: Tables, min_items: int) -> DataFrame:
    """The dishes of each order that holds at least `min_items` of them, dealt by order."""
    return (by_order(t, t.order_has_menu_item.where("order_id is not null and menu_item_id is not null")
                     .select("order_id", "menu_item_id"))
            .groupBy("order_id").agg(F.collect_set("menu_item_id").alias("items"))
            .where(F.size("items") >= min_items).select("items"))


def frequent_baskets(t: Tables, min_orders: int = 5, min_items: int = 3) -> DataFrame:
    """Sets of at least `min_items` dishes found together in at least `min_orders` orders: the
    dishes by id, and the number of orders. Orders with fewer dishes cannot hold such a set, so
    only the others are mined.

    Each partition of baskets is mined as trees that a task holds in memory, and there are as many
    groups of dishes as partitions. A bounded number of orders to a partition bounds both.
    """
    ensure_checkpoint_dir(t.order_has_menu_item.sparkSession)
    baskets = full_baskets(t, min_items).checkpoint()
    # The share is set between two whole numbers of orders, so rounding cannot move the limit.
    share = min(1.0, (min_orders - 0.5) / max(1, baskets.count()))
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets
    return (found.where((F.size("items") >= min_items) & (F.col("freq") >= min_orders))
            .select(F.array_sort("items").alias("items"), F.col("freq").alias("order_count")))


def item_pair_affinity(t: Tables, min_orders: int = 5) -> DataFrame:
    """Item pairs bought together in at least `min_orders` orders, with market-basket
    measures over all baskets (orders with at least one item): support (share of baskets
    holding both), confidence each way (share of baskets with one item that also hold the
    other) and lift (how much more often the pair occurs than if the items were independent).
    """
    baskets = (
        t.order_has_menu_item.where(F.col("menu_item_id").isNotNull())
        .select("order_id", "menu_item_id").distinct()
    )
    per_item = baskets.groupBy("menu_item_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.countDistinct("order_id")).scalar()
    pairs = item_pairs(t, min_orders)
    n_a = per_item.select(F.col("menu_item_id").alias("item_a"), F.col("n").alias("n_a"))
    n_b = per_item.select(F.col("menu_item_id").alias("item_b"), F.col("n").alias("n_b"))
    both = F.col("order_count").cast("double")
    return pairs.join(n_a, "item_a").join(n_b, "item_b").select(
        "item_a", "item_b", "order_count",
        (both / total).alias("support"),
        (both / F.col("n_a")).alias("confidence_a_to_b"),
        (both / F.col("n_b")).alias("confidence_b_to_a"),
        (both * total / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


ITEM_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, menu_item_id FROM order_has_menu_item
           WHERE menu_item_id IS NOT NULL)
SELECT x.menu_item_id AS item_a, y.menu_item_id AS item_b, COUNT(*) AS order_count
FROM b x JOIN b y ON x.order_id = y.order_id AND x.menu_item_id < y.menu_item_id
GROUP BY ALL HAVING COUNT(*) >= {min_orders}
"""


ITEM_PAIR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT order_id, menu_item_id FROM order_has_menu_item
           WHERE menu_item_id IS NOT NULL AND order_id IS NOT NULL),
n AS (SELECT menu_item_id, COUNT(*) AS n FROM b GROUP BY 1),
tot AS (SELECT COUNT(DISTINCT order_id) AS t FROM b),
p AS (SELECT x.menu_item_id AS item_a, y.menu_item_id AS item_b, COUNT(*) AS order_count
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.menu_item_id < y.menu_item_id
      GROUP BY ALL HAVING COUNT(*) >= {min_orders})
SELECT p.item_a, p.item_b, p.order_count, p.order_count / tot.t AS support,
       p.order_count / na.n AS confidence_a_to_b, p.order_count / nb.n AS confidence_b_to_a,
       p.order_count * tot.t / (na.n * nb.n) AS lift
FROM p, tot, n na, n nb WHERE na.menu_item_id = p.item_a AND nb.menu_item_id = p.item_b
"""


def monthly_item_rank(t: Tables, top: int = 3) -> DataFrame:
    """Top items of each truck in each month by units sold, ties kept (rank <= top).

    Units are summed per (truck, month, item) first; the window then runs over that small
    result, partitioned by truck and month.
    """
    units = (
        distinct_lines(t)
        .join(distinct_orders(t, "order_date"), "order_id")
        .join(t.menu_item.select("menu_item_id", "truck_id"), "menu_item_id")
        .groupBy("truck_id", month_start("order_date").alias("month"), "menu_item_id")
        .agg(F.sum("quantity").alias("units"))
    )
    w = Window.partitionBy("truck_id", "month").orderBy(F.col("units").desc_nulls_last())
    return units.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


MONTHLY_ITEM_RANK_SQL = """
WITH l AS (SELECT DISTINCT order_id, menu_item_id, quantity FROM order_has_menu_item),
o AS (SELECT DISTINCT ON (order_id) order_id, order_date FROM food_order),
u AS (SELECT mi.truck_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
             l.menu_item_id, CAST(SUM(l.quantity) AS BIGINT) AS units
      FROM l JOIN o ON l.order_id = o.order_id
      JOIN menu_item mi ON l.menu_item_id = mi.menu_item_id
      GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY truck_id, month ORDER BY units DESC NULLS LAST)
                     AS INTEGER) AS rank FROM u)
SELECT * FROM r WHERE rank <= {top}
"""


def menu_price_stats(t: Tables) -> DataFrame:
    """Menu size, price range, mean price and mean calories per truck (null truck grouped)."""
    return t.menu_item.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.avg("calories").cast("double").alias("avg_calories"),
    )


MENU_PRICE_STATS_SQL = """
SELECT truck_id, COUNT(*) AS item_count, min(price) AS min_price, max(price) AS max_price,
       avg(CAST(price AS DOUBLE)) AS avg_price, CAST(avg(calories) AS DOUBLE) AS avg_calories
FROM menu_item GROUP BY truck_id
"""
