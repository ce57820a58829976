"""Synthetic data sets of any size, generated on the cluster from `spark.range`.

Every value is a keyed draw (`draw(seed, tag, id)`), a function of the row id alone, so the
output does not depend on the number of partitions or the order tasks run in. Parents are
picked by a dense index (0, 1, 2, ...) over their ids, joined back on the drawn index.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbite.functions.exprs import draw, draw_between
from fleetbite.functions.ranking import dense_index
from fleetbite.operators.derive import flatten_menu, order_points
from fleetbite.operators.staff import assign_owners
from fleetbite.schema import Tables

# Short word lists of our own for generated names.
FIRST_NAMES = ["Ana", "Ben", "Cleo", "Dev", "Eli", "Fay", "Gus", "Hana", "Ivo", "Jun",
               "Kai", "Lena", "Milo", "Nia", "Omar", "Pia", "Quinn", "Rosa", "Sami", "Tess"]
LAST_NAMES = ["Alder", "Brook", "Cruz", "Dale", "Ebert", "Frost", "Grove", "Hale", "Iver",
              "Joss", "Kerr", "Lund", "Marsh", "Nash", "Oakes", "Pryce", "Quill", "Reyes",
              "Stone", "Thorne"]
# Staff roles below the managers.
STAFF_ROLES = ["Grill", "Counter", "Fryer", "Runner", "Driver"]
ORDER_TYPES = ["Dine-In", "Pickup", "Delivery"]
# From the lowest tier up: each starts PAY_STEP times higher, and pay varies by less than that.
TIERS = ["Staff", "Manager", "Owner"]
PAY_STEP, PAY_SPREAD = 1.5, 0.4
YOUNGEST, OLDEST, LONGEST_SERVICE = 26, 65, 8


def _pick(words, seed, tag, *parts):
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (F.pmod(draw(seed, tag, *parts), F.lit(len(words))) + 1).cast("int"))


def _date_in_years(seed, tag, first_year, last_year, *parts):
    start = F.to_date(F.lit(f"{first_year}-01-01"))
    days = F.datediff(F.to_date(F.lit(f"{last_year}-12-31")), start)
    return F.date_add(start, F.pmod(draw(seed, tag, *parts), days + 1).cast("int"))


def _indexed(df: DataFrame, key: str) -> DataFrame:
    """`df` with a dense 0-based index `_idx` over its distinct `key` values."""
    return dense_index(df, key, "_idx").join(df, key)


def _rows(spark, n: int) -> DataFrame:
    """Row ids 0 .. n-1 spread over the default parallelism."""
    return spark.range(0, n, 1, max(spark.sparkContext.defaultParallelism, 1)).withColumnRenamed("id", "i")


def gen_employees(truck: DataFrame, per_truck: int = 25, extra: int = 0, seed: int = 42,
                  as_of: str = "2025-12-31", lowest_pay: int = 28_000,
                  roles: Sequence[str] = tuple(STAFF_ROLES)) -> DataFrame:
    """Staff for every truck: one owner (no boss), two managers under the owner, and staff
    under one of the two managers. Every tier earns more than the one below it, and its youngest
    are four years older; staff have one of `roles`. `extra` leftover staff go to random trucks
    and have no boss. Ids run from 1, truck by truck."""
    if per_truck < 3:
        raise ValueError("per_truck must leave room for an owner and two managers (3 or more)")
    trucks = _indexed(truck.select("truck_id").distinct(), "truck_id")
    n_trucks = trucks.count()
    i = F.col("i")
    leftover = i >= F.lit(n_trucks * per_truck)
    slot = F.pmod(i, F.lit(per_truck))
    idx = F.when(leftover, F.pmod(draw(seed, "emp-truck", i), F.lit(n_trucks))).otherwise(
        F.floor(i / F.lit(per_truck)))
    tier = (F.when(leftover, F.lit("Staff")).when(slot == 0, F.lit("Owner"))
            .when(slot <= 2, F.lit("Manager")).otherwise(F.lit("Staff")))
    first_of_truck = F.col("_idx") * F.lit(per_truck) + F.lit(1)
    boss = (F.when(leftover | (F.col("_tier") == "Owner"), F.lit(None).cast("bigint"))
            .when(F.col("_tier") == "Manager", first_of_truck)
            .otherwise(first_of_truck + F.lit(1) + F.pmod(draw(seed, "emp-boss", i), F.lit(2))))

    level = F.array_position(F.array(*[F.lit(t) for t in TIERS]), F.col("_tier")) - 1
    start = lowest_pay * F.pow(F.lit(PAY_STEP), level)
    pay = start * (1 + PAY_SPREAD * F.pmod(draw(seed, "emp-pay", i), F.lit(1000)) / 1000)
    youngest = (YOUNGEST + 4 * level) * 366
    age = youngest + F.pmod(draw(seed, "emp-age", i), F.lit(OLDEST * 366) - youngest)
    service = F.pmod(draw(seed, "emp-start", i), F.lit(LONGEST_SERVICE * 365))
    day = F.to_date(F.lit(as_of))
    staged = (_rows(truck.sparkSession, n_trucks * per_truck + extra)
              .withColumn("_idx", idx.cast("bigint")).withColumn("_tier", tier)
              .join(trucks.select("_idx", "truck_id"), "_idx"))
    return staged.select(
        (i + 1).alias("employee_id"),
        _pick(FIRST_NAMES, seed, "emp-fn", i).alias("emp_fn"),
        _pick(LAST_NAMES, seed, "emp-ln", i).alias("emp_ln"),
        F.date_sub(day, age.cast("int")).alias("emp_dob"),
        F.date_sub(day, service.cast("int")).alias("emp_start_date"),
        pay.cast("int").alias("emp_salary"),
        F.when(F.col("_tier") == "Staff", _pick(roles, seed, "emp-role", i))
        .otherwise(F.col("_tier")).alias("role"),
        "truck_id",
        boss.cast("bigint").alias("boss_id"),
    )


def gen_customers(truck: DataFrame, n: int, seed: int = 42, loyalty_share: float = 0.75) -> DataFrame:
    """`n` customers with a uniform home truck; about `loyalty_share` of them get a loyalty
    number, 'LP' + the id padded to at least 5 digits."""
    trucks = _indexed(truck.select("truck_id").distinct(), "truck_id")
    n_trucks = trucks.count()
    i = F.col("i")
    enrolled = F.pmod(draw(seed, "cust-loyal", i), F.lit(10000)) < F.lit(int(loyalty_share * 10000))
    return (
        _rows(truck.sparkSession, n)
        .withColumn("_idx", F.pmod(draw(seed, "cust-truck", i), F.lit(n_trucks)))
        .join(trucks.select("_idx", "truck_id"), "_idx")
        .select((i + 1).alias("customer_id"),
                _pick(FIRST_NAMES, seed, "cust-fn", i).alias("customer_fn"),
                _pick(LAST_NAMES, seed, "cust-ln", i).alias("customer_ln"),
                F.when(enrolled, F.format_string("LP%05d", i + 1)).alias("loyalty_number"),
                "truck_id")
    )


def gen_orders(patron: DataFrame, menu_item: DataFrame, n: int, seed: int = 42,
               first_day: str = "2023-01-01", last_day: str = "2025-12-31"):
    """`n` orders of uniform customers whose truck has a menu, each with 1-4 distinct items of the customer's home
    truck (at most the menu size) and quantity 1-3; points = 10 x total, truncated.

    Returns (orders, lines). Items are chosen by sorting the truck's menu on a keyed draw
    per (order, item) and keeping the first k, so no item repeats within an order.
    """
    menus = (menu_item.where("truck_id is not null and menu_item_id is not null")
             .groupBy("truck_id").agg(F.collect_set("menu_item_id").alias("_menu")))
    served = (patron.where("customer_id is not null").select("customer_id", "truck_id")
              .join(menus, "truck_id", "left_semi")
              .groupBy("customer_id").agg(F.min("truck_id").alias("truck_id")))
    customers = _indexed(served, "customer_id")
    n_customers = customers.count()
    i = F.col("i")
    start = F.to_date(F.lit(first_day))
    span = F.datediff(F.to_date(F.lit(last_day)), start) + 1
    orders = (
        _rows(patron.sparkSession, n)
        .withColumn("_idx", F.pmod(draw(seed, "ord-cust", i), F.lit(n_customers)))
        .join(customers.select("_idx", "customer_id", "truck_id"), "_idx")
        .select(
            (i + 1).alias("order_id"),
            F.date_add(start, F.pmod(draw(seed, "ord-day", i), span).cast("int")).alias("order_date"),
            F.format_string("%02d:%02d:%02d", F.pmod(draw(seed, "ord-h", i), F.lit(24)),
                            F.pmod(draw(seed, "ord-m", i), F.lit(60)),
                            F.pmod(draw(seed, "ord-s", i), F.lit(60))).alias("order_time"),
            _pick(ORDER_TYPES, seed, "ord-type", i).alias("order_type"),
            "customer_id", "truck_id",
        )
    )
    oid = F.col("order_id")
    picks = F.transform(F.col("_menu"), lambda x: F.struct(draw(seed, "ord-item", oid, x).alias("k"),
                                                            x.alias("v")))
    k = F.least(F.lit(1) + F.pmod(draw(seed, "ord-k", oid), F.lit(4)), F.size("_menu"))
    lines = (
        orders.select("order_id", "truck_id").join(menus, "truck_id")
        .select("order_id", F.explode(F.slice(F.array_sort(picks), 1, k.cast("int"))).alias("_p"))
        .select("order_id", F.col("_p.v").alias("menu_item_id"))
        .withColumn("quantity", draw_between(seed, "ord-qty", 1, 3, oid, "menu_item_id").cast("int"))
    )
    points = order_points(lines, menu_item).select("order_id", "points")
    orders = orders.drop("truck_id").join(points, "order_id", "left").select(
        "order_id", "order_date", "order_time", "order_type", "points", "customer_id")
    return orders, lines


def orders_with_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with their lines as an array `items` of (menu_item_id, quantity)."""
    items = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("menu_item_id", "quantity"))).alias("items"))
    return orders.join(items, "order_id", "left")


def gen_inventory(menu_item: DataFrame, n: int, seed: int = 42, first_year: int = 2025,
                  last_year: int = 2026) -> DataFrame:
    """`n` stock lots for uniform menu items, on the item's truck and named after the item,
    bought in the given years and expiring 3 to 60 days after purchase."""
    items = _indexed(menu_item.where("menu_item_id is not null").groupBy("menu_item_id").agg(
        F.min("truck_id").alias("truck_id"),
        F.coalesce(F.min("menu_item_name"), F.lit("Dish")).alias("_dish")), "menu_item_id")
    n_items = items.count()
    i = F.col("i")
    bought = _date_in_years(seed, "inv-day", first_year, last_year, i)
    return (
        _rows(menu_item.sparkSession, n)
        .withColumn("_idx", F.pmod(draw(seed, "inv-item", i), F.lit(n_items)))
        .join(items, "_idx")
        .select((i + 1).alias("item_id"),
                F.concat(F.substring("_dish", 1, 50), F.lit(" supplies")).alias("item_name"),
                bought.alias("date_purchased"),
                F.date_add(bought, draw_between(seed, "inv-life", 3, 60, i).cast("int"))
                .alias("expiration_date"),
                "truck_id", "menu_item_id")
    )


# Words for generated truck names, cuisines and dishes.
TRUCK_WORDS = ["Rolling", "Golden", "Rusty", "Happy", "Smoky", "Little", "Urban", "Sunny"]
TRUCK_NOUNS = ["Wheel", "Kitchen", "Grill", "Wagon", "Ladle", "Skillet", "Plate", "Oven"]
CUISINES = ["Tacos", "Donuts", "BBQ", "Burgers", "Noodles", "Curry", "Crepes", "Falafel"]
DISHES = ["Taco", "Burrito", "Donut", "Cruller", "Brisket", "Slider", "Ramen", "Curry Bowl",
          "Crepe", "Wrap", "Fries", "Salad", "Soup", "Lemonade", "Coffee", "Pie"]


def gen_trucks(spark, n: int, seed: int = 42) -> DataFrame:
    """`n` trucks with ids from 1, a two-word name and a cuisine; owners are set later."""
    i = F.col("i")
    return _rows(spark, n).select(
        (i + 1).alias("truck_id"),
        F.concat_ws(" ", _pick(TRUCK_WORDS, seed, "truck-a", i), _pick(TRUCK_NOUNS, seed, "truck-b", i))
        .alias("restaurant_name"),
        _pick(CUISINES, seed, "truck-food", i).alias("food_type"),
        F.lit(None).cast("bigint").alias("owner_id"),
    )


def gen_menus(truck: DataFrame, min_items: int = 3, max_items: int = 16, seed: int = 42) -> DataFrame:
    """Per truck a list of (menu_item_name, price, calories): price 2.00-12.00 in quarters,
    220-820 calories. The input of `flatten_menu`."""
    tid = F.col("truck_id")
    size = draw_between(seed, "menu-size", min_items, max_items, tid).cast("int")

    def entry(j):
        return F.struct(
            F.concat_ws(" ", _pick(DISHES, seed, "menu-dish", tid, j), j.cast("string")).alias("menu_item_name"),
            (F.lit(2) + draw_between(seed, "menu-price", 0, 40, tid, j) * F.lit(0.25))
            .cast("decimal(6,2)").alias("price"),
            draw_between(seed, "menu-cal", 220, 820, tid, j).cast("int").alias("calories"))

    return truck.select("truck_id", F.transform(F.sequence(F.lit(1), size), entry).alias("items"))


def complete_trucks(truck: DataFrame, seed: int = 42) -> DataFrame:
    """Given trucks, one per truck_id, with a name and cuisine where they lack one."""
    tid = F.col("truck_id")
    one = truck.where(tid.isNotNull()).groupBy("truck_id").agg(
        F.min("restaurant_name").alias("_name"), F.min("food_type").alias("_food"))
    invented = F.concat_ws(" ", _pick(TRUCK_WORDS, seed, "truck-a", tid), _pick(TRUCK_NOUNS, seed, "truck-b", tid))
    return one.select(
        "truck_id", F.substring(F.coalesce("_name", invented), 1, 40).alias("restaurant_name"),
        F.substring(F.coalesce("_food", _pick(CUISINES, seed, "truck-food", tid)), 1, 40).alias("food_type"),
        F.lit(None).cast("bigint").alias("owner_id"))


def generate_tables(truck: DataFrame, staff: int = 25, customers: int = 15, orders: int = 25,
                    lots: int = 24, dishes: tuple[int, int] = (7, 9), seed: int = 42,
                    keep: Callable[[str, DataFrame], DataFrame] = lambda name, df: df) -> Tables:
    """A whole data set of the seven tables for the given trucks, every step a Spark job:
    menus flattened to consecutive item ids, staff by tier, owners derived from the staff,
    patrons, orders with lines and points, and stock lots. Sizes are per truck.

    Later tables are made from earlier ones. `keep` may store each table and return it as
    stored, so that it is made only once."""
    truck = complete_trucks(truck, seed)
    n = truck.count()
    menu_item = keep("menu_item", flatten_menu(gen_menus(truck, *dishes, seed=seed)))
    employee = keep("employee", gen_employees(truck, staff, seed=seed))
    bundle = Tables(truck=truck, employee=employee, patron=None, menu_item=menu_item,
                    food_order=None, order_has_menu_item=None, inventory=None)
    truck = keep("truck", truck.drop("owner_id").join(assign_owners(bundle), "truck_id", "left").select(
        "truck_id", "restaurant_name", "food_type", "owner_id"))
    patron = keep("patron", gen_customers(truck, customers * n, seed))
    food_order, lines = gen_orders(patron, menu_item, orders * n, seed)
    return bundle.replace(truck=truck, patron=patron, food_order=keep("food_order", food_order),
                          order_has_menu_item=keep("order_has_menu_item", lines),
                          inventory=keep("inventory", gen_inventory(menu_item, lots * n, seed)))
