"""One summary row per truck: menu, staff, payroll, patrons, orders, revenue and stock.

Each measure is aggregated to one row per truck before the joins, so the final joins only
ever see truck-sized inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbite.operators.sales import distinct_order_values, distinct_orders, distinct_patrons
from fleetbite.schema import Tables


def truck_scorecard(t: Tables) -> DataFrame:
    menu = t.menu_item.groupBy("truck_id").agg(F.countDistinct("menu_item_id").alias("menu_items"))
    staff = t.employee.dropDuplicates(["employee_id"]).groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("employees"), F.sum("emp_salary").alias("payroll"))
    patrons = distinct_patrons(t, "truck_id")
    patron_counts = patrons.groupBy("truck_id").agg(F.count(F.lit(1)).alias("patrons"))
    orders = (
        distinct_orders(t, "customer_id").join(patrons, "customer_id")
        .join(distinct_order_values(t), "order_id", "left")
        .groupBy("truck_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("revenue"))
    )
    stock = t.inventory.groupBy("truck_id").agg(F.countDistinct("item_id").alias("stock_lots"))
    out = t.truck.select("truck_id", "restaurant_name")
    for part in (menu, staff, patron_counts, orders, stock):
        out = out.join(part, "truck_id", "left")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "truck_id", "restaurant_name", zero("menu_items"), zero("employees"), zero("payroll"),
        zero("patrons"), zero("orders"),
        F.coalesce(F.col("revenue").cast("decimal(27,2)"), F.lit(0).cast("decimal(27,2)")).alias("revenue"),
        zero("stock_lots"),
    )


TRUCK_SCORECARD_SQL = """
WITH l AS (SELECT DISTINCT order_id, menu_item_id, quantity FROM order_has_menu_item),
v AS (SELECT l.order_id, SUM(mi.price * l.quantity) AS spend
      FROM l JOIN menu_item mi ON l.menu_item_id = mi.menu_item_id GROUP BY l.order_id),
p AS (SELECT DISTINCT ON (customer_id) customer_id, truck_id FROM patron),
o AS (SELECT DISTINCT ON (order_id) order_id, customer_id FROM food_order),
m AS (SELECT truck_id, COUNT(DISTINCT menu_item_id) AS n FROM menu_item GROUP BY 1),
e AS (SELECT truck_id, COUNT(DISTINCT employee_id) AS n, SUM(emp_salary) AS pay
      FROM (SELECT DISTINCT ON (employee_id) * FROM employee) GROUP BY 1),
pc AS (SELECT truck_id, COUNT(*) AS n FROM p GROUP BY 1),
oc AS (SELECT p.truck_id, COUNT(*) AS n, SUM(v.spend) AS rev
       FROM o JOIN p ON o.customer_id = p.customer_id LEFT JOIN v ON v.order_id = o.order_id
       GROUP BY 1),
s AS (SELECT truck_id, COUNT(DISTINCT item_id) AS n FROM inventory GROUP BY 1)
SELECT t.truck_id, t.restaurant_name, coalesce(m.n, 0) AS menu_items,
       coalesce(e.n, 0) AS employees, CAST(coalesce(e.pay, 0) AS BIGINT) AS payroll,
       coalesce(pc.n, 0) AS patrons, coalesce(oc.n, 0) AS orders,
       CAST(coalesce(oc.rev, 0) AS DECIMAL(27,2)) AS revenue, coalesce(s.n, 0) AS stock_lots
FROM truck t LEFT JOIN m ON m.truck_id = t.truck_id LEFT JOIN e ON e.truck_id = t.truck_id
LEFT JOIN pc ON pc.truck_id = t.truck_id LEFT JOIN oc ON oc.truck_id = t.truck_id
LEFT JOIN s ON s.truck_id = t.truck_id
"""
