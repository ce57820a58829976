"""Customer analyses: lifetime summaries, recency-frequency-spend scores and segments,
repeat rates, loyalty-number audits and likely duplicate patron records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbite.functions.exprs import LOYALTY_PATTERN, as_date, month_start, name_key
from fleetbite.functions.partitions import deal
from fleetbite.functions.ranking import weight_before
from fleetbite.operators.sales import (by_order, distinct_order_values, distinct_orders,
                                       distinct_patrons, item_pairs)
from fleetbite.schema import Tables
from fleetbite.session import ensure_checkpoint_dir


def _zero_money():
    return F.lit(0).cast("decimal(27,2)")


def _customer_orders(t: Tables, as_of=None) -> DataFrame:
    """Distinct orders with their customer, date and decimal spend (null without lines)."""
    orders = distinct_orders(t, "customer_id", "order_date").where(
        F.col("customer_id").isNotNull()
    )
    if as_of is not None:
        orders = orders.where(F.col("order_date") <= as_date(as_of))
    return orders.join(distinct_order_values(t), "order_id", "left")


def customer_order_summary(t: Tables) -> DataFrame:
    """Per patron id: distinct orders, first and last order date, and total spend."""
    per_customer = _customer_orders(t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.sum("order_value").alias("total_spent"),
    )
    return (
        t.patron.select("customer_id").distinct()
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
            "first_order", "last_order",
            F.coalesce(F.col("total_spent").cast("decimal(27,2)"), _zero_money()).alias("total_spent"),
        )
    )


CUSTOMER_ORDER_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT order_id, menu_item_id, quantity FROM order_has_menu_item),
v AS (SELECT l.order_id, SUM(mi.price * l.quantity) AS spend
      FROM l JOIN menu_item mi ON l.menu_item_id = mi.menu_item_id GROUP BY l.order_id),
o AS (SELECT DISTINCT ON (order_id) order_id, customer_id, order_date FROM food_order),
c AS (SELECT o.customer_id, COUNT(*) AS order_count, min(o.order_date) AS first_order,
             max(o.order_date) AS last_order, SUM(v.spend) AS total_spent
      FROM o LEFT JOIN v ON o.order_id = v.order_id GROUP BY o.customer_id)
SELECT p.customer_id, coalesce(c.order_count, 0) AS order_count, c.first_order, c.last_order,
       CAST(coalesce(c.total_spent, 0) AS DECIMAL(27,2)) AS total_spent
FROM (SELECT DISTINCT customer_id FROM patron) p LEFT JOIN c ON p.customer_id = c.customer_id
"""


def _score(measure: int) -> F.Column:
    """1 + floor(5 (r - 1) / n) with r = 1 + the count of customers ranked strictly before. All
    _n customers precede in each earlier measure."""
    before = F.max(F.when(F.col("_key.measure") == measure, F.col("_before"))) - measure * F.max("_n")
    return (F.lit(1) + F.floor(F.lit(5) * before / F.max("_n"))).cast("int")


def customer_rfm(t: Tables, as_of=None) -> DataFrame:
    """Recency (days since the last order), frequency (orders) and spend per customer with
    an order on or before `as_of`, each scored 1 to 5 by rank; ties share a score.

    Ranks come from `weight_before`, which ranks distinct values across the cluster instead
    of sorting every customer in one task. The values of all three measures are ranked together,
    one measure after the other.
    """
    day = as_date(as_of)
    base = (
        _customer_orders(t, as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(day, F.max("order_date")).alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("order_value").cast("decimal(27,2)"), _zero_money()).alias("monetary"),
        )
        .join(distinct_patrons(t), "customer_id", "left_semi")
    )
    # One row per customer, read more than once below: materialize it.
    ensure_checkpoint_dir(base.sparkSession)
    base = base.checkpoint(eager=True)
    n = base.agg(F.count(F.lit(1))).scalar()
    measures = [-F.col("recency_days"), F.col("frequency"), F.col("monetary")]
    keys = base.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("measure"), value.cast("decimal(27,2)").alias("value"))
        for i, value in enumerate(measures)])).alias("_key"))
    scores = weight_before(keys, "_key", "_before").withColumn("_n", n).groupBy("customer_id").agg(
        _score(0).alias("r_score"), _score(1).alias("f_score"), _score(2).alias("m_score"))
    return base.join(scores, "customer_id").select(
        "customer_id", F.col("recency_days").cast("int").alias("recency_days"), "frequency",
        "monetary", "r_score", "f_score", "m_score")


CUSTOMER_RFM_SQL = """
WITH l AS (SELECT DISTINCT order_id, menu_item_id, quantity FROM order_has_menu_item),
v AS (SELECT l.order_id, SUM(mi.price * l.quantity) AS spend
      FROM l JOIN menu_item mi ON l.menu_item_id = mi.menu_item_id GROUP BY l.order_id),
o AS (SELECT DISTINCT ON (order_id) order_id, customer_id, order_date FROM food_order
      WHERE order_date <= DATE '{as_of}'),
b AS (SELECT o.customer_id, CAST(DATE '{as_of}' - max(o.order_date) AS INTEGER) AS recency_days,
             COUNT(*) AS frequency, CAST(coalesce(SUM(v.spend), 0) AS DECIMAL(27,2)) AS monetary
      FROM o LEFT JOIN v ON o.order_id = v.order_id
      WHERE o.customer_id IN (SELECT customer_id FROM patron)
      GROUP BY o.customer_id),
n AS (SELECT COUNT(*) AS n FROM b)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM b, n
"""

# Segment rules on the 1-5 scores, checked in this order; the first match names the segment.
SEGMENT_RULES = (
    ("champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("loyal", "f_score >= 4"),
    ("big_spenders", "m_score >= 4"),
    ("new", "r_score >= 4 AND f_score <= 2"),
    ("at_risk", "r_score <= 2 AND f_score >= 3"),
    ("hibernating", "r_score <= 2"),
)


def customer_segments(t: Tables, as_of=None) -> DataFrame:
    """Customers grouped by their recency, frequency and spend scores into named segments
    (the rules in SEGMENT_RULES, 'regular' when none matches)."""
    rfm = customer_rfm(t, as_of)
    segment = F.lit("regular")
    for name, rule in reversed(SEGMENT_RULES):
        segment = F.when(F.expr(rule), F.lit(name)).otherwise(segment)
    return rfm.withColumn("segment", segment)


def repeat_customer_rate(t: Tables) -> DataFrame:
    """Per home truck: customers with any order, those with two or more, and the share."""
    orders = (
        t.food_order.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.countDistinct("order_id").alias("n"))
    )
    patrons = t.patron.where(F.col("truck_id").isNotNull()).select("customer_id", "truck_id").distinct()
    return (
        patrons.join(orders, "customer_id")
        .groupBy("truck_id")
        .agg(F.count(F.lit(1)).alias("active_customers"),
             F.count_if(F.col("n") >= 2).alias("repeat_customers"))
        .withColumn("repeat_rate", F.col("repeat_customers") / F.col("active_customers"))
    )


REPEAT_CUSTOMER_RATE_SQL = """
WITH o AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM food_order GROUP BY customer_id),
p AS (SELECT DISTINCT customer_id, truck_id FROM patron WHERE truck_id IS NOT NULL)
SELECT p.truck_id, COUNT(*) AS active_customers, COUNT(*) FILTER (WHERE o.n >= 2) AS repeat_customers,
       COUNT(*) FILTER (WHERE o.n >= 2) / COUNT(*) AS repeat_rate
FROM p JOIN o ON p.customer_id = o.customer_id GROUP BY p.truck_id
"""


def loyalty_number_audit(t: Tables) -> DataFrame:
    """Loyalty numbers that are malformed ('format') or held by two or more distinct
    customers ('shared'); a customer may get both."""
    held = (
        t.patron.where(F.col("loyalty_number").isNotNull())
        .select("customer_id", "loyalty_number").distinct()
    )
    malformed = held.where(~F.col("loyalty_number").rlike(LOYALTY_PATTERN)).withColumn(
        "problem", F.lit("format")
    )
    shared_numbers = (
        held.groupBy("loyalty_number").agg(F.countDistinct("customer_id").alias("holders"))
        .where(F.col("holders") >= 2).select("loyalty_number")
    )
    shared = held.join(shared_numbers, "loyalty_number", "left_semi").withColumn(
        "problem", F.lit("shared")
    )
    return malformed.unionByName(shared).select("customer_id", "loyalty_number", "problem")


LOYALTY_NUMBER_AUDIT_SQL = """
WITH h AS (SELECT DISTINCT customer_id, loyalty_number FROM patron WHERE loyalty_number IS NOT NULL)
SELECT customer_id, loyalty_number, 'format' AS problem FROM h
WHERE NOT regexp_full_match(loyalty_number, 'LP[0-9]+')
UNION ALL
SELECT customer_id, loyalty_number, 'shared' FROM h
WHERE loyalty_number IN (SELECT loyalty_number FROM h GROUP BY loyalty_number
                         HAVING COUNT(DISTINCT customer_id) >= 2)
"""


def patron_duplicates(t: Tables) -> DataFrame:
    """Groups of distinct customer ids sharing a normalized full name and home truck."""
    keyed = (
        t.patron.where(F.col("customer_fn").isNotNull() & F.col("customer_ln").isNotNull())
        .select(F.concat_ws(" ", name_key("customer_fn"), name_key("customer_ln")).alias("name_key"),
                "truck_id", "customer_id")
        .distinct()
    )
    return (
        keyed.groupBy("name_key", "truck_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
        .where(F.col("_n") >= 2)
        .select("name_key", "truck_id", "customer_ids")
    )


PATRON_DUPLICATES_SQL = """
WITH k AS (SELECT DISTINCT
    lower(regexp_replace(regexp_replace(customer_fn, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) || ' ' ||
    lower(regexp_replace(regexp_replace(customer_ln, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS name_key,
    truck_id, customer_id
  FROM patron WHERE customer_fn IS NOT NULL AND customer_ln IS NOT NULL)
SELECT name_key, truck_id, list_sort(list(customer_id)) AS customer_ids
FROM k GROUP BY name_key, truck_id HAVING COUNT(*) >= 2
"""


def customer_retention(t: Tables) -> DataFrame:
    """For the customers won in each month, how many order again in each month since, up to
    the latest month with any order.

    Customers are reduced to their set of active months first, and cohorts to one count per
    month, so only small rows are shuffled.
    """
    latest = t.food_order.agg(month_start(F.max("order_date"))).scalar()
    months = (t.food_order.where("customer_id is not null and order_date is not null")
              .groupBy("customer_id").agg(F.collect_set(month_start("order_date")).alias("months"))
              .join(t.patron.select("customer_id"), "customer_id", "left_semi"))
    active = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n")))
    cohorts = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("active"))
    customers = F.col("active")[F.col("cohort_month")]
    return (cohorts.select("cohort_month", "active", customers.alias("customers"), F.posexplode(F.sequence(
        F.col("cohort_month"), latest, F.expr("interval 1 month"))).alias("months_since", "month"))
            .withColumn("active", F.coalesce(F.try_element_at("active", F.col("month")), F.lit(0)).cast("bigint"))
            .select("cohort_month", "months_since", "customers", "active",
                    (F.col("active") / F.col("customers")).alias("retention")))


# Customers of one truck are scored in groups of about this many, so that a large truck takes several tasks.
CUSTOMERS_A_GROUP = 50_000


def dish_recommendations(t: Tables, k: int = 3) -> DataFrame:
    """The `k` dishes of each customer's home truck that the customer has not bought and that
    are most often in one order with the dishes the customer has.

    A dish scores, over all dishes the customer has bought, the number of orders that hold
    both; ties go to the lower id. Customers and the dishes of their home truck are dealt to the
    same partitions, so that scores are summed and ranked where they arise: they are many times
    the rows of what was bought, and are never shuffled.
    """
    menu = t.menu_item.where("menu_item_id is not null").groupBy("menu_item_id").agg(
        F.min("truck_id").alias("truck_id"))
    lines = by_order(t, t.order_has_menu_item.where("order_id is not null and menu_item_id is not null")
                     .select("order_id", "menu_item_id"))
    pairs = item_pairs(t.replace(order_has_menu_item=lines.join(distinct_orders(t), "order_id")), min_orders=1)
    for item in ("item_a", "item_b"):
        pairs = pairs.join(menu.select(F.col("menu_item_id").alias(item), F.col("truck_id").alias(f"{item}_truck")), item)
    # A dish is its own partner, without a count: that tells which dishes a customer has.
    partners = pairs.select("order_count", F.inline(F.array(*[
        F.struct(F.col(item).alias("menu_item_id"), F.col(dish).alias("dish"), F.col(f"{dish}_truck").alias("truck_id"))
        for item, dish in (("item_a", "item_b"), ("item_b", "item_a"))]))).unionByName(
            menu.select("menu_item_id", F.col("menu_item_id").alias("dish"), "truck_id", F.lit(None).cast("bigint").alias("order_count")))

    homes = distinct_patrons(t, "truck_id").where("truck_id is not null")
    groups = F.broadcast(t.patron.where("truck_id is not null").groupBy("truck_id").agg(
        F.ceil(F.count(F.lit(1)) / CUSTOMERS_A_GROUP).alias("groups")))
    orders = by_order(t, t.food_order.where("customer_id is not null").select("order_id", "customer_id")).distinct()
    bought = lines.join(orders, "order_id").groupBy("customer_id").agg(F.collect_set("menu_item_id").alias("items"))
    bought = bought.join(homes, "customer_id").join(groups, "truck_id").select(
        "truck_id", F.pmod(F.xxhash64("customer_id"), "groups").alias("group"), "items", "customer_id")
    partners = partners.join(groups, "truck_id").select(
        "truck_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)).alias("group"),
        F.array("menu_item_id").alias("items"), F.struct("dish", "order_count").alias("partner"))

    place = ["truck_id", "group"]
    scores = (deal(bought.unionByName(partners, allowMissingColumns=True), t.order_rows, *place)
              .select(*place, F.explode("items").alias("item"), "customer_id", "partner")
              .groupBy(*place, "item")
              .agg(F.collect_list("customer_id").alias("customers"), F.collect_list("partner").alias("partners"))
              .select(*place, "partners", F.explode("customers").alias("customer_id"))
              .select(*place, "customer_id", F.inline("partners"))
              .groupBy(*place, "customer_id", "dish")
              .agg(F.sum("order_count").alias("score"), F.count_if(F.col("order_count").isNull()).alias("had"))
              .where("had = 0"))
    best = Window.partitionBy(*place, "customer_id").orderBy(F.desc("score"), "dish")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "customer_id", "rank", F.col("dish").alias("menu_item_id"), "score")
