"""Demand planning: weekly units per menu item, a least-squares trend per item, and a
forecast of the coming weeks from that trend.

The regression is computed from five sums per item (n, sum x, sum x^2, sum y, sum xy), so
weeks without sales (y = 0) never have to be materialized."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbite.functions.exprs import as_date, week_start
from fleetbite.operators.sales import distinct_lines, distinct_orders
from fleetbite.schema import Tables

# Week 0 is the ISO week that starts on Monday 2023-01-02.
WEEK_ZERO = "2023-01-02"


def weekly_units(t: Tables, as_of=None) -> DataFrame:
    """Units sold per (menu item, week index) over distinct lines joined to their orders. With
    `as_of`, only weeks that have ended by that day count."""
    dated = F.col("order_date").isNotNull()
    if as_of is not None:
        day = as_date(as_of)
        dated = F.col("order_date") <= F.date_sub(day, (F.weekday(day) + 1) % 7)
    week = F.floor(F.datediff(week_start("order_date"), F.to_date(F.lit(WEEK_ZERO))) / 7)
    return (
        distinct_lines(t)
        .join(distinct_orders(t, "order_date").where(dated), "order_id")
        .groupBy("menu_item_id", week.cast("int").alias("week_index"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    )


def weekly_demand_trend(t: Tables, min_weeks: int = 8, as_of=None) -> DataFrame:
    """Per item with at least `min_weeks` weeks from its first to its last week with sales:
    the weeks, total units, and slope and intercept of units on week index (zeros filled).
    With `as_of`, only weeks that have ended by that day count."""
    per_item = weekly_units(t, as_of).groupBy("menu_item_id").agg(
        F.min("week_index").alias("a"), F.max("week_index").alias("b"),
        F.sum("units").alias("sy"),
        F.sum(F.col("units").cast("double") * F.col("week_index")).alias("sxy"),
    )
    n = (F.col("b") - F.col("a") + 1).cast("double")
    a = F.col("a").cast("double")
    sx = n * a + n * (n - 1) / 2
    sxx = n * a * a + a * n * (n - 1) + (n - 1) * n * (2 * n - 1) / 6
    # A single week has no slope: null.
    slope = F.try_divide(n * F.col("sxy") - sx * F.col("sy"), n * sxx - sx * sx)
    return (
        per_item.where(n >= min_weeks)
        .select("menu_item_id", n.cast("int").alias("weeks"),
                F.col("sy").cast("bigint").alias("total_units"), slope.alias("slope"),
                ((F.col("sy") - slope * sx) / n).alias("intercept"))
    )


WEEKLY_DEMAND_TREND_SQL = """
WITH l AS (SELECT DISTINCT order_id, menu_item_id, quantity FROM order_has_menu_item),
o AS (SELECT DISTINCT ON (order_id) order_id, order_date FROM food_order
      WHERE order_date IS NOT NULL),
w AS (SELECT l.menu_item_id,
             CAST(floor((CAST(date_trunc('week', o.order_date) AS DATE) - DATE '2023-01-02') / 7)
                  AS INTEGER) AS x,
             coalesce(SUM(l.quantity), 0) AS y
      FROM l JOIN o ON l.order_id = o.order_id GROUP BY ALL),
r AS (SELECT menu_item_id, min(x) AS a, max(x) AS b FROM w GROUP BY menu_item_id
      HAVING max(x) - min(x) + 1 >= {min_weeks}),
s AS (SELECT r.menu_item_id, g.x, coalesce(w.y, 0) AS y
      FROM r, LATERAL generate_series(r.a, r.b) AS g(x)
      LEFT JOIN w ON w.menu_item_id = r.menu_item_id AND w.x = g.x)
SELECT menu_item_id, CAST(COUNT(*) AS INTEGER) AS weeks, CAST(SUM(y) AS BIGINT) AS total_units,
       regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM s GROUP BY menu_item_id
"""


def demand_forecast(t: Tables, horizon: int = 4, as_of=None) -> DataFrame:
    """Forecast units per item for the `horizon` weeks that start after `as_of`, from each item's
    linear trend over the weeks that have ended by then, floored at zero. An item sold in a single
    week, which has no slope, is expected to sell as much again."""
    day = as_date(as_of)
    trend = weekly_demand_trend(t, min_weeks=1, as_of=day)
    single = F.col("weeks") == 1
    slope = F.when(single, F.lit(0.0)).otherwise(F.col("slope"))
    intercept = F.when(single, F.col("total_units").cast("double")).otherwise(F.col("intercept"))
    weeks = F.transform(F.sequence(F.lit(0), F.lit(horizon - 1)),
                        lambda i: F.date_add(day, 7 - F.weekday(day) + 7 * i))
    index = (F.datediff("week_start", F.to_date(F.lit(WEEK_ZERO))) / 7).cast("int")
    return (trend.select("menu_item_id", slope.alias("slope"), intercept.alias("intercept"),
                         F.explode(weeks).alias("week_start"))
            .select("menu_item_id", index.alias("week_index"), "week_start",
                    F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * index).alias("forecast_units")))
