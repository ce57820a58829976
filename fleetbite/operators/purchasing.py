"""What to buy for the coming weeks: the sales forecast less the stock that is still good.

All lots are there from the start, so demand is met without a gap until the stock is used up or
expired. What a dish's lots can serve therefore follows from sums: for every day on which some
lots expire, no more can be served than the demand up to that day and the lots that last longer.
The lots of a dish are added up by expiration date first, which leaves a row for each forecast day
at most, however many lots there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbite.functions.exprs import as_date
from fleetbite.operators.forecast import demand_forecast
from fleetbite.operators.stock import lots_on_hand
from fleetbite.schema import Tables


def _demand_until(day: Column) -> Column:
    """Forecast units up to and including `day`, each week's spread evenly over its days."""
    def days(week: Column) -> Column:
        return F.least(F.greatest(F.datediff(day, week["week_start"]) + 1, F.lit(0)), F.lit(7))

    return F.aggregate("weeks", F.lit(0.0), lambda units, week: units + week["forecast_units"] * days(week) / 7)


def purchase_plan(t: Tables, stock_count: DataFrame, as_of=None, horizon: int = 4) -> DataFrame:
    """Per dish and forecast week: the forecast, what lots on hand at `as_of` serve of it (first to
    expire first) and what is to be bought. Only lots on the dish's own truck count."""
    day = as_date(as_of)
    dishes = t.menu_item.select("menu_item_id", "truck_id").dropDuplicates(["menu_item_id"])
    planned = dishes.join(demand_forecast(t, horizon, day).groupBy("menu_item_id").agg(
        F.collect_list(F.struct("week_start", "forecast_units")).alias("weeks")), "menu_item_id")
    after_all = F.date_add(day, 7 * (horizon + 1))
    supply = (lots_on_hand(t, stock_count, day).where("servings > 0")
              .groupBy("menu_item_id", "truck_id", F.least("expiration_date", after_all).alias("last"))
              .agg(F.sum("servings").alias("servings")))
    longer = Window.partitionBy("menu_item_id", "truck_id").orderBy(F.desc("last")).rowsBetween(
        Window.unboundedPreceding, -1)
    served = (supply.withColumn("later", F.coalesce(F.sum("servings").over(longer), F.lit(0)))
              .join(planned, ["menu_item_id", "truck_id"]).groupBy("menu_item_id")
              .agg(F.least(F.sum("servings"), F.min(_demand_until(F.col("last")) + F.col("later"))).alias("served")))
    most = F.coalesce("served", F.lit(0.0))
    from_stock = (F.least(_demand_until(F.date_add("week.week_start", 6)), most)
                  - F.least(_demand_until(F.date_sub("week.week_start", 1)), most))
    return (planned.join(served, "menu_item_id", "left").withColumn("week", F.explode("weeks"))
            .select("truck_id", "menu_item_id", "week.week_start", "week.forecast_units",
                    F.round(from_stock, 4).alias("from_stock"),
                    F.round(F.col("week.forecast_units") - from_stock, 4).alias("to_buy")))
