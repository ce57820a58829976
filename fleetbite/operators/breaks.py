"""Days on which the level of a truck's daily sales changed.

A truck's sales are cut into stretches so that the squared distances from each stretch's mean,
plus a price for every cut, are least. The price follows the day-to-day noise, so chance does not
make a cut. Sales are added up by truck and day first: a truck has one row per day, no more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbite.operators.sales import distinct_lines, distinct_orders
from fleetbite.schema import Tables

PRICE = 3.0


def best_cuts(values: np.ndarray, min_days: int, price: float) -> list[int]:
    """Where stretches start after the first, in the cheapest division of `values` into
    stretches of at least `min_days`."""
    n = len(values)
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = -price
    for end in range(min_days, n + 1):
        at = np.arange(end - min_days + 1)
        spread = squares[end] - squares[at] - (total[end] - total[at]) ** 2 / (end - at)
        whole = cost[at] + spread + price
        start[end] = np.argmin(whole)
        cost[end] = whole[start[end]]
    cuts, end = [], n
    while end and start[end]:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def _breaks(min_days: int):
    def run(days: pd.DataFrame) -> pd.DataFrame:
        first = days["day"].min()
        values = np.zeros(days["day"].max() - first + 1)
        values[days["day"] - first] = days["units"]
        noise = np.mean(np.diff(values) ** 2) / 2 if len(values) > 1 else 0.0
        cuts = best_cuts(values, min_days, PRICE * noise * np.log(len(values))) if noise else []
        means = [part.mean() for part in np.split(values, cuts)]
        return pd.DataFrame({"truck_id": days["truck_id"].iloc[0], "day": [int(first) + c for c in cuts],
                             "units_before": means[:-1], "units_after": means[1:]})
    return run


def sales_breaks(t: Tables, min_days: int = 14) -> DataFrame:
    """Per truck, the first day of each new level of sales, with the mean units a day before and
    after it. Levels last `min_days` or longer. Days without sales between a truck's first and last
    sale count as zero; lines are credited to the truck whose menu holds the dish."""
    daily = (distinct_lines(t).where("quantity is not null")
             .join(distinct_orders(t, "order_date").where("order_date is not null"), "order_id")
             .groupBy("menu_item_id", F.unix_date("order_date").alias("day")).agg(F.sum("quantity").alias("units"))
             .join(t.menu_item.select("menu_item_id", "truck_id").dropDuplicates(["menu_item_id"]), "menu_item_id")
             .where("truck_id is not null").groupBy("truck_id", "day").agg(F.sum("units").alias("units")))
    return (daily.groupBy("truck_id").applyInPandas(
        _breaks(min_days), "truck_id bigint, day int, units_before double, units_after double")
        .withColumn("day", F.date_from_unix_date("day")))
