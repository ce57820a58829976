"""Results worked out by hand for halves, line breaks, long decimals and single weeks. All rows
are made up for these tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetbite.functions import exprs
from fleetbite.operators import customers, forecast, quality, sales
from tests.conftest import bundle

DAY = dt.date(2025, 3, 3)


@pytest.mark.parametrize("pattern, value", [
    (exprs.TIME_PATTERN, "12:00:00"), (exprs.DATE_PATTERN, "2025-01-01"),
    (exprs.INTEGER_PATTERN, "-5"), (exprs.LOYALTY_PATTERN, "LP12")])
def test_patterns_refuse_a_final_line_break(spark, pattern, value):
    rows = spark.createDataFrame([(value,), (value + "\n",)], "v string")
    assert [r[0] for r in rows.select(F.col("v").rlike(pattern)).collect()] == [True, False]


def test_mean_price_keeps_all_decimals(spark):
    items = [(i, "x", Decimal(p), None, 1) for i, p in enumerate(["1.00", "1.00", "2.00"])]
    assert sales.menu_price_stats(bundle(spark, menu_item=items)).first()["avg_price"] == pytest.approx(
        4 / 3, abs=1e-12)


def test_items_sold_in_one_week_are_forecast(spark):
    t = bundle(spark, food_order=[(1, DAY, "12:00:00", None, None, None)],
               order_has_menu_item=[(1, 5, 7)])
    assert [r["forecast_units"] for r in forecast.demand_forecast(t).collect()] == [7.0] * 4


def test_orders_of_unknown_customers_are_combined_before_the_join(spark):
    orders = [(i, DAY, "12:00:00", None, None, c) for i, c in enumerate([1, 1, 9, 9, 9, None])]
    t = bundle(spark, food_order=orders, patron=[(1, "A", "B", None, None)])
    assert [(r["customer_id"], r["frequency"]) for r in customers.customer_rfm(t, DAY).collect()] == [(1, 2)]
    found = quality.dq_orphan_rows({n: getattr(t, n) for n in (
        "truck", "employee", "patron", "menu_item", "food_order", "order_has_menu_item", "inventory")})
    assert [(r["orphan_key"], r["child_rows"]) for r in found.collect()] == [(9, 3)]
