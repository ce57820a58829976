"""Warehouse loads, live views, the full refresh and the order-feed merge. Hand-written rows
are made up for the tests."""

from datetime import date as D
from decimal import Decimal as M

import pytest

from fleetbite.operators import quality
from fleetbite.plans import feed_merge, warehouse
from fleetbite.schema import TABLES
from tests.conftest import bundle, frame


def sample(spark, extra_lines=()):
    return bundle(
        spark,
        truck=[(1, "One", "Tacos", 1), (2, "Two", "Donuts", None)],
        employee=[(1, "F", "L", None, None, 100, "Owner", 1, None),
                  (2, "G", "M", None, None, 150, "Cook", 1, 1)],
        patron=[(1, "A", "X", "LP1", 1)],
        menu_item=[(1, "Taco", M("2.00"), 100, 1)],
        food_order=[(1, D(2025, 1, 1), "12:00:00", "Pickup", 20, 1)],
        order_has_menu_item=[(1, 1, 1), *extra_lines],
        inventory=[(1, "flour", D(2025, 1, 1), D(2025, 1, 9), 1, 1)],
    )


def _db(scratch):
    return scratch.rsplit("/", 1)[-1].replace("-", "_")


def test_warehouse_load_replaces_tables_and_is_repeatable(spark, scratch):
    db = _db(scratch)
    t = sample(spark, extra_lines=[(1, 1, 1)])
    first = {r["table_name"]: r["row_count"] for r in
             warehouse.warehouse_load(spark, t.by_name(), db, scratch).collect()}
    second = {r["table_name"]: r["row_count"] for r in
              warehouse.warehouse_load(spark, t.by_name(), db, scratch).collect()}
    assert first == second and first["order_has_menu_item"] == 2 and list(first) == list(TABLES)
    back = spark.table(f"{db}.order_has_menu_item").collect()
    assert sorted(map(tuple, back)) == [(1, 1, 1), (1, 1, 1)]


def test_missing_input_fails_before_any_overwrite(spark, scratch):
    db = _db(scratch)
    warehouse.warehouse_load(spark, sample(spark).by_name(), db, scratch)
    frames = sample(spark, extra_lines=[(1, 1, 5)]).by_name()
    frames.pop("inventory")
    with pytest.raises(ValueError):
        warehouse.warehouse_load(spark, frames, db, scratch)
    assert spark.table(f"{db}.order_has_menu_item").count() == 1


def test_views_follow_a_reload(spark, scratch):
    db = _db(scratch)
    warehouse.warehouse_load(spark, sample(spark).by_name(), db, scratch)
    listed = {r["view_name"]: r["columns"] for r in warehouse.mart_views(spark, db).collect()}
    assert listed["vw_revenue_by_truck"] == "truck_id,restaurant_name,order_count,total_revenue"
    assert spark.table(f"{db}.vw_top_menu_items_by_truck").collect()[0]["total_quantity_ordered"] == 1
    warehouse.warehouse_load(spark, sample(spark, extra_lines=[(1, 1, 4)]).by_name(), db, scratch)
    assert spark.table(f"{db}.vw_top_menu_items_by_truck").collect()[0]["total_quantity_ordered"] == 5
    assert spark.table(f"{db}.vw_employees_paid_more_than_boss").collect()[0][1] == 1


def test_full_refresh_loads_then_fails_the_gate_on_bad_data(spark, scratch):
    db = _db(scratch)
    good = sample(spark)
    counts = warehouse.full_refresh(spark, good.by_name(), f"{scratch}/staging", db, f"{scratch}/wh")
    assert {r["table_name"]: r["row_count"] for r in counts.collect()}["truck"] == 2
    bad = sample(spark, extra_lines=[(1, 1, 1), (9, 1, 1)])
    with pytest.raises(quality.QualityGateFailed) as err:
        warehouse.full_refresh(spark, bad.by_name(), f"{scratch}/staging", db, f"{scratch}/wh")
    assert {r["table_name"]: r["row_count"] for r in err.value.row_counts.collect()}[
        "order_has_menu_item"] == 3
    assert spark.table(f"{db}.order_has_menu_item").count() == 3


def test_feed_merge_replaces_resent_orders_and_is_idempotent(spark):
    orders = frame(spark, "food_order", [(1, D(2025, 1, 1), "12:00:00", "Pickup", 10, 1),
                                         (1, D(2025, 1, 1), "12:00:00", "Pickup", 10, 1),
                                         (2, D(2025, 1, 2), "12:00:00", "Pickup", 10, 2)])
    accepted = spark.createDataFrame(
        [(1, 2, D(2025, 1, 2), "13:00:00", "Delivery", None, 3),
         (2, 2, D(2025, 1, 2), "13:00:00", "Delivery", 5, 3),
         (2, 2, D(2025, 1, 2), "13:00:00", "Delivery", None, 4),
         (1, 2, D(2025, 1, 2), "13:00:00", "Delivery", 99, 4),
         (1, 3, D(2025, 12, 1), "09:00:00", None, 1, 9),
         (1, None, D(2025, 12, 1), "09:00:00", None, 1, 9)],
        "batch_id bigint, order_id bigint, order_date date, order_time string, "
        "order_type string, points int, customer_id bigint")
    merged = feed_merge.merge_order_feed(orders, accepted)
    got = sorted(map(tuple, merged.collect()))
    assert got == [(1, D(2025, 1, 1), "12:00:00", "Pickup", 10, 1),
                   (2, D(2025, 1, 2), "13:00:00", "Delivery", 5, 3),
                   (3, D(2025, 12, 1), "09:00:00", None, 1, 9)]
    again = sorted(map(tuple, feed_merge.merge_order_feed(merged, accepted).collect()))
    assert again == got
