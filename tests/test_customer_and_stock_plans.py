"""Retention, recommendations, stock cover and order history against hand-worked results."""

from datetime import date as D
from decimal import Decimal as M

from fleetbite.operators import customers, stock
from fleetbite.plans.feed_merge import merge_order_feed, order_versions
from fleetbite.plans.typed_exports import load_typed_exports
from fleetbite.schema import TABLES
from fleetbite.sources import csv_files
from tests.conftest import bundle, frame
from tests.test_plan_shapes import plan


def order(i, day, customer, points=1):
    return (i, day, "12:00:00", "Pickup", points, customer)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_retention_counts_months_without_active_customers(spark):
    t = bundle(spark, patron=[(1, "a", "b", None, 1), (2, "a", "b", None, 1), (3, "a", "b", None, 1)],
               food_order=[order(1, D(2024, 1, 5), 1), order(1, D(2024, 1, 5), 1), order(2, D(2024, 1, 31), 2),
                           order(3, D(2024, 3, 1), 1), order(4, D(2024, 3, 9), 3), order(5, D(2024, 4, 1), 9),
                           order(6, D(2024, 2, 1), None)])
    jan, mar = D(2024, 1, 1), D(2024, 3, 1)
    assert rows(customers.customer_retention(t)) == [
        (jan, 0, 2, 2, 1.0), (jan, 1, 2, 0, 0.0), (jan, 2, 2, 1, 0.5), (jan, 3, 2, 0, 0.0),
        (mar, 0, 1, 1, 1.0), (mar, 1, 1, 0, 0.0)]


def test_recommendations_score_partners_of_bought_dishes(spark):
    menu = [(i, "x", M("1.00"), 1, 1 if i < 5 else 2) for i in range(1, 7)]
    t = bundle(spark, patron=[(1, "a", "b", None, 1), (2, "a", "b", None, 2), (3, "a", "b", None, None)],
               menu_item=menu, food_order=[order(i, D(2024, 1, 1), c) for i, c in
                                           [(1, 1), (2, None), (3, None), (4, 2), (5, 3)]],
               order_has_menu_item=[(1, 1, 1), (1, 5, None), (2, 1, 1), (2, 2, 1), (2, 3, 1), (3, 5, 1), (3, 3, 1),
                                    (3, 3, 2), (4, 6, 1), (5, 1, 1), (9, 1, 1), (9, 4, 1), (2, 99, 1)])
    # Customer 1 has dishes 1 and 5. Dish 3 was bought with both, dish 2 with dish 1 alone.
    assert rows(customers.dish_recommendations(t)) == [(1, 1, 3, 2), (1, 2, 2, 1)]
    assert rows(customers.dish_recommendations(t, k=1)) == [(1, 1, 3, 2)]
    # Scores are summed and ranked after the last shuffle.
    after_last_shuffle = plan(customers.dish_recommendations(t)).split("Exchange")[0]
    assert "Window" in after_last_shuffle and "HashAggregate" in after_last_shuffle


def test_customers_of_a_large_truck_are_scored_in_several_groups(spark, monkeypatch):
    menu = [(i, "x", M("1.00"), 1, 1) for i in (1, 2, 3)]
    t = bundle(spark, patron=[(c, "a", "b", None, 1) for c in range(1, 31)], menu_item=menu,
               food_order=[order(c, D(2024, 1, 1), c) for c in range(1, 31)] + [order(31, D(2024, 1, 1), None)],
               order_has_menu_item=[(c, 1, 1) for c in range(1, 31)] + [(31, i, 1) for i in (1, 2, 3)])
    monkeypatch.setattr(customers, "CUSTOMERS_A_GROUP", 4)
    assert rows(customers.dish_recommendations(t)) == [
        (c, rank, dish, 1) for c in range(1, 31) for rank, dish in ((1, 2), (2, 3))]


def test_stock_cover_takes_the_latest_count_of_lots_on_hand(spark):
    day = D(2025, 12, 31)
    lot = lambda i, expires, truck, item: (i, "x", None, expires, truck, item)
    t = bundle(spark, menu_item=[(1, "a", M("1.00"), 1, 1), (2, "b", M("1.00"), 1, 1)],
               inventory=[lot(1, None, 1, 1), lot(2, day, 1, 1), lot(3, D(2025, 12, 30), 1, 1), lot(4, None, 2, 1),
                          lot(2, day, 1, 1), lot(5, None, 1, 2)],
               food_order=[order(1, D(2025, 12, 4), 1), order(2, D(2025, 12, 3), 1), order(3, day, None)],
               order_has_menu_item=[(1, 1, 10), (1, 1, 10), (2, 1, 100), (3, 1, 4), (3, 2, None)])
    counts = spark.createDataFrame(
        [(1, 1, D(2025, 12, 1), 50), (2, 1, D(2025, 12, 9), 20), (3, 1, D(2025, 12, 9), 10),
         (4, 1, D(2025, 12, 10), None), (5, 1, D(2026, 1, 1), 99), (6, 2, day, 4), (7, 3, day, 7), (8, 4, day, 7),
         (9, None, day, 7)], "count_id long, item_id long, count_date date, servings int")
    assert rows(stock.stock_cover_days(t, counts, "2025-12-31")) == [(1, 1, 14, 0.5, 28.0), (1, 2, 0, 0.0, None)]


def test_order_versions_skip_batches_that_change_nothing(spark):
    day = D(2024, 1, 1)
    stored = frame(spark, "food_order", [order(1, day, 1), order(2, day, None)])
    fed = spark.createDataFrame(
        [(1, *order(1, day, 1)), (2, *order(1, day, 1, 5)), (2, *order(1, day, 1, 3)), (4, *order(1, day, 1)),
         (3, *order(7, day, 1)), (3, None, day, "12:00:00", None, 1, 1)],
        "batch_id long, order_id long, order_date date, order_time string, order_type string, points int, customer_id long")
    got = order_versions(stored, fed)
    assert [r[:4] + (r[6],) for r in sorted(map(tuple, got.collect()), key=lambda r: r[:2])] == [
        (1, 1, None, 2, "Pickup"), (1, 2, 2, 4, "Pickup"), (1, 3, 4, None, "Pickup"),
        (2, 1, None, None, "Pickup"), (7, 1, 3, None, "Pickup")]
    now = got.where("to_batch is null").drop("version", "from_batch", "to_batch")
    assert sorted(map(str, now.collect())) == sorted(map(str, merge_order_feed(stored, fed).collect()))


def test_files_with_other_header_orders_are_bound_by_name(spark, scratch):
    pairs = [("a,b", "1", "2"), ("b,a", "3", "4")]
    for i, (header, first, second) in enumerate(pairs):
        one, two = header.split(",")
        spark.createDataFrame([(first, second)], [one, two]).write.option("header", True).csv(f"{scratch}/{i}")
    got = csv_files.csv_load(spark, f"{scratch}/*", ["a", "b"])
    assert rows(got) == [("1", "2"), ("4", "3")]


def test_text_exports_are_typed_or_quarantined(spark, scratch):
    def export(name, *values):
        spec = TABLES[name]
        return spark.createDataFrame(list(values), ", ".join(f"{c} string" for c in spec.column_names))

    exports = {name: export(name) for name in TABLES}
    exports["menu_item"] = export("menu_item", (" 1 ", "a", "2.50", "", "1"), ("2", "b", "2.505", "x", "1"),
                                  ("3", "c" * 61, "2.50\n", "1", ""))
    exports["food_order"] = export("food_order", ("1", "2024-02-30", "12:00:00\n", "Pickup", "1", "1"),
                                   ("2", "2024-02-29", "", "Pickup", "1", "1"))
    got = load_typed_exports(spark, exports, f"{scratch}/ok", f"{scratch}/bad")
    assert sorted((r["table_name"], r["record"][0], r["failed_columns"]) for r in got.collect()) == [
        ("food_order", "1", ["order_date", "order_time"]), ("menu_item", "2", ["price", "calories"]),
        ("menu_item", "3", ["menu_item_name", "price"])]
    assert rows(spark.read.parquet(f"{scratch}/ok/menu_item")) == [(1, "a", M("2.50"), None, 1)]
    assert spark.read.parquet(f"{scratch}/ok/food_order").count() == 1


def test_tables_are_opened_on_first_use(spark, scratch):
    from fleetbite.operators.sales import menu_price_stats
    from fleetbite.schema import load_tables
    frame(spark, "menu_item", [(1, "a", M("1.00"), 1, 1)]).write.parquet(f"{scratch}/menu_item.parquet")
    assert menu_price_stats(load_tables(spark, scratch)).count() == 1
