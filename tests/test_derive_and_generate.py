"""Derivations, distributed ranking, approximate aggregates and generated data sets.
Hand-written rows are made up for the tests."""

from datetime import date as D
from decimal import Decimal as M

from pyspark.sql import functions as F

from fleetbite.functions.ranking import weight_before
from fleetbite.operators import derive, quality, sketches, synth
from tests.conftest import bundle, frame


def test_points_truncate_once_per_order(spark):
    lines = frame(spark, "order_has_menu_item", [(1, 1, 1), (2, 1, 1), (2, 2, 1), (3, 1, None),
                                                 (4, 9, 1)])
    items = frame(spark, "menu_item", [(1, "a", M("2.25"), 1, 1), (2, "b", M("2.25"), 1, 1)])
    got = {r["order_id"]: (r["order_total"], r["points"]) for r in derive.order_points(lines, items).collect()}
    assert got == {1: (M("2.25"), 22), 2: (M("4.50"), 45), 3: (None, None)}


def test_dedup_order_lines_passes_the_composite_key_check(spark):
    lines = frame(spark, "order_has_menu_item", [(1, 1, 2), (1, 1, 2), (1, 1, 3), (None, 2, 1),
                                                 (None, 2, 1), (2, None, None)])
    out = derive.dedup_order_lines(lines)
    got = {(r["order_id"], r["menu_item_id"]): (r["quantity"], r["copies"]) for r in out.collect()}
    assert got[(None, 2)] == (1, 2) and got[(1, 1)][1] == 3 and got[(1, 1)][0] in (2, 3)
    check = quality.dq_composite_keys({"order_has_menu_item": out.select("order_id", "menu_item_id", "quantity")})
    assert check.collect()[0]["violations"] == 0


def test_flatten_menu_numbers_entries_across_trucks(spark):
    menus = spark.createDataFrame(
        [(3, [("c1", M("1.00"), 1)]), (1, [("a1", M("2.00"), 2), ("a2", M("3.00"), None)]),
         (2, []), (5, [("e1", M("4.00"), 4), ("e2", M("5.00"), 5)])],
        "truck_id bigint, items array<struct<menu_item_name:string, price:decimal(6,2), calories:int>>")
    got = sorted(map(tuple, derive.flatten_menu(menus).collect()))
    assert got == [(1, "a1", M("2.00"), 2, 1), (2, "a2", M("3.00"), None, 1), (3, "c1", M("1.00"), 1, 3),
                   (4, "e1", M("4.00"), 4, 5), (5, "e2", M("5.00"), 5, 5)]


def test_weight_before_matches_brute_force_with_a_hot_value(spark):
    values = [7] * 300 + list(range(50)) + [None] * 3
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = {r["id"]: r["before"] for r in weight_before(df, "v", "before").collect()}
    for i, v in enumerate(values):
        want = None if v is None else sum(1 for u in values if u is not None and u < v)
        assert got[i] == want
    desc = {r["id"]: r["after"] for r in weight_before(df, "v", "after", descending=True).collect()}
    assert desc[0] == sum(1 for u in values if u is not None and u > 7)


def test_approximate_aggregates_stay_within_their_bounds(spark):
    orders = frame(spark, "food_order", [(i, D(2025, 1 + i % 2, 1), "12:00:00", None, 1, i % 700)
                                         for i in range(5000)])
    got = {r["month"]: r["customers"] for r in sketches.approx_distinct_customers(orders).collect()}
    assert abs(got[D(2025, 1, 1)] - 350) <= 17 and abs(got[D(2025, 2, 1)] - 350) <= 17
    lines = frame(spark, "order_has_menu_item", [(i, i % 40 if i % 3 else 1, 1 + i % 3) for i in range(3000)])
    items = frame(spark, "menu_item", [(i, "x", M(f"{1 + i % 7}.25"), 1, 1) for i in range(40)])
    totals = sorted(float(r["order_total"]) for r in derive.order_points(lines, items).collect())
    n = len(totals)
    for r in sketches.approx_order_total_quantiles(lines, items).collect():
        q, v = r["quantile"], r["order_total"]
        ranks = [i + 1 for i, x in enumerate(totals) if x == v]
        assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
    top = {r["menu_item_id"]: r["units"] for r in sketches.approx_top_items(lines).collect()}
    units = {}
    for r in lines.collect():
        units[r["menu_item_id"]] = units.get(r["menu_item_id"], 0) + r["quantity"]
    total = sum(units.values())
    assert set(top) == {k for k, u in units.items() if u >= 0.01 * total}


def test_generated_staff_follow_the_hierarchy(spark):
    truck = frame(spark, "truck", [(10, "A", "x", None), (20, "B", "x", None), (30, "C", "x", None),
                                   (40, "D", "x", None)])
    emp = synth.gen_employees(truck, per_truck=25, extra=2, seed=7)
    rows = {r["employee_id"]: r for r in emp.collect()}
    assert len(rows) == 102
    owners = [r for r in rows.values() if r["role"] == "Owner"]
    assert sorted(r["employee_id"] for r in owners) == [1, 26, 51, 76]
    for r in rows.values():
        if r["role"] == "Manager":
            assert rows[r["boss_id"]]["role"] == "Owner"
            assert r["emp_salary"] < rows[r["boss_id"]]["emp_salary"]
        elif r["role"] != "Owner" and r["employee_id"] <= 100:
            assert rows[r["boss_id"]]["role"] == "Manager"
            assert rows[r["boss_id"]]["truck_id"] == r["truck_id"]
            assert 28_000 <= r["emp_salary"] < rows[r["boss_id"]]["emp_salary"]
    assert rows[101]["boss_id"] is None and rows[102]["boss_id"] is None
    again = synth.gen_employees(truck.repartition(3), per_truck=25, extra=2, seed=7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, emp.collect()))


def test_generated_orders_use_distinct_items_of_the_home_truck(spark):
    truck = frame(spark, "truck", [(1, "A", "x", None), (2, "B", "x", None)])
    patrons = synth.gen_customers(truck, 50, seed=3)
    assert patrons.where(F.col("loyalty_number").isNotNull()).count() > 20
    items = frame(spark, "menu_item", [(1, "a", M("2.25"), 1, 1), (2, "b", M("1.00"), 1, 1),
                                       (3, "c", M("3.00"), 1, 2)])
    orders, lines = synth.gen_orders(patrons, items, 200, seed=3)
    line_rows = lines.collect()
    pairs = [(r["order_id"], r["menu_item_id"]) for r in line_rows]
    assert len(pairs) == len(set(pairs))
    per_order = {}
    for r in line_rows:
        per_order.setdefault(r["order_id"], []).append(r["menu_item_id"])
        assert 1 <= r["quantity"] <= 3
    home = {r["customer_id"]: r["truck_id"] for r in patrons.collect()}
    item_truck = {1: 1, 2: 1, 3: 2}
    for o in orders.collect():
        chosen = per_order.get(o["order_id"], [])
        assert 1 <= len(chosen) <= (2 if home[o["customer_id"]] == 1 else 1)
        assert all(item_truck[i] == home[o["customer_id"]] for i in chosen)
    audit = derive.points_audit(bundle(spark, food_order=[], menu_item=[]).replace(
        food_order=orders, order_has_menu_item=lines, menu_item=items))
    assert audit.count() == 0
    stock = synth.gen_inventory(items, 100, seed=3).collect()
    assert all(3 <= (r["expiration_date"] - r["date_purchased"]).days <= 60 for r in stock)
    assert all(item_truck[r["menu_item_id"]] == r["truck_id"] for r in stock)


def test_generated_data_set_passes_the_quality_gate(spark):
    t = synth.generate_tables(synth.gen_trucks(spark, 4), seed=11)
    report = quality.quality_gate(t.by_name())
    assert {r["status"] for r in report.collect()} == {"OK"}
    assert t.truck.where(F.col("owner_id").isNull()).count() == 0
    ids = sorted(r["menu_item_id"] for r in t.menu_item.collect())
    assert ids == list(range(1, len(ids) + 1))
    assert sorted(r["owner_id"] for r in t.truck.collect()) == [1, 26, 51, 76]


def test_prefix_max_matches_brute_force(spark):
    from fleetbite.functions.ranking import prefix_before
    import random
    rng = random.Random(3)
    rows = [(k, rng.choice([None, rng.randint(0, 1000)])) for k in range(1, 400)] + [(None, 5), (7, 2000)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {(r["k"], r["v"]): r["p"] for r in prefix_before(df, "k", "p", "v", how="max").collect()}
    for k, v in rows:
        vals = [w for kk, w in rows if kk is not None and k is not None and kk < k and w is not None]
        assert got[(k, v)] == (max(vals) if vals else None)
