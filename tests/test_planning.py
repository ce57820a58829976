"""Purchase plans, pay below each boss, frequent baskets and breaks in sales against plain
computations on small tables made up for the tests."""

import random
from collections import Counter, defaultdict
from datetime import date as D
from datetime import timedelta
from decimal import Decimal as M
from itertools import combinations

import numpy as np
import pytest

from fleetbite.operators import breaks, sales, staff
from fleetbite.operators.forecast import demand_forecast
from fleetbite.operators.purchasing import purchase_plan
from fleetbite.schema import load_tables
from tests.conftest import bundle, data_dir


def order(i, day):
    return (i, day, "12:00:00", "Pickup", 1, 1)


def test_purchase_plan_equals_serving_day_by_day(spark):
    draw, as_of = random.Random(5), D(2025, 12, 28)
    menu = [(i, "x", M("1.00"), 1, 1 + i % 2) for i in range(1, 31)]
    orders = [order(i, as_of - timedelta(days=draw.randrange(90))) for i in range(400)] + [order(400, D(2025, 12, 30))]
    lines = [(i, draw.randint(1, 31), draw.randint(1, 9)) for i in range(401) for _ in range(3)]
    lots, counts = [], []
    for i in range(300):
        dish = draw.randint(1, 30)
        truck = 1 + dish % 2 if draw.random() < 0.9 else 7
        expires = None if draw.random() < 0.1 else as_of + timedelta(days=draw.randint(-3, 40))
        lots.append((i, "x", None, expires, truck, dish))
        counts.append((2 * i, i, D(2025, 12, 1), 99))
        counts.append((2 * i + 1, i, D(2025, 12, 20), draw.choice([-4, 0, 1, 3, 8])))
    t = bundle(spark, menu_item=menu, food_order=orders + orders[:9], order_has_menu_item=lines + lines[:9],
               inventory=lots + lots[:9])
    counted = spark.createDataFrame(counts + counts[:9], "count_id long, item_id long, count_date date, servings int")
    got = {(r["menu_item_id"], r["week_start"]): r for r in purchase_plan(t, counted, "2025-12-28").collect()}
    units = {(r["menu_item_id"], r["week_start"]): r["forecast_units"]
             for r in demand_forecast(t, 4, "2025-12-28").collect() if r["menu_item_id"] <= 30}
    assert set(got) == set(units) and min(w for _, w in units) == D(2025, 12, 29)
    left = {i: max(0, counts[2 * i + 1][3]) for i in range(300)}
    for (dish, week), expected in sorted(units.items()):
        usable = sorted((lot[3] or D.max, lot[0]) for lot in lots if lot[5] == dish and lot[4] == 1 + dish % 2
                        and (lot[3] is None or lot[3] >= as_of))
        served = 0.0
        for day in (week + timedelta(days=i) for i in range(7)):
            wanted = expected / 7
            for last, lot in usable:
                if last >= day:
                    taken = min(wanted, left[lot])
                    left[lot] -= taken
                    wanted -= taken
                    served += taken
        row = got[dish, week]
        assert row["truck_id"] == 1 + dish % 2 and row["forecast_units"] == pytest.approx(expected)
        assert row["from_stock"] == pytest.approx(served, abs=1e-4)
        assert row["to_buy"] == pytest.approx(expected - served, abs=1e-4)


def test_pay_below_equals_a_walk_up_from_everyone(spark):
    draw = random.Random(3)
    boss = {i: draw.choice([None, 999, *range(1, i)]) if i > 1 else None for i in range(1, 60)}
    boss |= {i: i - 1 for i in range(60, 90)} | {90: 91, 91: 92, 92: 90, 93: 91, 94: 93, 95: 95}
    pay = {i: None if i % 9 == 0 else 100 * i for i in boss}
    people, total, cycle = Counter(), Counter(), set()
    for i in boss:
        seen, at = {i}, boss[i]
        while at in boss and at not in seen:
            seen.add(at)
            people[at] += 1
            total[at] += pay[i] or 0
            at = boss[at]
        if at == i:
            cycle.add(i)
    staffed = [(i, "a", "b", None, None, pay[i], "Cook", 1, boss[i]) for i in boss]
    got = staff.subtree_payroll(bundle(spark, employee=staffed + staffed[:3])).collect()
    assert cycle == {90, 91, 92, 95}
    assert sorted(map(tuple, got)) == [
        (i, None, None, True) if i in cycle else (i, people[i], total[i], False) for i in sorted(boss)]
    assert staff.subtree_payroll(bundle(spark)).count() == 0


def test_frequent_baskets_equal_counting_every_set(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    baskets, counts = defaultdict(set), Counter()
    for r in t.order_has_menu_item.where("order_id is not null and menu_item_id is not null").collect():
        baskets[r["order_id"]].add(r["menu_item_id"])
    for items in baskets.values():
        for size in range(3, len(items) + 1):
            counts.update(combinations(sorted(items), size))
    got = {tuple(r["items"]): r["order_count"] for r in sales.frequent_baskets(t, min_orders=2).collect()}
    assert got and got == {items: n for items, n in counts.items() if n >= 2}
    assert sales.frequent_baskets(bundle(spark)).count() == 0


def test_cuts_are_the_cheapest_of_all_divisions():
    draw = np.random.default_rng(1)
    for _ in range(20):
        values, price = draw.integers(0, 9, 11).astype(float), float(draw.integers(1, 40))
        options = [cuts for k in range(5) for cuts in combinations(range(1, 11), k)
                   if min(np.diff([0, *cuts, 11])) >= 2]
        cost = {cuts: sum(((p - p.mean()) ** 2).sum() for p in np.split(values, cuts)) + price * len(cuts)
                for cuts in options}
        assert cost[tuple(breaks.best_cuts(values, 2, price))] == pytest.approx(min(cost.values()))


def test_planted_changes_of_sales_are_found(spark):
    start = D(2024, 1, 1)
    levels = [10] * 60 + [25] * 45 + [4] * 80
    orders = [order(i, start + timedelta(days=i)) for i in range(len(levels))]
    lines = [(i, 1, n + i * 7 % 3) for i, n in enumerate(levels)] + [(i, 2, 5 + i * 5 % 4) for i in range(len(levels))]
    t = bundle(spark, menu_item=[(1, "a", M("1.00"), 1, 1), (2, "b", M("1.00"), 1, 2)],
               food_order=orders + orders[:5], order_has_menu_item=lines + lines[:5])
    found = sorted(map(tuple, breaks.sales_breaks(t).collect()))
    assert [(r[0], r[1]) for r in found] == [(1, start + timedelta(days=60)), (1, start + timedelta(days=105))]
    assert found[0][2:] == pytest.approx((11, 26)) and found[1][3] == pytest.approx(5, abs=0.1)
    assert breaks.sales_breaks(bundle(spark)).count() == 0
