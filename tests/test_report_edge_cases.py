"""Small hand-written tables for the traps of each report: ties, nulls, repeated rows,
shared names, calendar months and rounding. All names and values are made up."""

from datetime import date as D
from decimal import Decimal as M

import pytest

from fleetbite.operators import customers, sales, staff
from tests.conftest import bundle


def rows(df, *cols):
    return sorted(tuple(r[c] for c in (cols or df.columns)) for r in df.collect())


def emp(i, truck, boss, salary=1000, role="Cook"):
    return (i, "F", "L", None, None, salary, role, truck, boss)


def _cross_truck_sale(spark):
    return bundle(
        spark,
        truck=[(1, "One", "A", None), (2, "Two", "B", None)],
        patron=[(1, "A", "X", "LP1", 1)],
        menu_item=[(20, "Item", M("2.50"), 100, 2)],
        food_order=[(10, D(2025, 1, 1), "12:00:00", None, 1, 1),
                    (11, D(2025, 1, 2), "12:00:00", None, 1, 1)],
        order_has_menu_item=[(10, 20, 2), (10, 20, 2)],
    )


def test_reporting_chain_follows_bosses_and_flags_breaks_and_cycles(spark):
    t = bundle(spark, employee=[emp(1, 1, None), emp(2, 1, 1), emp(3, 1, 2), emp(4, 1, 3),
                                emp(5, 1, 99), emp(6, 1, 5), emp(7, 1, 8), emp(8, 1, 7),
                                emp(9, 1, 7)])
    got = {r["employee_id"]: (r["top_id"], r["depth"], r["broken"])
           for r in staff.reporting_chain(t).collect()}
    assert got == {1: (1, 0, False), 2: (1, 1, False), 3: (1, 2, False), 4: (1, 3, False),
                   5: (5, 0, True), 6: (5, 1, True), 7: (None, None, True), 8: (None, None, True),
                   9: (None, None, True)}


def test_reporting_chain_handles_long_chains(spark):
    n = 300
    t = bundle(spark, employee=[emp(1, 1, None)] + [emp(i, 1, i - 1) for i in range(2, n + 1)])
    got = {r["employee_id"]: (r["top_id"], r["depth"]) for r in staff.reporting_chain(t).collect()}
    assert got == {i: (1, i - 1) for i in range(1, n + 1)}


def test_rfm_scores_share_ties(spark):
    orders = []
    for c, n in [(1, 1), (2, 1), (3, 2), (4, 3), (5, 5)]:
        orders += [(c * 100 + k, D(2025, 12, c), "12:00:00", None, 1, c) for k in range(n)]
    t = bundle(spark, patron=[(c, "A", "X", None, 1) for c in range(1, 7)], food_order=orders)
    got = {r["customer_id"]: (r["frequency"], r["f_score"], r["recency_days"], r["r_score"])
           for r in customers.customer_rfm(t, "2025-12-31").collect()}
    assert got[1][1] == got[2][1] == 1 and got[3][1] == 3 and got[4][1] == 4 and got[5][1] == 5
    assert got[5][3] == 5 and got[1][3] == 1
    assert 6 not in got


def test_patron_duplicates_fold_case_and_spaces(spark):
    t = bundle(spark, patron=[(1, " Ana ", "Lee", None, 1), (2, "ana", "  LEE", None, 1),
                              (3, "Ana", "Lee", None, 2), (4, None, "Lee", None, 1)])
    assert rows(customers.patron_duplicates(t)) == [("ana lee", 1, [1, 2])]


def test_item_pairs_split_large_baskets_without_changing_counts(spark):
    import itertools
    lines = [(1, i, 1) for i in range(1, 151)]
    lines += [(o, i, 1) for o in range(2, 12) for i in (3, 5, 7 + o % 3)]
    lines += [(20, 3, 1), (20, 3, 2), (20, None, 1), (None, 3, 1), (None, 5, 1)]
    t = bundle(spark, order_has_menu_item=lines)
    baskets = {}
    for o, i, _ in lines:
        if i is not None and o is not None:
            baskets.setdefault(o, set()).add(i)
    want = {}
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    want = {k: v for k, v in want.items() if v >= 5}
    got = {(r["item_a"], r["item_b"]): r["order_count"] for r in sales.item_pairs(t, 5).collect()}
    assert got == want
