"""Quality rules on hand-written tables with injected defects: each defect must be counted.
All rows are made up for the tests."""

from datetime import date as D
from decimal import Decimal as M

import pytest

from fleetbite.operators import quality
from tests.conftest import bundle, frame


def by_target(df):
    return {(r["table_name"], r["target"]): (r["total_rows"], r["violations"], r["status"])
            for r in df.collect()}


def clean(spark):
    return bundle(
        spark,
        truck=[(1, "One", "Tacos", 1)],
        employee=[(1, "F", "L", None, None, 100, "Owner", 1, None)],
        patron=[(1, "A", "X", "LP1", 1)],
        menu_item=[(1, "Taco", M("2.00"), 100, 1)],
        food_order=[(1, D(2025, 1, 1), "12:00:00", "Pickup", 20, 1)],
        order_has_menu_item=[(1, 1, 1)],
        inventory=[(1, "flour", D(2025, 1, 1), D(2025, 1, 9), 1, 1)],
    )


def test_clean_tables_pass_all_38_rules(spark):
    report = quality.quality_gate(clean(spark).by_name())
    got = report.collect()
    assert len(got) == 38
    assert {r["status"] for r in got} == {"OK"}


def test_empty_table_fails_row_count_and_skips_null_check(spark):
    t = clean(spark).replace(patron=frame(spark, "patron", []))
    counts = by_target(quality.dq_row_counts(t.by_name()))
    assert counts[("patron", None)] == (0, 1, "FAIL")
    nulls = by_target(quality.dq_null_rates(t.by_name()))
    assert nulls[("patron", "customer_fn")] == (0, None, "SKIP")
    msg = [r["message"] for r in quality.dq_row_counts(t.by_name()).collect() if r["table_name"] == "patron"]
    assert "empty" in msg[0]


def test_row_count_bounds_are_inclusive(spark):
    t = clean(spark).by_name()
    got = by_target(quality.dq_row_counts(t, {"truck": (1, 1), "employee": (2, 5)}))
    assert got[("truck", None)][1] == 0 and got[("employee", None)][1] == 1


def test_foreign_keys_count_orphan_rows_and_ignore_null_keys(spark):
    t = clean(spark).replace(
        employee=frame(spark, "employee", [(1, "F", "L", None, None, 1, "Owner", 1, None),
                                           (2, "F", "L", None, None, 1, "Cook", 9, 1),
                                           (3, "F", "L", None, None, 1, "Cook", 9, None),
                                           (4, "F", "L", None, None, 1, "Cook", None, 77)]),
        truck=frame(spark, "truck", [(1, "One", "Tacos", 5), (None, "Null", "X", None)]),
    )
    got = by_target(quality.dq_foreign_keys(t.by_name()))
    assert got[("employee", "truck_id->truck.truck_id")] == (4, 2, "FAIL")
    assert got[("employee", "boss_id->employee.employee_id")] == (4, 1, "FAIL")
    assert got[("truck", "owner_id->employee.employee_id")] == (2, 1, "FAIL")
    orphans = {(r["fk"], r["orphan_key"]): r["child_rows"]
               for r in quality.dq_orphan_rows(t.by_name()).collect()}
    assert orphans[("employee.truck_id->truck.truck_id", 9)] == 2


def test_primary_key_counts_nulls_and_repeats_as_surplus(spark):
    t = clean(spark).replace(patron=frame(spark, "patron", [
        (1, "A", "X", None, 1), (1, "A", "X", None, 1), (None, "B", "Y", None, 1)]))
    got = by_target(quality.dq_primary_keys(t.by_name()))
    assert got[("patron", "customer_id")] == (3, 2, "FAIL")


def test_composite_key_treats_nulls_as_equal(spark):
    t = clean(spark).replace(order_has_menu_item=frame(spark, "order_has_menu_item", [
        (1, None, 1), (1, None, 1), (1, 2, 1), (1, 2, 3)]))
    got = by_target(quality.dq_composite_keys(t.by_name()))
    assert got[("order_has_menu_item", "order_id,menu_item_id")] == (4, 2, "FAIL")


def test_gate_reports_every_failure_before_raising(spark):
    t = clean(spark).replace(
        patron=frame(spark, "patron", [(1, None, "X", None, 1), (1, None, "X", None, 7)]),
        order_has_menu_item=frame(spark, "order_has_menu_item", [(1, 1, 1), (1, 1, 1), (5, 1, 1)]))
    with pytest.raises(quality.QualityGateFailed) as err:
        quality.quality_gate(t.by_name())
    failed = {(r["check_type"], r["table_name"], r["target"]) for r in err.value.failed}
    assert failed == {
        ("null_rate", "patron", "customer_fn"),
        ("primary_key", "patron", "customer_id"),
        ("foreign_key", "patron", "truck_id->truck.truck_id"),
        ("foreign_key", "order_has_menu_item", "order_id->food_order.order_id"),
        ("composite_key", "order_has_menu_item", "order_id,menu_item_id"),
    }
    assert err.value.report.count() == 38


def test_duplicate_keys_tell_exact_repeats_from_conflicts(spark):
    t = clean(spark).replace(
        patron=frame(spark, "patron", [(1, "A", "X", None, 1), (1, "A", "X", None, 1),
                                       (2, "B", "Y", None, 1), (2, "B", "Y", "LP2", 1)]),
        order_has_menu_item=frame(spark, "order_has_menu_item", [(1, 1, 1), (1, 1, 2), (None, 1, 1),
                                                                 (None, 1, 1)]))
    got = {(r["table_name"], r["key_value"]): (r["occurrences"], r["distinct_rows"])
           for r in quality.dq_duplicate_keys(t.by_name()).collect()}
    assert got == {("patron", "1"): (2, 1), ("patron", "2"): (2, 2),
                   ("order_has_menu_item", "1,1"): (2, 2)}


def test_string_lengths_count_code_points(spark):
    t = clean(spark).replace(truck=frame(spark, "truck", [
        (1, "é" * 40, "Tacos", 1), (2, "x" * 41, None, 1)]))
    got = {(r["table_name"], r["column_name"]): (r["over_length"], r["longest"])
           for r in quality.dq_string_lengths(t.by_name()).collect()}
    assert got[("truck", "restaurant_name")] == (1, 41)
    assert got[("truck", "food_type")] == (0, 5)


def test_value_rules_skip_nulls(spark):
    t = clean(spark).replace(
        order_has_menu_item=frame(spark, "order_has_menu_item", [(1, 1, 0), (1, 2, -1), (1, 3, None), (1, 4, 2)]),
        food_order=frame(spark, "food_order", [(1, D(2025, 1, 1), "24:10:00", None, -5, 1),
                                               (2, D(2025, 1, 1), None, None, None, 1),
                                               (3, D(2025, 1, 1), "7:5", None, 0, 1)]),
        inventory=frame(spark, "inventory", [(1, "a", D(2025, 1, 2), D(2025, 1, 1), 1, 1),
                                             (2, "a", None, D(2025, 1, 1), 1, 1)]))
    got = {r["rule"]: (r["checked"], r["violations"]) for r in quality.dq_value_rules(t.by_name()).collect()}
    assert got == {"quantity_positive": (3, 2), "points_not_negative": (2, 1),
                   "time_valid": (2, 2), "expiry_after_purchase": (1, 1)}
