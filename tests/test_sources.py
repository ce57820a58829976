"""Header CSV round trips and order-feed typing rules. Feed values are made up for the test,
including deliberately malformed ones."""

from datetime import date as D
from decimal import Decimal as M

from pyspark.sql import functions as F

from fleetbite.schema import INVENTORY, ORDER_FEED, TABLES
from fleetbite.sources import csv_files, feed
from tests.conftest import frame


def test_csv_load_binds_by_header_and_reads_empty_as_null(spark, scratch):
    folder = f"{scratch}/in"
    import os
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as fh:
        fh.write('extra,points,order_id,batch_id,order_date,order_time,order_type,customer_id\n')
        fh.write('zz,12,7,1,2025-01-01,12:00:00," say ""hi"", ok",\n')
        fh.write('zz,,8,1,2025-01-01,12:00:00,"",5\n')
    got = csv_files.csv_load(spark, folder, ORDER_FEED.column_names).orderBy("order_id").collect()
    assert got[0]["order_type"] == ' say "hi", ok' and got[0]["customer_id"] is None
    assert got[0]["points"] == "12" and got[0]["batch_id"] == "1"
    assert got[1]["points"] is None and got[1]["order_type"] is None


def test_csv_export_then_load_gives_the_table_back(spark, scratch):
    rows = [(1, "Crêpe, \"sweet\"", D(2025, 1, 1), D(2025, 1, 9), 1, None),
            (2, "  padded  ", None, D(2025, 2, 1), None, 3),
            (2, "  padded  ", None, D(2025, 2, 1), None, 3),
            (3, "", D(2025, 3, 1), None, 2, 4),
            (4, "two\nlines", D(2025, 3, 1), None, 2, 4)]
    df = frame(spark, "inventory", rows)
    csv_files.csv_export(df, scratch, INVENTORY.column_names)
    back = csv_files.type_columns(csv_files.csv_load(spark, scratch, INVENTORY.column_names), INVENTORY)
    expect = df.withColumn("item_name", F.nullif("item_name", F.lit("")))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, expect.collect()), key=str)
    lines = {r["line"] for r in csv_files.read_lines(spark, scratch, ",".join(INVENTORY.column_names)).collect()}
    assert '1,"Crêpe, ""sweet""",2025-01-01,2025-01-09,1,' in lines
    assert "2,  padded  ,,2025-02-01,,3" in lines
    assert "3,,2025-03-01,,2,4" in lines


def test_every_table_round_trips_through_staging_csv(spark, scratch):
    rows = {
        "truck": [(1, "One ", "Tacos", None)],
        "employee": [(1, "F", "L", D(1990, 1, 1), None, 100, "Owner", 1, None)],
        "patron": [(1, "A", "X", "LP00001", None)],
        "menu_item": [(1, "Taco", M("12.25"), None, 1)],
        "food_order": [(1, D(2025, 1, 1), "12:00:00", "Pickup", 20, 1)],
        "order_has_menu_item": [(1, 1, 3)],
        "inventory": [(1, "flour", D(2025, 1, 1), D(2025, 1, 9), 1, 1)],
    }
    for name, spec in TABLES.items():
        df = frame(spark, name, rows[name])
        csv_files.csv_export(df, f"{scratch}/{name}", spec.column_names)
        back = csv_files.type_columns(csv_files.csv_load(spark, f"{scratch}/{name}", spec.column_names), spec)
        assert back.schema == df.schema
        assert back.collect() == df.collect()


FEED = [
    (1, "1", "2025-01-01", "12:00:00", "Pickup", "10", "5"),
    (1, " 2 ", "2025-02-30", "24:10:00", "x" * 41, "1e3", "x12"),
    (1, "", "", "", "", "", ""),
    (2, "3", "2025", "7:5", "Dine-In", "12.5", " -4"),
    (2, "99999999999999999999", "11/23/2025", "23:59:59", "é" * 40, "abc", "7"),
    (2, "4", "2024-02-29", "00:00:00", "Delivery", "-5", "8"),
    (2, "4", "2024-02-29", "00:00:00", "Delivery", "-5", "8"),
    (3, "5", "2025-01-01", "12:00:00", "Pickup", "3000000000", "9"),
]


def test_feed_rows_split_into_accepted_and_rejected(spark):
    raw = frame(spark, "order_feed", FEED)
    ok = feed.conform_feed(raw)
    bad = feed.reject_feed(raw)
    assert ok.count() + bad.count() == len(FEED)
    accepted = sorted((r["order_id"], r["points"], r["customer_id"]) for r in ok.collect()
                      if r["order_id"] is not None)
    assert accepted == [(1, 10, 5), (4, -5, 8), (4, -5, 8)]
    empty = [r for r in ok.collect() if r["order_id"] is None]
    assert len(empty) == 1 and empty[0]["order_type"] is None
    failed = sorted((r["order_id"], tuple(r["failed_columns"])) for r in bad.collect())
    assert failed == [
        (" 2 ", ("order_date", "order_time", "order_type", "points", "customer_id")),
        ("3", ("order_date", "order_time", "points")),
        ("5", ("points",)),
        ("99999999999999999999", ("order_id", "order_date", "points")),
    ]


def test_conform_table_checks_types_lengths_and_default(spark):
    from fleetbite.schema import EMPLOYEE, MENU_ITEM, ORDER_LINE
    from fleetbite.sources.conform import conform_table

    # Made-up raw rows with deliberately bad values.
    raw = spark.createDataFrame(
        [("1", "A" * 41, "L", "1990-01-01", "", "100", "Cook", "1", ""),
         ("2", "Ann", "Lee", "2025", "", "x", "Cook", "1", "1"),
         ("3", "Bo", "Ng", "1991-02-28", "2020-01-01", " 90 ", "", "1", "1")],
        ", ".join(f"{c} string" for c in EMPLOYEE.column_names))
    ok, bad = conform_table(raw, EMPLOYEE)
    assert [(r["employee_id"], r["emp_salary"], r["role"]) for r in ok.collect()] == [(3, 90, None)]
    assert sorted((r["employee_id"], tuple(r["failed_columns"])) for r in bad.collect()) == [
        ("1", ("emp_fn",)), ("2", ("emp_dob", "emp_salary"))]

    prices = spark.createDataFrame([("1", "Taco", "12345.67", "1", "1"), ("2", "Bun", "2.25", "", "1"),
                                    ("3", "Pie", "2.255", "", "1")],
                                   ", ".join(f"{c} string" for c in MENU_ITEM.column_names))
    ok, bad = conform_table(prices, MENU_ITEM)
    assert [(r["menu_item_id"], str(r["price"])) for r in ok.collect()] == [(2, "2.25")]
    assert sorted(r["menu_item_id"] for r in bad.collect()) == ["1", "3"]

    lines = spark.createDataFrame([("1", "2"), ("1", "3")], "order_id string, menu_item_id string")
    ok, _ = conform_table(lines, ORDER_LINE)
    assert {r["quantity"] for r in ok.collect()} == {1}
    present = spark.createDataFrame([("1", "2", "")], "order_id string, menu_item_id string, quantity string")
    ok, _ = conform_table(present, ORDER_LINE)
    assert ok.collect()[0]["quantity"] is None


def test_headers_are_found_without_sorting_the_lines(spark, scratch):
    spark.range(3000).selectExpr("id a", "id b").repartition(3).write.option("header", True).csv(f"{scratch}/in")
    spark.range(10).selectExpr("id b", "id a").coalesce(1).write.mode("append").option("header", True).csv(f"{scratch}/in")
    first = csv_files.first_lines(spark, f"{scratch}/in")
    assert sorted(r["header"] for r in first.collect()) == ["a,b"] * 3 + ["b,a"]
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
