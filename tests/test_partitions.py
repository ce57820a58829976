"""Orders and their lines are dealt to partitions by number, however well they compress."""

from pyspark.sql import functions as F

from fleetbite.functions import partitions
from fleetbite.operators import quality, sales, stock
from fleetbite.schema import Tables
from tests.conftest import bundle


def largest(df) -> int:
    return df.groupBy(F.spark_partition_id().alias("part")).count().agg(F.max("count")).first()[0]


def test_no_partition_of_orders_or_lines_grows_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_A_TASK", 500)
    orders = spark.range(40_000).select(F.col("id").alias("order_id"), F.lit(1).alias("points"))
    lines = orders.select("order_id", F.lit(7).alias("menu_item_id"), F.lit(2).alias("quantity"))
    t = Tables(*[None] * 4, food_order=orders, order_has_menu_item=lines, inventory=None)
    for rows in (sales.distinct_lines(t), sales.distinct_orders(t, "points")):
        assert rows.count() == 40_000
        assert largest(rows) < 1_000


def test_no_partition_of_baskets_grows_with_the_orders(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_A_TASK", 500)
    orders = spark.range(40_000).select(F.col("id").alias("order_id"))
    lines = orders.select("order_id", F.explode(F.array(*[F.lit(i) for i in (1, 2, 3)])).alias("menu_item_id"))
    t = Tables(*[None] * 4, food_order=orders, order_has_menu_item=lines, inventory=None)
    baskets = sales.full_baskets(t, 3)
    assert baskets.count() == 40_000
    assert largest(baskets) < 1_000


def test_no_partition_of_checked_keys_grows_with_the_tables(spark, monkeypatch):
    dealt, deal = [], partitions.deal
    monkeypatch.setattr(partitions, "ROWS_A_TASK", 500)
    monkeypatch.setattr(partitions, "deal", lambda *args: dealt.append(deal(*args)) or dealt[-1])
    empty = bundle(spark)
    orders = spark.range(10_000).selectExpr("id order_id", "current_date() order_date", "'' order_time", "'' order_type",
                                            "1 points", "id customer_id")
    lines = spark.range(10_010).selectExpr("nullif(id, 7) order_id", "1L menu_item_id", "2 quantity")
    again = lines.where("order_id < 5 or order_id is null")
    t = empty.replace(food_order=orders, order_has_menu_item=lines.unionByName(again))
    found = {(r["check_type"], r["target"]): r["violations"] for r in quality.key_violations(t.by_name()).collect()}
    assert found["composite_key", "order_id,menu_item_id"] == 6
    assert found["primary_key", "order_id"] == 0
    assert found["foreign_key", "order_id->food_order.order_id"] == 10
    assert found["foreign_key", "customer_id->patron.customer_id"] == 10_000
    assert {rows.columns[0] for rows in dealt} == {"order_id"}
    assert max(map(largest, dealt)) < 1_000


def test_no_partition_of_lots_grows_with_the_stock(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_A_TASK", 500)
    lots = spark.range(10_000).selectExpr("id item_id", "'rice' item_name", "current_date() date_purchased",
                                          "null::date expiration_date", "1L truck_id", "1L menu_item_id")
    counts = lots.selectExpr("item_id count_id", "item_id", "current_date() count_date", "3 servings")
    on_hand = stock.lots_on_hand(bundle(spark).replace(inventory=lots), counts)
    assert on_hand.count() == 10_000
    assert largest(on_hand) < 1_000
