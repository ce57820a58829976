"""Physical plans: no Cartesian products or Python evaluation in any report, and date
filters reach the Parquet scan."""

import contextlib
import io
import os

import pytest

from fleetbite import jobs
from fleetbite.plans import clean_load
from fleetbite.schema import TABLES
from tests.conftest import bundle, data_dir

REPORTS = [
    "revenue_by_truck", "head_of_truck", "non_loyalty_orders", "item_popularity",
    "most_regular_customers", "most_regular_customers_per_truck", "unsold_items_in_month",
    "customers_only_matching", "expiring_within_month", "expiring_within_days",
    "paid_more_than_boss", "largest_menu", "top_points_orders", "top_items_per_truck",
    "loyalty_enrollment", "revenue_by_item_truck", "revenue_by_truck_month",
    "daily_orders_by_truck", "order_type_mix", "hourly_order_profile",
    "basket_size_distribution", "cross_truck_purchases", "item_pairs", "monthly_item_rank",
    "menu_price_stats", "truck_scorecard", "customer_order_summary", "repeat_customer_rate",
    "loyalty_number_audit", "patron_duplicates", "payroll_by_truck", "span_of_control",
    "assign_owners", "owner_consistency", "expired_stock", "inventory_shelf_life",
    "stock_truck_mismatch", "order_points", "points_audit", "dedup_order_lines",
    "truck_name_groups", "dq_row_counts", "dq_null_rates", "dq_foreign_keys",
    "dq_primary_keys", "dq_composite_keys", "dq_orphan_rows", "dq_duplicate_keys",
    "dq_string_lengths", "dq_value_rules", "approx_distinct_customers",
    "approx_order_total_quantiles", "approx_top_items", "weekly_demand_trend",
    "schema_conform", "late_feed_rows",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    path = data_dir("sf0.01")
    if not os.path.exists(os.path.join(path, "truck.parquet")):
        pytest.skip("no tables")
    return path


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_cartesian_product_or_python(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    for word in FORBIDDEN:
        assert word not in text, f"{name}: {word}"


@pytest.mark.parametrize("name", ["unsold_items_in_month", "expiring_within_month",
                                  "expiring_within_days", "most_regular_customers"])
def test_date_filter_reaches_the_scan(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("_date" in line and ("GreaterThanOrEqual" in line or "LessThan" in line)
               for line in pushed), pushed


def test_projection_reads_only_needed_columns(spark, folder):
    text = plan(jobs.item_popularity(spark, folder))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert any(line.strip() == "ReadSchema: struct<menu_item_id:bigint,quantity:int>" for line in schemas)


def _single_partition_windows(df) -> list[str]:
    """Window operators fed by a single-partition exchange (a window without PARTITION BY)."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Window [" in line and any("Exchange SinglePartition" in x for x in lines[i + 1:i + 4]):
            found.append(line.strip()[:120])
    return found


@pytest.mark.parametrize("name", REPORTS + ["customer_rfm", "customer_segments", "top_items_per_truck"])
def test_every_window_is_partitioned(spark, folder, name):
    assert _single_partition_windows(getattr(jobs, name)(spark, folder)) == []


def test_the_window_check_sees_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert len(_single_partition_windows(df)) == 1


def test_clean_load_leaves_orders_where_they_are_to_check_their_customers(spark):
    t = bundle(spark, food_order=[(1, None, "12:00:00", None, 5, 7)])
    patrons = t.patron.selectExpr("customer_id", "true as kept")
    text = plan(clean_load._judged(t.food_order, TABLES["food_order"], {"patron": patrons}))
    assert "hashpartitioning(order_id#" in text
    assert "hashpartitioning(customer_id#" not in text
