"""Runnable jobs: one function per report or pipeline step, taking a session and the folder
that holds the tables as `<name>.parquet`, and returning the result DataFrame.

Report parameters (names, patterns, report dates) are keyword arguments; their defaults
are the values the standard reports use. Jobs that write (exports, the warehouse, streams)
put their output in a new folder under the shared `spark.checkpoint.dir` unless given one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from fleetbite.operators import (breaks, customers, derive, drawdown, forecast, purchasing, quality,
                                 reports, sales, scorecard, sketches, staff, stock, synth)
from fleetbite.plans import clean_load, feed_merge, running_revenue, warehouse
from fleetbite.schema import INVENTORY, TABLES, load_tables, missing_inputs, read_table
from fleetbite.session import scratch_path
from fleetbite.sources import csv_files, feed
from fleetbite.streaming import feed_stream


def _t(spark: SparkSession, path: str):
    return load_tables(spark, path)


# Reports on the seven tables.

def head_of_truck(spark, path, name="Casa Comal"):
    return reports.head_of_truck(_t(spark, path), name)


def non_loyalty_orders(spark, path):
    return reports.non_loyalty_orders(_t(spark, path))


def item_popularity(spark, path):
    return reports.item_popularity(_t(spark, path))


def most_regular_customers(spark, path, since="2023-01-01", as_of="2025-12-31"):
    return reports.most_regular_customers(_t(spark, path), since, as_of)


def most_regular_customers_per_truck(spark, path, since="2023-01-01", as_of="2025-12-31"):
    return reports.most_regular_customers_per_truck(_t(spark, path), since, as_of)


def unsold_items_in_month(spark, path, as_of="2025-06-15"):
    return reports.unsold_items_in_month(_t(spark, path), as_of)


def customers_only_matching(spark, path, name="Sugar Ring Donuts", pattern="donut|doughnut"):
    return reports.customers_only_matching(_t(spark, path), name, pattern)


def expiring_within_month(spark, path, as_of="2025-01-31"):
    return reports.expiring_within_month(_t(spark, path), as_of)


def expiring_within_days(spark, path, as_of="2025-01-31", days=30):
    return reports.expiring_within_days(_t(spark, path), as_of, days)


def paid_more_than_boss(spark, path):
    return reports.paid_more_than_boss(_t(spark, path))


def largest_menu(spark, path):
    return reports.largest_menu(_t(spark, path))


def top_points_orders(spark, path):
    return reports.top_points_orders(_t(spark, path))


def revenue_by_truck(spark, path):
    return reports.revenue_by_truck(_t(spark, path))


def top_items_per_truck(spark, path, k=3):
    return reports.top_items_per_truck(_t(spark, path), k)


def loyalty_enrollment(spark, path):
    return reports.loyalty_enrollment(_t(spark, path))


# Sales.

def revenue_by_item_truck(spark, path):
    return sales.revenue_by_item_truck(_t(spark, path))


def revenue_by_truck_month(spark, path):
    return sales.revenue_by_truck_month(_t(spark, path))


def daily_orders_by_truck(spark, path):
    return sales.daily_orders_by_truck(_t(spark, path))


def order_type_mix(spark, path):
    return sales.order_type_mix(_t(spark, path))


def hourly_order_profile(spark, path):
    return sales.hourly_order_profile(_t(spark, path))


def basket_size_distribution(spark, path):
    return sales.basket_size_distribution(_t(spark, path))


def cross_truck_purchases(spark, path):
    return sales.cross_truck_purchases(_t(spark, path))


def item_pairs(spark, path, min_orders=5):
    return sales.item_pairs(_t(spark, path), min_orders)


def frequent_baskets(spark, path, min_orders=5, min_items=3):
    return sales.frequent_baskets(_t(spark, path), min_orders, min_items)


def item_pair_affinity(spark, path, min_orders=5):
    return sales.item_pair_affinity(_t(spark, path), min_orders)


def monthly_item_rank(spark, path, top=3):
    return sales.monthly_item_rank(_t(spark, path), top)


def menu_price_stats(spark, path):
    return sales.menu_price_stats(_t(spark, path))


def truck_scorecard(spark, path):
    return scorecard.truck_scorecard(_t(spark, path))


# Customers.

def customer_order_summary(spark, path):
    return customers.customer_order_summary(_t(spark, path))


def customer_rfm(spark, path, as_of="2025-12-31"):
    return customers.customer_rfm(_t(spark, path), as_of)


def customer_segments(spark, path, as_of="2025-12-31"):
    return customers.customer_segments(_t(spark, path), as_of)


def repeat_customer_rate(spark, path):
    return customers.repeat_customer_rate(_t(spark, path))


def loyalty_number_audit(spark, path):
    return customers.loyalty_number_audit(_t(spark, path))


def patron_duplicates(spark, path):
    return customers.patron_duplicates(_t(spark, path))


# Staff and stock.

def payroll_by_truck(spark, path):
    return staff.payroll_by_truck(_t(spark, path))


def span_of_control(spark, path):
    return staff.span_of_control(_t(spark, path))


def reporting_chain(spark, path):
    return staff.reporting_chain(_t(spark, path))


def subtree_payroll(spark, path):
    return staff.subtree_payroll(_t(spark, path))


def assign_owners(spark, path):
    return staff.assign_owners(_t(spark, path))


def owner_consistency(spark, path):
    return staff.owner_consistency(_t(spark, path))


def expired_stock(spark, path, as_of="2025-06-30"):
    return stock.expired_stock(_t(spark, path), as_of)


def inventory_shelf_life(spark, path):
    return stock.inventory_shelf_life(_t(spark, path))


def stock_truck_mismatch(spark, path):
    return stock.stock_truck_mismatch(_t(spark, path))


# Derivations.

def order_points(spark, path):
    t = _t(spark, path)
    return derive.order_points(t.order_has_menu_item, t.menu_item)


def points_audit(spark, path):
    return derive.points_audit(_t(spark, path))


def dedup_order_lines(spark, path):
    return derive.dedup_order_lines(read_table(spark, path, "order_has_menu_item"))


def truck_name_groups(spark, path):
    return derive.truck_name_groups(read_table(spark, path, "truck"))


# Data quality.

def _frames(spark, path):
    return _t(spark, path).by_name()


def dq_row_counts(spark, path, bounds=None):
    return quality.dq_row_counts(_frames(spark, path), bounds)


def dq_null_rates(spark, path):
    return quality.dq_null_rates(_frames(spark, path))


def dq_foreign_keys(spark, path):
    return quality.dq_foreign_keys(_frames(spark, path))


def dq_primary_keys(spark, path):
    return quality.dq_primary_keys(_frames(spark, path))


def dq_composite_keys(spark, path):
    return quality.dq_composite_keys(_frames(spark, path))


def dq_orphan_rows(spark, path):
    return quality.dq_orphan_rows(_frames(spark, path))


def dq_duplicate_keys(spark, path):
    return quality.dq_duplicate_keys(_frames(spark, path))


def dq_string_lengths(spark, path):
    return quality.dq_string_lengths(_frames(spark, path))


def dq_value_rules(spark, path):
    return quality.dq_value_rules(_frames(spark, path))


def quality_gate(spark, path, bounds=None):
    """Run the gate over the tables under `path`; raises QualityGateFailed on any failure."""
    missing = missing_inputs(spark, path, TABLES)
    if missing:
        raise ValueError(f"missing input tables: {', '.join(missing)}")
    return quality.quality_gate(_frames(spark, path), bounds)


# Approximate aggregates and demand planning.

def approx_distinct_customers(spark, path):
    return sketches.approx_distinct_customers(read_table(spark, path, "food_order"))


def approx_order_total_quantiles(spark, path):
    return sketches.approx_order_total_quantiles(
        read_table(spark, path, "order_has_menu_item"), read_table(spark, path, "menu_item"))


def approx_top_items(spark, path, share=0.01):
    return sketches.approx_top_items(read_table(spark, path, "order_has_menu_item"), share)


def weekly_demand_trend(spark, path, min_weeks=8, as_of=None):
    return forecast.weekly_demand_trend(_t(spark, path), min_weeks, as_of)


def demand_forecast(spark, path, horizon=4, as_of="2025-12-28"):
    return forecast.demand_forecast(_t(spark, path), horizon, as_of)


def purchase_plan(spark, path, as_of="2025-12-28", horizon=4):
    return purchasing.purchase_plan(_t(spark, path), read_table(spark, path, "stock_count"), as_of, horizon)


def sales_breaks(spark, path, min_days=14):
    return breaks.sales_breaks(_t(spark, path), min_days)


def customer_retention(spark, path):
    return customers.customer_retention(_t(spark, path))


def dish_recommendations(spark, path, k=3):
    return customers.dish_recommendations(_t(spark, path), k)


def stock_cover_days(spark, path, as_of="2025-12-31", window=28):
    return stock.stock_cover_days(_t(spark, path), read_table(spark, path, "stock_count"), as_of, window)


def stock_drawdown(spark, path, target=None, as_of="2025-12-31"):
    """Which stock lots the sales of each day used up; servings per lot and day go to `target`."""
    target = target or scratch_path(spark, "servings-taken")
    return drawdown.stock_drawdown(_t(spark, path), read_table(spark, path, "stock_count"), target, as_of)


# Synthetic data, sized from the tables it reads.

def gen_employees(spark, path, per_truck=25, seed=42):
    return synth.gen_employees(read_table(spark, path, "truck"), per_truck, seed=seed)


def gen_customers(spark, path, per_truck=15, seed=42):
    truck = read_table(spark, path, "truck")
    return synth.gen_customers(truck, per_truck * truck.count(), seed)


def gen_orders(spark, path, orders_per_customer=5 / 3, seed=42):
    patron = read_table(spark, path, "patron")
    n = int(patron.select("customer_id").distinct().count() * orders_per_customer)
    return synth.orders_with_items(*synth.gen_orders(patron, read_table(spark, path, "menu_item"), n, seed))


def gen_inventory(spark, path, lots_per_item=3, seed=42):
    menu_item = read_table(spark, path, "menu_item")
    return synth.gen_inventory(menu_item, lots_per_item * menu_item.count(), seed)


# Files, feed typing, warehouse.

def csv_export(spark, path, target=None):
    """Write inventory as header CSV files and return the written lines."""
    target = target or scratch_path(spark, "inventory-csv")
    csv_files.csv_export(read_table(spark, path, "inventory"), target, INVENTORY.column_names)
    return csv_files.read_lines(spark, target, ",".join(INVENTORY.column_names))


def schema_conform(spark, path):
    return feed.conform_feed(read_table(spark, path, "order_feed"))


def schema_rejects(spark, path, quarantine=None):
    """Write the rejected feed rows to a quarantine table and return it."""
    quarantine = quarantine or scratch_path(spark, "feed-quarantine")
    feed.reject_feed(read_table(spark, path, "order_feed")).write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def warehouse_load(spark, path, database=None, location=None):
    """Replace the seven warehouse tables of `database` (a new one by default)."""
    missing = missing_inputs(spark, path, TABLES)
    if missing:
        raise ValueError(f"missing input tables: {', '.join(missing)}")
    location = location or scratch_path(spark, "warehouse")
    database = database or location.rsplit("/", 1)[-1].replace("-", "_")
    return warehouse.warehouse_load(spark, _frames(spark, path), database, location)


def mart_views(spark, path, database=None, location=None):
    """Load the warehouse from `path`, then create or replace the four live views."""
    location = location or scratch_path(spark, "warehouse")
    database = database or location.rsplit("/", 1)[-1].replace("-", "_")
    warehouse_load(spark, path, database, location)
    return warehouse.mart_views(spark, database)


def full_refresh(spark, path, staging=None, database=None, location=None):
    """Staging CSV, typed load, warehouse overwrite, views and the quality gate."""
    missing = missing_inputs(spark, path, TABLES)
    if missing:
        raise ValueError(f"missing input tables: {', '.join(missing)}")
    root = scratch_path(spark, "refresh")
    staging = staging or f"{root}/staging"
    location = location or f"{root}/warehouse"
    database = database or root.rsplit("/", 1)[-1].replace("-", "_")
    return warehouse.full_refresh(spark, _frames(spark, path), staging, database, location)


def order_feed_merge(spark, path, target=None, quarantine=None):
    root = scratch_path(spark, "feed-merge")
    return feed_merge.order_feed_merge(
        spark, read_table(spark, path, "food_order"), read_table(spark, path, "order_feed"),
        target or f"{root}/food_order", quarantine or f"{root}/quarantine")


def order_versions(spark, path):
    return feed_merge.order_versions(read_table(spark, path, "food_order"), schema_conform(spark, path))


def generated_dataset_gate(spark, path, database=None, root=None, seed=42):
    """Generate a data set for the trucks in `path`, load it into a warehouse and check it."""
    root = root or scratch_path(spark, "generated")
    database = database or root.rsplit("/", 1)[-1].replace("-", "_")
    return warehouse.generate_and_refresh(spark, read_table(spark, path, "truck"), f"{root}/staging",
                                          database, f"{root}/warehouse", seed)


def constraint_clean_load(spark, path, target=None):
    """Write the rows that satisfy every key and required value to `target`; return the others."""
    missing = missing_inputs(spark, path, TABLES)
    if missing:
        raise ValueError(f"missing input tables: {', '.join(missing)}")
    return clean_load.clean_load(spark, _frames(spark, path), target or scratch_path(spark, "clean"))


def incremental_revenue(spark, path, root=None):
    """Add the order exports that are new to the totals stored in `root`, and return every total
    that an export changed."""
    root = root or scratch_path(spark, "running-revenue")
    running_revenue.start_totals(_t(spark, path), root)
    running_revenue.add_batches(_t(spark, path), read_table(spark, path, "order_feed"), root)
    return running_revenue.total_changes(spark, root).where("batch_id > 0")


def late_feed_rows(spark, path):
    return feed_stream.late_feed_rows(read_table(spark, path, "order_feed"))


# Streams over a folder of feed export files.

def order_feed_stream_ingest(spark, source, out=None):
    out = out or scratch_path(spark, "feed-ingest")
    feed_stream.ingest_feed_stream(spark, source, f"{out}/orders", f"{out}/quarantine",
                                   f"{out}/_checkpoint")
    return feed_stream.read_epochs(spark, f"{out}/orders")


def stream_daily_orders(spark, source, out=None):
    out = out or scratch_path(spark, "feed-daily")
    return feed_stream.stream_daily_orders(spark, source, f"{out}/counts", f"{out}/_checkpoint")


def stream_order_dedup(spark, source, out=None):
    out = out or scratch_path(spark, "feed-dedup")
    return feed_stream.stream_order_dedup(spark, source, f"{out}/seen", f"{out}/_checkpoint")


def stream_points_by_truck(spark, source, patron_path, out=None):
    out = out or scratch_path(spark, "feed-points")
    return feed_stream.stream_points_by_truck(
        spark, source, read_table(spark, patron_path, "patron"), f"{out}/totals", f"{out}/_checkpoint")

