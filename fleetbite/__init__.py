"""fleetbite: a Spark-native analytics engine for food businesses that sell from many trucks.

The library loads the seven operational tables (trucks, staff, patrons, menus, orders,
order lines, stock) plus the raw order-feed export, types and validates them, answers
business questions as DataFrame plans, keeps a warehouse with live SQL views, ingests the
order feed as a stream and generates synthetic data sets of any size.

Every operator is a function from DataFrames to a DataFrame built from Spark built-in
expressions, so Catalyst can push filters and projections into the scans and Spark can
partition and shuffle the work across a cluster.
"""

from fleetbite.schema import TABLES, Tables, load_tables

__all__ = ["TABLES", "Tables", "load_tables"]
