"""The warehouse: seven catalog tables replaced as a whole, four live SQL views over them,
and the full refresh job (staging CSV -> typed load -> overwrite -> views -> quality gate).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbite.operators.quality import QualityGateFailed, quality_gate
from fleetbite.operators.synth import generate_tables
from fleetbite.schema import TABLES
from fleetbite.sources.csv_files import csv_export, csv_load, type_columns

# The live views and their SQL over the warehouse tables of one database ({db}). Each reduces
# its largest table to one row per key before it joins, like the report of the same purpose.
# The inventory view reads the current UTC date at query time, so it moves with the calendar.
VIEWS = {
    "vw_top_menu_items_by_truck": """
        WITH sold AS (
            SELECT menu_item_id, sum(quantity) AS total_quantity_ordered
            FROM {db}.order_has_menu_item GROUP BY menu_item_id)
        SELECT truck_id, restaurant_name, menu_item_id, menu_item_name, total_quantity_ordered
        FROM sold JOIN {db}.menu_item USING (menu_item_id) JOIN {db}.truck USING (truck_id)""",
    "vw_employees_paid_more_than_boss": """
        WITH bosses AS (
            SELECT employee_id AS boss_id, emp_salary AS boss_salary FROM {db}.employee),
        per_truck AS (
            SELECT truck_id, count(*) AS staff FROM {db}.employee JOIN bosses USING (boss_id)
            WHERE boss_salary < emp_salary GROUP BY truck_id)
        SELECT restaurant_name AS truck_name, sum(staff) AS employees_paid_more_than_boss
        FROM per_truck JOIN {db}.truck USING (truck_id) GROUP BY restaurant_name""",
    "vw_revenue_by_truck": """
        WITH order_values AS (
            SELECT order_id, sum(price * quantity) AS value
            FROM {db}.order_has_menu_item JOIN {db}.menu_item USING (menu_item_id)
            GROUP BY order_id),
        orders AS (
            SELECT order_id, max(customer_id) AS customer_id, count(*) AS copies
            FROM {db}.food_order WHERE customer_id IS NOT NULL GROUP BY order_id),
        spending AS (
            SELECT customer_id, count(*) AS orders, sum(value * copies) AS spent
            FROM order_values JOIN orders USING (order_id) GROUP BY customer_id),
        homes AS (
            SELECT customer_id, max(truck_id) AS truck_id, count(*) AS copies
            FROM {db}.patron WHERE truck_id IS NOT NULL GROUP BY customer_id),
        per_truck AS (
            SELECT truck_id, sum(orders) AS order_count, sum(spent * copies) AS revenue
            FROM spending JOIN homes USING (customer_id) GROUP BY truck_id)
        SELECT truck_id, restaurant_name, order_count,
               CAST(round(revenue, 2) AS DECIMAL(27,2)) AS total_revenue
        FROM per_truck JOIN {db}.truck USING (truck_id)""",
    "vw_inventory_expiring_30d": """
        WITH expiring AS (
            SELECT truck_id, count(*) AS expiring_item_count FROM {db}.inventory
            WHERE expiration_date BETWEEN {today} AND date_add({today}, 30) GROUP BY truck_id)
        SELECT truck_id, restaurant_name, expiring_item_count
        FROM expiring JOIN {db}.truck USING (truck_id)""",
}


# Today's date in UTC, whatever the session time zone.
UTC_TODAY = "to_date(to_utc_timestamp(current_timestamp(), current_timezone()))"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def warehouse_load(spark: SparkSession, tables: Mapping[str, DataFrame], database: str,
                   location: str | None = None) -> DataFrame:
    """Replace the seven warehouse tables with the given DataFrames, as they are (no
    filtering, no append or merge), and report the rows written per table.

    All seven inputs are checked before the first overwrite, so a missing input leaves the
    warehouse untouched. Running the load again writes the same tables.
    """
    missing = [n for n in TABLES if tables.get(n) is None]
    if missing:
        raise ValueError(f"missing input tables: {', '.join(missing)}")
    create_database(spark, database, location)
    for name in TABLES:
        tables[name].select(*TABLES[name].column_names).write.mode("overwrite").format(
            "parquet").saveAsTable(f"`{database}`.`{name}`")
    counts = [
        spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def mart_views(spark: SparkSession, database: str) -> DataFrame:
    """Create or replace the four live views over the warehouse tables and list them with
    their columns. The views are SQL over catalog tables, so a reload shows through."""
    for name, sql in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {sql.format(db=f'`{database}`', today=UTC_TODAY)}")
    rows = [(name, ",".join(spark.table(f"`{database}`.`{name}`").columns)) for name in VIEWS]
    return spark.createDataFrame(rows, "view_name string, columns string")


def full_refresh(spark: SparkSession, tables: Mapping[str, DataFrame], staging: str,
                 database: str, location: str | None = None) -> DataFrame:
    """The whole job: write the seven tables as staging CSV folders, load them back by
    header name into the declared types, replace the warehouse tables and views, then run
    the quality gate over the loaded tables.

    Returns the rows written per table. When the gate fails, the data stays loaded and
    QualityGateFailed is raised after every check has been reported; its `row_counts`
    attribute holds the same rows. A missing input fails before anything is written.
    """
    return refresh_and_check(spark, tables, staging, database, location)[0]


def refresh_and_check(spark: SparkSession, tables: Mapping[str, DataFrame], staging: str, database: str,
                      location: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The work of `full_refresh`: the rows written per table, and the report of the gate."""
    missing = [n for n in TABLES if tables.get(n) is None]
    if missing:
        raise ValueError(f"missing input tables: {', '.join(missing)}")
    staged = {}
    for name, spec in TABLES.items():
        folder = f"{staging.rstrip('/')}/{name}"
        csv_export(tables[name], folder, spec.column_names)
        staged[name] = type_columns(csv_load(spark, folder, spec.column_names), spec)
    counts = warehouse_load(spark, staged, database, location).checkpoint(eager=True)
    mart_views(spark, database)
    loaded = {name: spark.table(f"`{database}`.`{name}`") for name in TABLES}
    try:
        report = quality_gate(loaded)
    except QualityGateFailed as failure:
        failure.row_counts = counts
        raise
    return counts, report


def generate_and_refresh(spark: SparkSession, truck: DataFrame, staging: str, database: str,
                         location: str | None = None, seed: int = 42) -> DataFrame:
    """Generate all seven tables for the given trucks, load them by `full_refresh` and return
    the report of its quality gate. Raises QualityGateFailed if a rule fails."""
    def keep(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{staging}/generated/{name}")
        return spark.read.parquet(f"{staging}/generated/{name}")

    tables = generate_tables(truck, seed=seed, keep=keep).by_name()
    return refresh_and_check(spark, tables, staging, database, location)[1]
