"""Table registry: columns, Spark types, keys, required columns, declared lengths and
foreign keys of the seven-table model, plus the raw order feed.

Everything else (typing, quality rules, loaders) is derived from this one registry.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetbite.functions.exprs import TIME_PATTERN


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: str
    required: bool = False
    max_length: int | None = None
    pattern: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_key: str

    @property
    def label(self) -> str:
        return f"{self.column}->{self.parent}.{self.parent_key}"

    @property
    def qualified(self) -> str:
        return f"{self.table}.{self.column}->{self.parent}.{self.parent_key}"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def lengths(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_length) for c in self.columns if c.max_length]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, spark_type(c.dtype), True) for c in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype}" for c in self.columns)


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
}


def spark_type(dtype: str) -> T.DataType:
    """Spark type of a registry type name such as `bigint` or `decimal(6,2)`."""
    if dtype in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[dtype]
    precision, scale = dtype[len("decimal(") : -1].split(",")
    return T.DecimalType(int(precision), int(scale))


def _c(name, dtype, required=False, max_length=None, pattern=None):
    return ColumnSpec(name, dtype, required, max_length, pattern)


TRUCK = TableSpec(
    "truck",
    (
        _c("truck_id", "bigint"),
        _c("restaurant_name", "string", True, 40),
        _c("food_type", "string", True, 40),
        _c("owner_id", "bigint"),
    ),
    ("truck_id",),
)
EMPLOYEE = TableSpec(
    "employee",
    (
        _c("employee_id", "bigint"),
        _c("emp_fn", "string", True, 40),
        _c("emp_ln", "string", True, 40),
        _c("emp_dob", "date"),
        _c("emp_start_date", "date"),
        _c("emp_salary", "int"),
        _c("role", "string", False, 40),
        _c("truck_id", "bigint"),
        _c("boss_id", "bigint"),
    ),
    ("employee_id",),
)
PATRON = TableSpec(
    "patron",
    (
        _c("customer_id", "bigint"),
        _c("customer_fn", "string", True, 40),
        _c("customer_ln", "string", True, 40),
        _c("loyalty_number", "string", False, 20),
        _c("truck_id", "bigint"),
    ),
    ("customer_id",),
)
MENU_ITEM = TableSpec(
    "menu_item",
    (
        _c("menu_item_id", "bigint"),
        _c("menu_item_name", "string", True, 60),
        _c("price", "decimal(6,2)", True),
        _c("calories", "int"),
        _c("truck_id", "bigint"),
    ),
    ("menu_item_id",),
)
FOOD_ORDER = TableSpec(
    "food_order",
    (
        _c("order_id", "bigint"),
        _c("order_date", "date", True),
        _c("order_time", "string", True, pattern=TIME_PATTERN),
        _c("order_type", "string", False, 40),
        _c("points", "int"),
        _c("customer_id", "bigint"),
    ),
    ("order_id",),
)
ORDER_LINE = TableSpec(
    "order_has_menu_item",
    (
        _c("order_id", "bigint", True),
        _c("menu_item_id", "bigint", True),
        _c("quantity", "int", True),
    ),
    ("order_id", "menu_item_id"),
)
INVENTORY = TableSpec(
    "inventory",
    (
        _c("item_id", "bigint"),
        _c("item_name", "string", True, 60),
        _c("date_purchased", "date"),
        _c("expiration_date", "date"),
        _c("truck_id", "bigint"),
        _c("menu_item_id", "bigint"),
    ),
    ("item_id",),
)
ORDER_FEED = TableSpec(
    "order_feed",
    (
        _c("batch_id", "bigint"),
        _c("order_id", "string"),
        _c("order_date", "string"),
        _c("order_time", "string"),
        _c("order_type", "string"),
        _c("points", "string"),
        _c("customer_id", "string"),
    ),
    (),
)

# The seven warehouse tables, in load and report order.
TABLES: dict[str, TableSpec] = {
    s.name: s for s in (TRUCK, EMPLOYEE, PATRON, MENU_ITEM, FOOD_ORDER, ORDER_LINE, INVENTORY)
}

# Foreign keys, child column to parent key, in report order.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("employee", "truck_id", "truck", "truck_id"),
    ForeignKey("employee", "boss_id", "employee", "employee_id"),
    ForeignKey("truck", "owner_id", "employee", "employee_id"),
    ForeignKey("patron", "truck_id", "truck", "truck_id"),
    ForeignKey("menu_item", "truck_id", "truck", "truck_id"),
    ForeignKey("food_order", "customer_id", "patron", "customer_id"),
    ForeignKey("order_has_menu_item", "order_id", "food_order", "order_id"),
    ForeignKey("order_has_menu_item", "menu_item_id", "menu_item", "menu_item_id"),
    ForeignKey("inventory", "truck_id", "truck", "truck_id"),
    ForeignKey("inventory", "menu_item_id", "menu_item", "menu_item_id"),
)


@dataclass
class Tables:
    """The seven operational tables as DataFrames."""

    truck: DataFrame
    employee: DataFrame
    patron: DataFrame
    menu_item: DataFrame
    food_order: DataFrame
    order_has_menu_item: DataFrame
    inventory: DataFrame

    @cached_property
    def order_rows(self) -> int:
        return self.food_order.count()

    def by_name(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if f.name in TABLES}

    def replace(self, **frames: DataFrame) -> "Tables":
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(frames)
        return Tables(**current)


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table stored as `<path>/<name>.parquet`."""
    return spark.read.parquet(table_path(path, name))


class StoredTables(Tables):
    """The seven tables stored as Parquet under a folder, each opened when first used."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        frame = read_table(self._spark, self._path, name)
        setattr(self, name, frame)
        return frame


def load_tables(spark: SparkSession, path: str) -> Tables:
    return StoredTables(spark, path)


def tables_from_catalog(spark: SparkSession, database: str) -> Tables:
    """Open the seven warehouse tables of a catalog database."""
    return Tables(**{name: spark.table(f"{database}.`{name}`") for name in TABLES})


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def missing_inputs(spark: SparkSession, path: str, names) -> list[str]:
    """Names of the tables that are not present under `path`."""
    return [n for n in names if not path_exists(spark, table_path(path, n))]
