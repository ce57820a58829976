"""Typing of text exports of all seven tables: valid rows are stored with their declared types,
the others go to a quarantine with the columns that failed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbite.schema import TABLES
from fleetbite.sources.conform import conform_table


def load_typed_exports(spark: SparkSession, exports: Mapping[str, DataFrame], target: str,
                       quarantine: str) -> DataFrame:
    """Write the accepted rows of each table to `target`/<table> and all rejected ones to
    `quarantine`/<table>; both must be new folders. Returns the rejected rows: table_name,
    record (the row's text fields in column order, null if empty) and failed_columns.

    `exports` holds text tables, as `csv_load` reads them. Required values are not checked:
    the quality gate reports them.
    """
    missing = [n for n in TABLES if exports.get(n) is None]
    if missing:
        raise ValueError(f"missing exports: {', '.join(missing)}")
    for name, spec in TABLES.items():
        accepted, rejected = conform_table(exports[name], spec)
        accepted.write.parquet(f"{target}/{name}")
        record = F.array(*[F.nullif(F.col(c).cast("string"), F.lit("")) for c in spec.column_names])
        rejected.select(F.lit(name).alias("table_name"), record.alias("record"), "failed_columns").write.parquet(
            f"{quarantine}/{name}")
    return spark.read.parquet(*[f"{quarantine}/{name}" for name in TABLES])
