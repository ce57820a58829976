"""Whole versions of the warehouse: readers find all tables of one published version.

A delivery is loaded into a folder of its own, checked there, and only then published by one
entry in the log of versions. A load that fails or stops leaves readers what they had.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetbite.operators.quality import QualityGateFailed, quality_gate
from fleetbite.plans import commits
from fleetbite.schema import TABLES


def read_version(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: spark.read.schema(spec.struct).parquet(f"{folder}/{name}") for name, spec in TABLES.items()}


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The seven tables of the version published last, or None. A reader keeps that version,
    whatever is published later."""
    versions = commits.entries(spark, root)
    return read_version(spark, versions[-1][1]) if versions else None


def load_version(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> tuple[str, bool]:
    """Load the tables as they are as a new version under `root`, run every quality rule over it
    and publish it if all pass. Returns its folder and whether it was published. The result of
    every rule lies in quality_report in that folder."""
    missing = [n for n in TABLES if tables.get(n) is None]
    if missing:
        raise ValueError(f"missing input tables: {', '.join(missing)}")
    versions = commits.entries(spark, root)
    folder = commits.new_folder(root)
    for name, spec in TABLES.items():
        tables[name].select(*spec.column_names).write.parquet(f"{folder}/{name}")
    try:
        report, passed = quality_gate(read_version(spark, folder)), True
    except QualityGateFailed as failure:
        report, passed = failure.report, False
    report.write.parquet(f"{folder}/quality_report")
    if passed:
        commits.complete(spark, root, versions[-1][0] + 1 if versions else 1, folder)
    return folder, passed


def snapshot_load(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """`load_version`, reported per table: table_name, loaded_rows, published, and visible_rows, the
    rows that readers find afterwards (null if nothing was ever published)."""
    folder, passed = load_version(spark, tables, root)
    loaded, visible = read_version(spark, folder), published_tables(spark, root)
    rows = [(name, loaded[name].count(), passed, visible[name].count() if visible else None) for name in TABLES]
    return spark.createDataFrame(rows, "table_name string, loaded_rows bigint, published boolean, visible_rows bigint")
