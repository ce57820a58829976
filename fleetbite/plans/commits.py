"""A log of what is complete, which readers of a shared folder go by.

An entry is one row in one file of its own. A file appears whole or not at all, so whatever was
written before its entry becomes visible in one step, and work that stopped before that does not.
One job at a time may add entries to a log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from fleetbite.schema import path_exists

SCHEMA = "number bigint, folder string"


def entries(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Number and folder of every complete part under `root`, oldest first."""
    if not path_exists(spark, f"{root}/log"):
        return []
    log = spark.read.schema(SCHEMA).parquet(f"{root}/log")
    return sorted((r["number"], r["folder"]) for r in log.collect())


def new_folder(root: str) -> str:
    """A folder under `root` for a part that is not complete yet."""
    return f"{root}/part-{uuid.uuid4().hex[:12]}"


def complete(spark: SparkSession, root: str, number: int, folder: str) -> None:
    """Make the part in `folder` visible, under a number higher than those before."""
    spark.createDataFrame([(number, folder)], SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")
