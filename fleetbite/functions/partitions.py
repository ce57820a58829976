"""Dealing rows to partitions that fit the memory of one task."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_A_TASK = 500_000


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal `df` by key, so that grouping or joining on the keys needs no second shuffle, with
    about ROWS_A_TASK of `rows` to a partition.

    Adaptive execution merges partitions up to a size in compressed bytes. Ids compress so well
    that a merged partition can hold tens of millions of rows, whose hash tables and sorts then
    need gigabytes in one task. A given number of partitions is left as it is. Few rows are
    dealt adaptively.
    """
    parts = rows // ROWS_A_TASK + 1
    if parts <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(parts, *keys)
