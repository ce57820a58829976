"""Reproducible shuffling into shards by a keyed permutation of row numbers.

A Feistel network permutes the numbers 0 to n-1, so each row's place in the shuffled order
can be computed from its row number alone, and back, without moving or sorting the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbite.llm.ordering import running_total

ROUNDS = 4


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit words (the finishing steps of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _network(x: np.ndarray, half: int, seed: int, inverse: bool) -> np.ndarray:
    """One pass through the network over numbers of 2 * half bits."""
    bits, mask = np.uint64(half), np.uint64((1 << half) - 1)
    left, right = x >> bits, x & mask
    keys = [np.uint64((seed * ROUNDS + r + 1) * 0x9E3779B97F4A7C15 % 2**64) for r in range(ROUNDS)]
    if inverse:
        for key in reversed(keys):
            left, right = right ^ (_mix(left + key) & mask), left
    else:
        for key in keys:
            left, right = right, left ^ (_mix(right + key) & mask)
    return (left << bits) | right


def permute(rows, n: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """Place of each row number below n in the shuffled order; with `inverse`, the row number
    at each place. Numbers that leave the range walk on along their cycle until they are back
    in it: under four steps on average, as the network's range is less than 4n."""
    out = np.asarray(rows, dtype=np.uint64).copy()
    half = max(1, -(-max(n - 1, 1).bit_length() // 2))
    todo = np.arange(len(out))
    while len(todo):
        out[todo] = _network(out[todo], half, seed, inverse)
        todo = todo[out[todo] >= np.uint64(n)]
    return out.astype(np.int64)


def assign_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add `row` (number in `order`, from 0), `shard` (0 to shards-1) and `slot` (place in the
    shard, gapless from 0) to narrow rows. Shard sizes differ by at most one row.

    Null keys come first in the order. Rows that are equal in all `order` columns are
    interchangeable. An empty table stays empty. Columns named row, shard or slot are replaced.
    """
    rows = rows.drop("row", "shard", "slot")
    numbered = running_total(rows, [F.col(c) for c in order], F.lit(1), "row")
    n = rows.count()

    @F.pandas_udf("bigint")
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(permute(row.to_numpy(), n, seed))

    placed = numbered.withColumn("_place", place("row"))
    return (placed.withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("bigint")).drop("_place"))
