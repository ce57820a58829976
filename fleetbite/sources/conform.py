"""Typing of any text table against the registry: declared types, declared string lengths,
the decimal range and the `quantity` default.

Each value is checked on its own; a row fails when any value does not fit, and goes to the
rejects with the names of the failing columns. Required values are not checked here (the
null rules of the quality gate report them), and an empty field is null and valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbite.functions.exprs import DATE_PATTERN, INTEGER_PATTERN
from fleetbite.schema import ColumnSpec, TableSpec

# Columns that take a default when the input has no such column at all.
DEFAULTS = {"quantity": 1}


def typed_value(raw: Column, spec: ColumnSpec) -> tuple[Column, Column]:
    """(typed value, failed) of one text value; null or empty text is (null, not failed).

    Spaces around a number are ignored. Dates must be YYYY-MM-DD and exist; text must fit the
    declared length and pattern."""
    empty, dtype = raw.isNull() | (raw == ""), spec.dtype
    if dtype == "string":
        value = raw
        bad = F.char_length(raw) > spec.max_length if spec.max_length else F.lit(False)
        if spec.pattern:
            bad = bad | ~raw.rlike(spec.pattern)
    elif dtype == "date":
        value = F.when(raw.rlike(DATE_PATTERN), F.try_to_date(raw, "yyyy-MM-dd"))
        bad = value.isNull()
    elif dtype in ("int", "bigint"):
        text = F.trim(raw)
        value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
        bad = value.isNull()
    else:
        # decimal(p,s): a plain decimal number that fits the precision and scale
        text = F.trim(raw)
        value = F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text.try_cast(dtype))
        bad = value.isNull() | (value.cast("string").try_cast("double") != text.try_cast("double"))
    return (F.when(empty, F.lit(None).cast(dtype)).otherwise(value),
            F.when(empty, F.lit(False)).otherwise(bad))


def typed_with_failures(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw columns, `_t_<column>` typed values and `failed_columns` for a text table."""
    typed, failed = [], []
    for col in spec.columns:
        if col.name in raw.columns:
            value, bad = typed_value(F.col(f"`{col.name}`").cast("string"), col)
        else:
            value, bad = F.lit(DEFAULTS.get(col.name)).cast(col.dtype), F.lit(False)
        typed.append(value.alias(f"_t_{col.name}"))
        failed.append(F.when(bad, F.lit(col.name)))
    raw_cols = [c for c in spec.column_names if c in raw.columns]
    return raw.select(*raw_cols, *typed, F.array_compact(F.array(*failed)).alias("failed_columns"))


def conform_table(raw: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(accepted rows typed to `spec`, rejected raw rows with their failed columns)."""
    typed = typed_with_failures(raw, spec)
    accepted = typed.where(F.size("failed_columns") == 0).select(
        *[F.col(f"_t_{c}").alias(c) for c in spec.column_names])
    rejected = typed.where(F.size("failed_columns") > 0).select(
        *[c for c in spec.column_names if c in raw.columns], "failed_columns")
    return accepted, rejected
