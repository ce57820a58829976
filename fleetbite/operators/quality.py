"""Data-quality rules that work on any DataFrames and report rows of one shape:
check_type, table_name, target, total_rows, violations, violation_rate, status, message.

The gate counts rows and nulls in one scan per table, and deals the keys of large tables to tasks
of bounded size, where repeats and references without a parent are counted. It runs every rule,
reports all results, then passes or fails as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbite.functions import partitions
from fleetbite.functions.exprs import TIME_PATTERN
from fleetbite.schema import FOREIGN_KEYS, TABLES, ForeignKey
from fleetbite.session import ensure_checkpoint_dir

REPORT_COLUMNS = ["check_type", "table_name", "target", "total_rows", "violations",
                  "violation_rate", "status", "message"]
MAX_ROWS = 9223372036854775807


class QualityGateFailed(Exception):
    """Raised after reporting when at least one rule failed; carries the whole report."""

    def __init__(self, report: DataFrame, failed: list):
        self.report = report
        self.failed = failed
        lines = "\n".join(f"  {r['check_type']} {r['table_name']} {r['target']}: {r['message']}"
                          for r in failed)
        super().__init__(f"{len(failed)} quality checks failed:\n{lines}")


def _finish(df: DataFrame, check_type: str) -> DataFrame:
    """Add the rate, status and message columns to rows with total_rows and violations."""
    rate = F.when(F.col("violations").isNull(), F.lit(None).cast("double")).otherwise(
        F.try_divide(F.col("violations").cast("double"), F.col("total_rows").cast("double"))
    )
    status = (F.when(F.col("violations").isNull(), F.lit("SKIP"))
              .when(F.col("violations") > 0, F.lit("FAIL")).otherwise(F.lit("OK")))
    target = F.coalesce(F.col("target"), F.lit("-"))
    message = F.when(
        F.col("violations").isNull(),
        F.format_string("%s %s: table is empty, check skipped", F.col("table_name"), target),
    ).otherwise(F.format_string(
        "%s %s: %d of %d rows violate %s (%.2f%%)", F.col("table_name"), target,
        F.col("violations"), F.col("total_rows"), F.lit(check_type),
        F.coalesce(rate, F.lit(0.0)) * 100))
    return df.select(
        F.lit(check_type).alias("check_type"), "table_name", F.col("target").cast("string"),
        F.col("total_rows").cast("bigint"), F.col("violations").cast("bigint"),
        rate.alias("violation_rate"), status.alias("status"), message.alias("message"),
    )


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _profile(df: DataFrame, table: str, aggs: Sequence[tuple[str, Column]]) -> DataFrame:
    """One aggregate over `df`: its row count plus the named measures, as one row."""
    return df.agg(F.count(F.lit(1)).alias("_rows"), *[c.alias(n) for n, c in aggs]).withColumn(
        "table_name", F.lit(table))


def dq_row_counts(tables: Mapping[str, DataFrame],
                  bounds: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
    """Every table must be non-empty and hold between its inclusive bounds of rows."""
    return _judge_row_counts(_union([
        df.agg(F.count(F.lit(1)).alias("total_rows")).select(F.lit(name).alias("table_name"), "total_rows")
        for name, df in tables.items()]), bounds)


def _judge_row_counts(counts: DataFrame, bounds: Mapping[str, tuple[int, int]] | None) -> DataFrame:
    """The report rows for (table_name, total_rows)."""
    low, high = F.lit(1).cast("bigint"), F.lit(MAX_ROWS)
    for name, (least, most) in (bounds or {}).items():
        low = F.when(F.col("table_name") == name, F.lit(least)).otherwise(low).cast("bigint")
        high = F.when(F.col("table_name") == name, F.lit(most)).otherwise(high).cast("bigint")
    total = F.col("total_rows")
    rows = counts.select(
        "table_name", F.lit(None).cast("string").alias("target"), "total_rows",
        ((total == 0) | (total < low) | (total > high)).cast("bigint").alias("violations"),
        low.alias("_low"), high.alias("_high"))
    message = F.when(F.col("total_rows") == 0, F.format_string("%s: table is empty", F.col("table_name"))) \
        .otherwise(F.format_string("%s: %d rows, expected %d to %d", F.col("table_name"),
                                   F.col("total_rows"), F.col("_low"), F.col("_high")))
    return rows.select(
        F.lit("row_count").alias("check_type"), "table_name", "target", "total_rows", "violations",
        F.lit(None).cast("double").alias("violation_rate"),
        F.when(F.col("violations") == 1, "FAIL").otherwise("OK").alias("status"),
        message.alias("message"))


def _required(tables: Mapping[str, DataFrame]) -> dict[str, list[str]]:
    return {name: TABLES[name].required for name in tables if name in TABLES}


def dq_null_rates(tables: Mapping[str, DataFrame],
                  required: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Null count per required column; any null fails; an empty table is skipped."""
    required = required or _required(tables)
    frames = []
    for name, cols in required.items():
        if not cols:
            continue
        prof = _profile(tables[name], name, [(f"_n{i}", F.count_if(F.col(c).isNull()))
                                             for i, c in enumerate(cols)])
        stacked = prof.select("table_name", "_rows", F.inline(F.array(*[
            F.struct(F.lit(c).alias("target"), F.col(f"_n{i}").alias("nulls"))
            for i, c in enumerate(cols)])))
        frames.append(stacked.select(
            "table_name", "target", F.col("_rows").alias("total_rows"),
            F.when(F.col("_rows") == 0, F.lit(None)).otherwise(F.col("nulls")).alias("violations")))
    return _finish(_union(frames), "null_rate")


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null key equals no parent key (null parent keys hide nothing)."""
    parents = parent.select(F.col(key).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(parents, column, "left_anti")


def dq_foreign_keys(tables: Mapping[str, DataFrame],
                    fks: Sequence[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    """Child rows (repeats counted) whose non-null key has no parent, per foreign key."""
    frames = []
    for fk in fks:
        child = tables[fk.table]
        orphans = orphan_rows(child.select(fk.column), fk.column, tables[fk.parent],
                              fk.parent_key).agg(F.count(F.lit(1))).scalar()
        frames.append(child.agg(F.count(F.lit(1)).alias("total_rows")).select(
            F.lit(fk.table).alias("table_name"), F.lit(fk.label).alias("target"),
            "total_rows", orphans.alias("violations")))
    return _finish(_union(frames), "foreign_key")


def dq_primary_keys(tables: Mapping[str, DataFrame],
                    keys: Mapping[str, str] | None = None) -> DataFrame:
    """Rows minus distinct non-null keys, per single-column key: every null key is surplus."""
    keys = keys or {n: s.key[0] for n, s in TABLES.items() if n in tables and len(s.key) == 1}
    frames = [
        _profile(tables[name], name, [("_distinct", F.countDistinct(key))]).select(
            "table_name", F.lit(key).alias("target"), F.col("_rows").alias("total_rows"),
            (F.col("_rows") - F.col("_distinct")).alias("violations"))
        for name, key in keys.items()
    ]
    return _finish(_union(frames), "primary_key")


def dq_composite_keys(tables: Mapping[str, DataFrame],
                      keys: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Rows minus distinct key tuples, nulls comparing equal, per composite key."""
    keys = keys or {n: s.key for n, s in TABLES.items() if n in tables and len(s.key) > 1}
    frames = [
        _profile(tables[name], name, [("_distinct", F.countDistinct(F.struct(*cols)))]).select(
            "table_name", F.lit(",".join(cols)).alias("target"), F.col("_rows").alias("total_rows"),
            (F.col("_rows") - F.col("_distinct")).alias("violations"))
        for name, cols in keys.items()
    ]
    return _finish(_union(frames), "composite_key")


def table_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table from one scan of it: rows, and nulls per required column."""
    frames = []
    for name, df in tables.items():
        nulls = [F.struct(F.lit(c).alias("target"), F.count_if(F.col(c).isNull()).alias("violations"))
                 for c in TABLES[name].required]
        empty = F.array().cast("array<struct<target:string,violations:bigint>>")
        frames.append(df.agg(F.count(F.lit(1)).alias("total_rows"), (F.array(*nulls) if nulls else empty).alias("nulls"))
                      .select(F.lit(name).alias("table_name"), "total_rows", "nulls"))
    return _union(frames)


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(check_type, table_name, target, total_rows, violations) of all primary, composite and
    foreign keys.

    Keys of large tables are dealt by value, a bounded number to a task, and the references to them
    likewise. A composite key is dealt once, for itself and for the reference in its first column."""
    counts = {name: df.count() for name, df in tables.items()}
    large = {name for name, n in counts.items() if n > partitions.ROWS_A_TASK}

    def held(name: str, *columns: str, dealt: bool) -> DataFrame:
        rows = tables[name].select(*columns).where(F.col(columns[0]).isNotNull())
        return partitions.deal(rows, max(counts.values()), columns[0]) if dealt else rows

    def parents(fk: ForeignKey) -> DataFrame:
        return held(fk.parent, fk.parent_key, dealt=fk.parent in large).select(F.col(fk.parent_key).alias(fk.column))

    def figure(check_type: str, table: str, target: str, violations: Column) -> Column:
        return F.struct(F.lit(check_type).alias("check_type"), F.lit(table).alias("table_name"),
                        F.lit(target).alias("target"), F.lit(counts[table]).cast("bigint").alias("total_rows"),
                        violations.cast("bigint").alias("violations"))

    frames = []
    for name in tables:
        key, rows = TABLES[name].key, F.count(F.lit(1)).alias("rows")
        keys = held(name, *key, dealt=name in large).groupBy(*key).agg(rows)
        rule, found = "composite_key" if len(key) > 1 else "primary_key", []
        if len(key) > 1:
            for fk in (fk for fk in FOREIGN_KEYS if fk.table == name and fk.column == key[0]):
                keys = keys.join(parents(fk).distinct().withColumn("known", F.lit(True)), fk.column, "left")
                orphans = F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("rows"))), F.lit(0))
                found.append(figure("foreign_key", name, fk.label, orphans))
            without = tables[name].where(F.col(key[0]).isNull()).groupBy(*key).agg(rows)
            keys = keys.unionByName(without.withColumn("known", F.lit(True)), allowMissingColumns=True)
        found.append(figure(rule, name, ",".join(key), F.lit(counts[name]) - F.count(F.lit(1))))
        frames.append(keys.agg(F.array(*found).alias("found")).select(F.inline("found")))
    for fk in FOREIGN_KEYS:
        if len(TABLES[fk.table].key) == 1 or fk.column != TABLES[fk.table].key[0]:
            orphans = held(fk.table, fk.column, dealt=fk.parent in large).join(parents(fk), fk.column, "left_anti")
            frames.append(orphans.agg(F.array(figure("foreign_key", fk.table, fk.label, F.count(F.lit(1)))).alias("found"))
                          .select(F.inline("found")))
    return _union(frames)


def quality_report(tables: Mapping[str, DataFrame],
                   bounds: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
    """All 38 rules: row counts, null rates, foreign keys, primary and composite keys."""
    ensure_checkpoint_dir(next(iter(tables.values())).sparkSession)
    profiles, keys = table_profiles(tables).checkpoint(), key_violations(tables).checkpoint()
    nulls = profiles.select("table_name", "total_rows", F.inline("nulls")).withColumn(
        "violations", F.when(F.col("total_rows") > 0, F.col("violations")))
    return _union([
        _judge_row_counts(profiles.select("table_name", "total_rows"), bounds),
        _finish(nulls, "null_rate"),
        *[_finish(keys.where(F.col("check_type") == rule), rule) for rule in ("foreign_key", "primary_key", "composite_key")],
    ]).select(*REPORT_COLUMNS)


def enforce(report: DataFrame) -> DataFrame:
    """Materialize the report once, then raise QualityGateFailed if any rule failed.

    The report has one row per rule, so its failed rows are small enough for the driver.
    """
    report = report.checkpoint(eager=True)
    failed = report.where(F.col("status") == "FAIL").collect()
    if failed:
        raise QualityGateFailed(report, failed)
    return report


def quality_gate(tables: Mapping[str, DataFrame],
                 bounds: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
    """Run every rule without stopping early, then pass (return the report) or fail."""
    missing = [n for n in TABLES if tables.get(n) is None]
    if missing:
        raise ValueError(f"missing input tables: {', '.join(missing)}")
    return enforce(quality_report(tables, bounds))


def dq_orphan_rows(tables: Mapping[str, DataFrame],
                   fks: Sequence[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    """The orphan key values behind each foreign-key rule, with the child rows carrying them."""
    frames = [
        orphan_rows(tables[fk.table].groupBy(fk.column).agg(F.count(F.lit(1)).alias("child_rows")),
                    fk.column, tables[fk.parent], fk.parent_key)
        .select(F.lit(fk.qualified).alias("fk"), F.col(fk.column).alias("orphan_key"), "child_rows")
        for fk in fks
    ]
    return _union(frames)


def dq_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, with how many rows and how many different rows."""
    frames = []
    for name, spec in TABLES.items():
        if name not in tables:
            continue
        df = tables[name]
        key_cols = [F.col(k) for k in spec.key]
        key_value = key_cols[0].cast("string") if len(key_cols) == 1 else F.concat_ws(
            ",", *[c.cast("string") for c in key_cols])
        not_null = F.lit(True)
        for c in key_cols:
            not_null = not_null & c.isNotNull()
        keyed = df.where(not_null)
        # Count rows per key first (combined map-side); only keys held twice or more are
        # then compared row by row, so the full rows of the table are not shuffled, and the
        # key is formatted as text for those keys only.
        repeated = (keyed.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("occurrences"))
                    .where(F.col("occurrences") >= 2))
        distinct_rows = (keyed.join(repeated.select(*spec.key), list(spec.key), "left_semi")
                         .groupBy(*spec.key)
                         .agg(F.countDistinct(F.struct(*df.columns)).alias("distinct_rows")))
        frames.append(
            repeated.join(distinct_rows, list(spec.key))
            .select(F.lit(name).alias("table_name"), key_value.alias("key_value"),
                    "occurrences", "distinct_rows"))
    return _union(frames)


def dq_string_lengths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values longer than the declared maximum length (Unicode code points), per column."""
    frames = []
    for name, spec in TABLES.items():
        if name not in tables or not spec.lengths:
            continue
        prof = tables[name].agg(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(n).alias("max_length"),
                     F.count_if(F.char_length(c) > n).alias("over_length"),
                     F.max(F.char_length(c)).alias("longest")).alias(f"_c{i}")
            for i, (c, n) in enumerate(spec.lengths)])
        frames.append(prof.select(F.inline(F.array(*[f"_c{i}" for i in range(len(spec.lengths))])))
                      .select(F.lit(name).alias("table_name"), "column_name",
                              F.col("max_length").cast("int"), F.col("over_length").cast("bigint"),
                              F.col("longest").cast("int")))
    return _union(frames)


def dq_value_rules(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows judged and rows breaking basic value rules; a null input is not judged."""
    def rule(name, table, judged, broken):
        return tables[table].agg(
            F.count_if(judged).alias("checked"), F.count_if(judged & broken).alias("violations")
        ).select(F.lit(name).alias("rule"), F.lit(table).alias("table_name"), "checked", "violations")

    lines, orders, stock = "order_has_menu_item", "food_order", "inventory"
    return _union([
        rule("quantity_positive", lines, F.col("quantity").isNotNull(), F.col("quantity") < 1),
        rule("points_not_negative", orders, F.col("points").isNotNull(), F.col("points") < 0),
        rule("time_valid", orders, F.col("order_time").isNotNull(),
             ~F.col("order_time").rlike(TIME_PATTERN)),
        rule("expiry_after_purchase", stock,
             F.col("expiration_date").isNotNull() & F.col("date_purchased").isNotNull(),
             F.col("expiration_date") < F.col("date_purchased")),
    ])
