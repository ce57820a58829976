"""Loading only the rows that satisfy every declared key and required value.

Tables are loaded parents first, so a row is judged once its parents are. Where tables refer to
each other in a circle (a truck's owner is an employee, who works on a truck), their rejected
rows are followed through the references until no further row falls.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetbite.functions.exprs import left_join_keyed
from fleetbite.operators.quality import QualityGateFailed, quality_gate
from fleetbite.schema import FOREIGN_KEYS, TABLES, TableSpec
from fleetbite.session import ensure_checkpoint_dir

KEPT, OWN_FAULT, DEPENDENT = "kept", "own_fault", "dependent"
# Up to so many broken references are sent to every task; a row needs about 50 bytes there.
FEW_REFERENCES = 1_000_000


def load_order() -> list[list[str]]:
    """The tables in groups: parents before children, tables of a circle together."""
    above = {name: {fk.parent for fk in FOREIGN_KEYS if fk.table == name} for name in TABLES}
    for _ in TABLES:
        above = {name: parents.union(*(above[p] for p in parents)) for name, parents in above.items()}
    groups = {frozenset({name} | {p for p in above[name] if name in above[p]}) for name in TABLES}
    return [sorted(g) for g in sorted(groups, key=lambda g: (len(set().union(*(above[n] for n in g))), sorted(g)))]


def one_row_per_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Of the rows that share a key, the one with the most required values, then the greatest."""
    filled = sum((F.col(c).isNotNull().cast("int") for c in spec.required), F.lit(0))
    rest = [c for c in spec.column_names if c not in spec.key]
    return (df.groupBy(*spec.key).agg(F.max(F.struct(filled.alias("_filled"), *rest)).alias("_row"))
            .select(*[c if c in spec.key else F.col("_row")[c].alias(c) for c in spec.column_names]))


def _with_broken(rows: DataFrame, given: DataFrame, parent: DataFrame, column: str, missing: str) -> DataFrame:
    """Add column `missing`: true if the reference in `column` leads to no row of the parent, false
    if it leads to a rejected one, null if nothing is wrong with it.

    Only broken references are joined with the rows. They are few as a rule, and the rows then stay
    where they are."""
    broken = (given.select(column).where(F.col(column).isNotNull()).distinct().join(parent, column, "left")
              .where(~F.coalesce("kept", F.lit(False))).select(column, F.col("kept").isNull().alias(missing)).checkpoint())
    if broken.count() <= FEW_REFERENCES:
        return rows.join(F.broadcast(broken), column, "left")
    return left_join_keyed(rows, broken, column)


def _judged(given: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """One row per key with column verdict, given which keys of the parents are kept so far.

    Rows with a key of several columns are dealt by its first, so they meet that column's parent
    without another shuffle. Those without a value there are grouped apart, not in one task."""
    if len(spec.key) == 1:
        return _verdicts(one_row_per_key(given, spec), given, spec, parents)
    first = F.col(spec.key[0])
    parts = given.where(first.isNotNull()).repartition(first), given.where(first.isNull())
    present, absent = (_verdicts(one_row_per_key(part, spec), given, spec, parents) for part in parts)
    return present.unionByName(absent)


def _verdicts(rows: DataFrame, given: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    own, dependent = F.lit(False), F.lit(False)
    for column in {*spec.key, *spec.required}:
        own = own | F.col(column).isNull()
    for i, fk in enumerate(fk for fk in FOREIGN_KEYS if fk.table == spec.name):
        parent, missing = parents[fk.parent].select(F.col(fk.parent_key).alias(fk.column), "kept"), f"_missing{i}"
        if fk.column == spec.key[0]:
            wrong = F.when(F.col(fk.column).isNotNull() & ~F.coalesce("kept", F.lit(False)), F.col("kept").isNull())
            rows = rows.join(parent, fk.column, "left").withColumn(missing, wrong).drop("kept")
        else:
            rows = _with_broken(rows, given, parent, fk.column, missing)
        own = own | F.coalesce(missing, F.lit(False))
        dependent = dependent | F.col(missing).isNotNull()
    verdict = F.when(own, OWN_FAULT).when(dependent, DEPENDENT).otherwise(KEPT)
    return rows.select(*spec.column_names, verdict.alias("verdict"))


def _fallen(rows: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, key) of the kept rows that refer to rejected ones, directly or through others."""
    spark = next(iter(rows.values())).sparkSession
    links = spark.createDataFrame([], "table_name string, key bigint, parent string, parent_key bigint")
    rejected = spark.createDataFrame([], "table_name string, key bigint")
    for name, df in rows.items():
        key = F.col(TABLES[name].key[0]).alias("key")
        rejected = rejected.unionByName(df.where(F.col("verdict") != KEPT).select(F.lit(name).alias("table_name"), key))
        for fk in FOREIGN_KEYS:
            if fk.table == name and fk.parent in rows:
                links = links.unionByName(df.where((F.col("verdict") == KEPT) & F.col(fk.column).isNotNull()).select(
                    F.lit(name).alias("table_name"), key, F.lit(fk.parent).alias("parent"),
                    F.col(fk.column).alias("parent_key")))
    links, latest = links.checkpoint(), rejected.checkpoint()
    fallen = latest.limit(0)
    while True:
        parents = latest.select(F.col("table_name").alias("parent"), F.col("key").alias("parent_key"))
        latest = (links.join(parents, ["parent", "parent_key"], "left_semi").select("table_name", "key").distinct()
                  .join(fallen, ["table_name", "key"], "left_anti").checkpoint())
        if latest.isEmpty():
            return fallen
        fallen = fallen.unionByName(latest).checkpoint()


def read_rows(spark: SparkSession, target: str, name: str, verdict: str = KEPT) -> DataFrame:
    """The rows of a table that a clean load kept, or those that it put aside."""
    schema = T.StructType([*TABLES[name].struct.fields, T.StructField("verdict", T.StringType())])
    return (spark.read.schema(schema).parquet(f"{target}/{name}")
            .where(F.col("verdict") == verdict).drop("verdict"))


def clean_load(spark: SparkSession, tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write the seven tables to `target`, rows that cannot be kept apart from the others, and
    check the kept ones with the quality gate.

    Kept is the largest set of rows whose required values are all there and whose references
    all lead to kept rows, with one row per key. Returns one row per key that has none:
    table_name, key_id (order_id for lines), menu_item_id (for lines) and own_fault, false if the
    row only falls with others. Raises QualityGateFailed with these rows as `rejected` if a rule
    fails, which only an empty table can cause.
    """
    missing = [n for n in TABLES if tables.get(n) is None]
    if missing:
        raise ValueError(f"missing input tables: {', '.join(missing)}")
    ensure_checkpoint_dir(spark)
    settled: dict[str, DataFrame] = {}
    for group in load_order():
        circle = any(fk.table in group and fk.parent in group for fk in FOREIGN_KEYS)
        parents = settled | {name: tables[name].select(*TABLES[name].key).distinct().withColumn("kept", F.lit(True))
                             for name in group}
        rows = {name: _judged(tables[name], TABLES[name], parents) for name in group}
        if circle:
            rows = {name: df.checkpoint() for name, df in rows.items()}
            fallen = _fallen(rows)
            for name, df in rows.items():
                key = TABLES[name].key[0]
                falls = fallen.where(F.col("table_name") == name).select(F.col("key").alias(key), F.lit(True).alias("_falls"))
                rows[name] = (df.join(falls, key, "left")
                              .withColumn("verdict", F.when(F.col("_falls"), DEPENDENT).otherwise(F.col("verdict")))
                              .select(*df.columns))
        for name, df in rows.items():
            df.write.mode("overwrite").partitionBy("verdict").parquet(f"{target}/{name}")
            keys = TABLES[name].key
            settled[name] = read_rows(spark, target, name).select(*keys, F.lit(True).alias("kept"))
            for verdict in (OWN_FAULT, DEPENDENT):
                settled[name] = settled[name].unionByName(
                    read_rows(spark, target, name, verdict).select(*keys, F.lit(False).alias("kept")))
    report = None
    for name, spec in TABLES.items():
        for verdict in (OWN_FAULT, DEPENDENT):
            second = F.col(spec.key[1]) if len(spec.key) > 1 else F.lit(None).cast("bigint")
            found = read_rows(spark, target, name, verdict).select(
                F.lit(name).alias("table_name"), F.col(spec.key[0]).alias("key_id"), second.alias("menu_item_id"),
                F.lit(verdict == OWN_FAULT).alias("own_fault"))
            report = report.unionByName(found) if report else found
    try:
        quality_gate({name: read_rows(spark, target, name) for name in TABLES})
    except QualityGateFailed as failure:
        failure.rejected = report
        raise
    return report
