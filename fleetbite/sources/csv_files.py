"""Header CSV files: load by header name into text columns, type them by the table
registry, and export tables with a fixed column order.

CSV options are spelled out because Spark's defaults differ from the usual CSV rules: the
writer trims spaces and escapes quotes with a backslash unless told otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbite.schema import TableSpec

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def csv_load(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read header CSV files as text, binding `columns` by header name (whatever their
    position; extra columns are dropped) and turning empty fields into nulls.

    Every value is read as a string without schema inference, so nothing is altered: spaces,
    case and accents stay, and a doubled quote inside a quoted field reads as one quote.
    """
    frames = []
    for header, files in files_by_header(spark, path):
        raw = spark.read.options(**READ_OPTIONS).csv(files)
        missing = [c for c in columns if c not in raw.columns]
        if missing:
            raise ValueError(f"{path}: header {header} lacks columns {missing}")
        frames.append(raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns]))
    if not frames:
        raise ValueError(f"{path}: no header")
    return reduce(DataFrame.unionByName, frames)


def first_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, header): the first line of each file under `path`."""
    lines = (spark.read.text(path).where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("_metadata.file_path").alias("file"), "value",
                     F.monotonically_increasing_id().alias("line")))
    # Only numbers are compared: to find the least line with its text, Spark would sort all lines.
    starts = lines.groupBy("file").agg(F.min("line").alias("line"))
    return lines.join(F.broadcast(starts), ["file", "line"]).select("file", F.col("value").alias("header"))


def files_by_header(spark: SparkSession, path: str) -> list[tuple[str, str | list[str]]]:
    """The distinct first lines of the files under `path`, each with its files. If all files
    agree, as exports of one job do, that is `path` itself."""
    first = first_lines(spark, path)
    headers = [r["header"] for r in first.select("header").distinct().collect()]
    if len(headers) == 1:
        return [(headers[0], path)]
    return [(h, [r["file"] for r in first.where(F.col("header") == h).select("file").collect()])
            for h in sorted(headers)]


def type_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast text columns to the declared types of `spec`. Values that do not parse become
    null (try_cast), so no row is dropped; lengths are not enforced here."""
    out = []
    for col in spec.columns:
        if col.name not in df.columns:
            out.append(F.lit(None).cast(col.dtype).alias(col.name))
        elif col.dtype == "string":
            out.append(F.col(col.name))
        elif col.dtype == "date":
            out.append(F.try_to_date(F.col(col.name), "yyyy-MM-dd").alias(col.name))
        else:
            out.append(F.expr(f"try_cast(trim(`{col.name}`) AS {col.dtype})").alias(col.name))
    return df.select(*out)


def csv_export(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Overwrite `path` with header CSV files: fixed column order, ISO dates, null as an
    empty field, text as stored. A field is quoted only when it holds a comma, a quote or a
    line break, and a quote inside it is doubled. Every file starts with the header."""
    columns = list(columns or df.columns)
    df.select(*columns).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    """The data lines of written CSV files as text, header lines left out."""
    return spark.read.text(path).where(F.col("value") != F.lit(header)).select(
        F.col("value").alias("line"))
