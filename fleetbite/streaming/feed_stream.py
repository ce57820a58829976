"""The order feed as a stream of export files.

Every job writes each micro-batch into its own `epoch=<id>` folder with overwrite, from
`foreachBatch`. A batch re-run after a stop gets the same epoch id and replaces its own
output, and the checkpoint folder records which files and epochs are done, so every feed row
lands exactly once whatever stops and restarts happen between batches.

The de-duplicating job runs in update mode: each epoch holds the order ids it changed with
their running values, and the result is the latest value per id. Jobs with a small result
(one row per truck or per business day) rewrite the whole result each epoch, and the result
is the last epoch's.

Lateness is judged per export batch: a row is late when its business day is more than a
week before the latest day of all earlier batches. Spark's own late-row filter lags one
micro-batch behind that (it ignores the latest day of the immediately preceding batch), so
the daily counts track the watermark themselves, per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbite.functions.ranking import prefix_before
from fleetbite.schema import ORDER_FEED, path_exists
from fleetbite.sources.feed import TYPED_COLUMNS, conform_feed, type_feed

# A fed row is late when its business day is more than this many days before the latest
# business day of all earlier batches.
LATE_AFTER_DAYS = 7


def read_feed_stream(spark: SparkSession, source: str, files_per_batch: int = 1000) -> DataFrame:
    """The raw feed files under `source` as a stream, oldest file first, at most
    `files_per_batch` files per micro-batch. Results do not depend on how files are grouped
    into micro-batches, only on export batches arriving in batch_id order."""
    return (spark.readStream.schema(ORDER_FEED.struct)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def _run(writer, checkpoint: str):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _epoch_writer(*targets: str):
    """A foreachBatch function writing frame k of the batch to `targets[k]/epoch=<id>`."""
    def write(batch: DataFrame, epoch_id: int, frames):
        for frame, target in zip(frames(batch), targets):
            frame.write.mode("overwrite").parquet(f"{target.rstrip('/')}/epoch={epoch_id}")
    return write


def ingest_feed_stream(spark: SparkSession, source: str, table: str, quarantine: str,
                       checkpoint: str) -> None:
    """Type every arriving feed row; append accepted rows to `table` and rejects, with the
    failing columns, to `quarantine`. Processes what has arrived, then returns."""
    def frames(typed: DataFrame):
        ok = typed.where(F.size("failed_columns") == 0).select(
            "batch_id", *[F.col(f"_t_{c}").alias(c) for c in TYPED_COLUMNS[1:]])
        bad = typed.where(F.size("failed_columns") > 0).select(
            "batch_id", *ORDER_FEED.column_names[1:], "failed_columns")
        return ok, bad

    write = _epoch_writer(table, quarantine)

    def write_typed(batch: DataFrame, epoch_id: int):
        typed = type_feed(batch).persist()
        try:
            write(typed, epoch_id, frames)
        finally:
            typed.unpersist()

    _run(read_feed_stream(spark, source).writeStream.foreachBatch(write_typed), checkpoint)


def read_epochs(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by an epoch-writing stream, without the epoch column."""
    return spark.read.parquet(path).drop("epoch")


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The final state of an update-mode stream: for each key, its row from the last epoch."""
    df = spark.read.parquet(path)
    values = [c for c in df.columns if c not in keys and c != "epoch"]
    last = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _run_update(spark, stream: DataFrame, out: str, checkpoint: str) -> None:
    write = _epoch_writer(out)
    _run(stream.writeStream.outputMode("update")
         .foreachBatch(lambda b, e: write(b, e, lambda x: (x,))), checkpoint)


def batch_watermarks(batch_dates: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per batch_id: the latest business day of all earlier batches minus `days` (null for
    the first batch). `batch_dates` holds (batch_id, max_date), one row per batch; the
    running maximum is a distributed prefix aggregate over those rows."""
    return prefix_before(batch_dates, "batch_id", "_prior", "max_date", how="max").select(
        "batch_id", F.date_sub(F.col("_prior"), days).alias("watermark"))


def _batch_dates(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("batch_id").agg(F.max("order_date").alias("max_date"))


def _epochs_before(spark: SparkSession, path: str, epoch_id: int) -> list[int]:
    """Epoch numbers below `epoch_id` that have a folder under `path`."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return [int(n[6:]) for n in names if n.startswith("epoch=") and int(n[6:]) < epoch_id]


def _previous_epoch(spark: SparkSession, path: str, epoch_id: int) -> DataFrame | None:
    """What the latest epoch before `epoch_id` wrote under `path`, if any. Epoch ids run
    consecutively, so the folder of epoch_id - 1 is tried before any listing."""
    before = f"{path}/epoch={epoch_id - 1}"
    if epoch_id > 0 and path_exists(spark, before):
        return spark.read.parquet(before)
    earlier = _epochs_before(spark, path, epoch_id)
    return spark.read.parquet(f"{path}/epoch={max(earlier)}") if earlier else None


def read_latest_epoch(spark: SparkSession, path: str) -> DataFrame:
    """The output of the last epoch written under `path`."""
    epochs = _epochs_before(spark, path, 2**62)
    if not epochs:
        raise ValueError(f"{path}: no epoch has been written yet")
    return spark.read.parquet(f"{path}/epoch={max(epochs)}")


def stream_daily_orders(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Running count of accepted fed rows per business day, dropping rows more than a week
    behind the watermark; returns the counts once the available feed is processed.

    The watermark of a batch is the latest business day of all earlier batches minus a week.
    Export batches arrive in batch_id order, so everything earlier micro-batches saw fits in
    one row: the last batch id, its latest day, and the latest day of all batches before it
    (the last batch may continue into the next micro-batch). Each micro-batch reads that row
    from the previous epoch, writes its own under `marks` and its per-day counts under
    `counts`, both in its epoch folder, so a re-run epoch sees exactly what it saw the
    first time.
    """
    marks_dir, counts_dir = f"{out}/marks", f"{out}/counts"

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        accepted = conform_feed(batch).select("batch_id", "order_date").persist()
        dates = _batch_dates(accepted)
        prev = _previous_epoch(spark, marks_dir, epoch_id)
        if prev is not None:
            carried = prev.select(F.col("last_batch").alias("batch_id"),
                                  F.col("last_max").alias("max_date")).unionByName(
                prev.select((F.col("last_batch") - 1).alias("batch_id"),
                            F.col("prior_max").alias("max_date")))
            dates = dates.unionByName(carried).groupBy("batch_id").agg(
                F.max("max_date").alias("max_date"))
        dates = dates.persist()
        marks = batch_watermarks(dates)
        kept = (accepted.where(F.col("order_date").isNotNull())
                .join(marks, "batch_id")
                .where(F.col("watermark").isNull() | (F.col("order_date") >= F.col("watermark"))))
        counts = kept.groupBy("order_date").agg(F.count(F.lit(1)).alias("order_count"))
        total = _previous_epoch(spark, counts_dir, epoch_id)
        if total is not None:
            counts = counts.unionByName(total).groupBy("order_date").agg(
                F.sum("order_count").cast("bigint").alias("order_count"))
        counts.write.mode("overwrite").parquet(f"{counts_dir}/epoch={epoch_id}")
        last = dates.agg(F.max("batch_id")).scalar()
        (dates.agg(last.alias("last_batch"),
                   F.max(F.when(F.col("batch_id") == last, F.col("max_date"))).alias("last_max"),
                   F.max(F.when(F.col("batch_id") < last, F.col("max_date"))).alias("prior_max"))
         .write.mode("overwrite").parquet(f"{marks_dir}/epoch={epoch_id}"))
        dates.unpersist()
        accepted.unpersist()

    _run(read_feed_stream(spark, source).writeStream.foreachBatch(per_batch), checkpoint)
    return read_latest_epoch(spark, counts_dir)


def stream_order_dedup(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Per fed order id: the first batch that held it and the number of accepted copies."""
    rows = conform_feed(read_feed_stream(spark, source)).where(F.col("order_id").isNotNull())
    seen = rows.groupBy("order_id").agg(F.min("batch_id").alias("first_batch"),
                                        F.count(F.lit(1)).alias("copies"))
    _run_update(spark, seen, out, checkpoint)
    return latest_per_key(spark, out, ["order_id"])


def stream_points_by_truck(spark: SparkSession, source: str, patron: DataFrame, out: str,
                           checkpoint: str) -> DataFrame:
    """Running count and points total of fed orders per home truck of the customer, each
    arriving row joined to the (static) patron table."""
    homes = (patron.select("customer_id", "truck_id").dropDuplicates(["customer_id"])
             .where(F.col("truck_id").isNotNull()))
    rows = conform_feed(read_feed_stream(spark, source)).join(homes, "customer_id")
    totals = rows.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("feed_orders"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("points_total"))
    # One row per truck: complete mode rewrites the whole (small) result every epoch.
    write = _epoch_writer(out)
    _run(totals.writeStream.outputMode("complete")
         .foreachBatch(lambda b, e: write(b, e, lambda x: (x,))), checkpoint)
    return read_latest_epoch(spark, out)


def late_feed_rows(feed: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Accepted feed rows more than `days` days behind the latest business day of all
    earlier batches (the watermark the stream holds when the row's batch arrives)."""
    accepted = conform_feed(feed)
    marks = batch_watermarks(_batch_dates(accepted), days)
    return (accepted.join(marks, "batch_id")
            .where(F.col("order_date") < F.col("watermark"))
            .select("batch_id", "order_id", "order_date", "watermark"))
