"""Feed streams over export files delivered in two parts with a stop in between, checked
against the same results computed in one batch pass. Feed rows are made up for the test."""

import glob
import os
from collections import Counter
from datetime import date, timedelta

from pyspark.sql import functions as F

from fleetbite.schema import ORDER_FEED
from fleetbite.sources.feed import conform_feed, reject_feed
from fleetbite.streaming import feed_stream
from tests.conftest import frame


def feed_rows():
    rows = []
    start = date(2025, 11, 1)
    for b in range(1, 7):
        for k in range(6):
            day = start + timedelta(days=4 * b + k)
            rows.append((b, str(100 * b + k), day.isoformat(), "12:00:00", "Pickup", str(k), str(k % 3)))
        # late rows: a week and more behind the latest day of earlier batches
        rows.append((b, str(900 + b), (start + timedelta(days=4 * b - 9)).isoformat(), "12:00:00",
                     "Pickup", "1", "1"))
        rows.append((b, str(800 + b), (start + timedelta(days=4 * b - 3)).isoformat(), "12:00:00",
                     "Pickup", "", "2"))
        rows.append((b, "7", "", "12:00:00", "", "", "9"))
        rows.append((b, "x1", "2025-02-30", "7:5", "Pickup", "1e3", "1"))
    rows.append((6, "7", "2025-11-28", "12:00:00", "Pickup", "2", "1"))
    return rows


def deliver(spark, df, folder, batches):
    for b in batches:
        target = f"{folder}/part={b:06d}"
        df.where(F.col("batch_id") == b).coalesce(1).write.mode("overwrite").parquet(target)
        for f in glob.glob(f"{target}/*.parquet"):
            os.utime(f, (1_700_000_000 + b, 1_700_000_000 + b))


def two_parts(spark, scratch, run):
    df = frame(spark, "order_feed", feed_rows()).select(*ORDER_FEED.column_names)
    source = f"{scratch}/incoming"
    deliver(spark, df, source, [1, 2, 3])
    run(source)
    deliver(spark, df, source, [4, 5, 6])
    return run(source), df


def counted(df, cols):
    def hashable(v):
        return tuple(v) if isinstance(v, list) else v
    return Counter(tuple(hashable(r[c]) for c in cols) for r in df.collect())


def test_ingest_appends_each_row_once_and_quarantines_rejects(spark, scratch):
    out = f"{scratch}/out"

    def run(source):
        feed_stream.ingest_feed_stream(spark, source, f"{out}/orders", f"{out}/bad", f"{out}/_cp")
        return feed_stream.read_epochs(spark, f"{out}/orders")

    got, raw = two_parts(spark, scratch, run)
    cols = got.columns
    assert counted(got, cols) == counted(conform_feed(raw), cols)
    bad = feed_stream.read_epochs(spark, f"{out}/bad")
    assert counted(bad, bad.columns) == counted(reject_feed(raw).select(*bad.columns), bad.columns)


def test_daily_orders_drop_rows_a_week_behind(spark, scratch):
    out = f"{scratch}/out"
    got, raw = two_parts(spark, scratch, lambda s: feed_stream.stream_daily_orders(
        spark, s, f"{out}/counts", f"{out}/_cp"))
    late = feed_stream.late_feed_rows(raw)
    assert late.count() >= 5
    kept = (conform_feed(raw).where(F.col("order_date").isNotNull())
            .select("batch_id", "order_id", "order_date")
            .exceptAll(late.select("batch_id", "order_id", "order_date")))
    want = kept.groupBy("order_date").agg(F.count(F.lit(1)).alias("order_count"))
    assert counted(got, ["order_date", "order_count"]) == counted(want, ["order_date", "order_count"])


def test_dedup_and_points_streams_match_batch_results(spark, scratch):
    out = f"{scratch}/out"
    got, raw = two_parts(spark, scratch, lambda s: feed_stream.stream_order_dedup(
        spark, s, f"{out}/seen", f"{out}/_cp"))
    want = (conform_feed(raw).where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.min("batch_id").alias("first_batch"), F.count(F.lit(1)).alias("copies")))
    cols = ["order_id", "first_batch", "copies"]
    assert counted(got, cols) == counted(want, cols)
    assert {r["copies"] for r in got.where("order_id = 7").collect()} == {7}

    patron = frame(spark, "patron", [(0, "A", "X", None, 1), (0, "A", "X", None, 1),
                                     (1, "B", "Y", None, 2), (2, "C", "Z", None, None)])
    out2 = f"{scratch}/out2"
    scratch2 = f"{scratch}/second"
    got, raw = two_parts(spark, scratch2, lambda s: feed_stream.stream_points_by_truck(
        spark, s, patron, f"{out2}/totals", f"{out2}/_cp"))
    rows = {r["truck_id"]: (r["feed_orders"], r["points_total"]) for r in got.collect()}
    accepted = conform_feed(raw).collect()
    want = {}
    for r in accepted:
        truck = {0: 1, 1: 2}.get(r["customer_id"])
        if truck is not None:
            n, p = want.get(truck, (0, 0))
            want[truck] = (n + 1, p + (r["points"] or 0))
    assert rows == want


def test_daily_orders_do_not_depend_on_micro_batch_grouping(spark, scratch):
    df = frame(spark, "order_feed", feed_rows()).select(*ORDER_FEED.column_names)
    late = feed_stream.late_feed_rows(df)
    want = (conform_feed(df).where(F.col("order_date").isNotNull())
            .select("batch_id", "order_id", "order_date")
            .exceptAll(late.select("batch_id", "order_id", "order_date"))
            .groupBy("order_date").agg(F.count(F.lit(1)).alias("order_count")))
    source = f"{scratch}/incoming"
    # batch 3 is split over two files delivered at different times
    deliver(spark, df.where("batch_id < 3 OR (batch_id = 3 AND order_id < '303')"), source, [1, 2, 3])
    out = f"{scratch}/out"
    feed_stream.stream_daily_orders(spark, source, f"{out}/counts", f"{out}/_cp")
    rest = df.where("batch_id > 3 OR (batch_id = 3 AND NOT order_id < '303')")
    for b in (3, 4, 5, 6):
        target = f"{source}/part={100 + b:06d}"
        rest.where(F.col("batch_id") == b).coalesce(1).write.mode("overwrite").parquet(target)
        for f in glob.glob(f"{target}/*.parquet"):
            os.utime(f, (1_700_000_100 + b, 1_700_000_100 + b))
        feed_stream.stream_daily_orders(spark, source, f"{out}/counts", f"{out}/_cp")
    got = feed_stream.stream_daily_orders(spark, source, f"{out}/counts", f"{out}/_cp")
    assert counted(got, ["order_date", "order_count"]) == counted(want, ["order_date", "order_count"])
