"""Clean loads, versions, stock use, running totals and profiles against plain recounts."""

import collections
import datetime as dt
import random
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetbite.operators import drawdown, profiles
from fleetbite.plans import clean_load, commits, running_revenue, snapshots
from fleetbite.plans.feed_merge import merge_order_feed
from fleetbite.operators.quality import QualityGateFailed
from fleetbite.schema import FOREIGN_KEYS, TABLES, load_tables, read_table
from fleetbite.sources.feed import conform_feed

from .conftest import bundle, data_dir, frame

DAY = dt.date(2025, 1, 1)


def largest_consistent_set(tables):
    """Keys kept and rejected, from lists of dicts with one row per key, by repeated checking."""
    keys = {n: TABLES[n].key for n in tables}
    kept = {n: {tuple(r[k] for k in keys[n]): r for r in rows} for n, rows in tables.items()}
    given = {n: {r[keys[n][0]] for r in rows} for n, rows in tables.items()}
    own = {(n, k) for n, rows in kept.items() for k, r in rows.items()
           if any(r[c] is None for c in TABLES[n].required)
           or any(r[fk.column] is not None and r[fk.column] not in given[fk.parent]
                  for fk in FOREIGN_KEYS if fk.table == n)}
    rejected = set()
    fallen = own
    while fallen:
        rejected |= fallen
        for n, k in fallen:
            del kept[n][k]
        alive = {n: {k[0] for k in rows} for n, rows in kept.items()}
        fallen = {(n, k) for n, rows in kept.items() for k, r in rows.items()
                  if any(r[fk.column] is not None and r[fk.column] not in alive[fk.parent]
                         for fk in FOREIGN_KEYS if fk.table == n)}
    return kept, {(n, k[0], k[1] if len(k) > 1 else None, (n, k) in own) for n, k in rejected}


def made_up_tables(spark, rng):
    """Small tables in which owners, trucks and bosses refer to each other in circles."""
    def ref(n):
        return rng.choice([None, *range(1, n + 1), *range(1, n + 1), n + 1])

    trucks = [(i, "T", None if rng.random() < 0.1 else "x", ref(20)) for i in range(1, 9)]
    staff = [(i, "A", None if rng.random() < 0.05 else "B", None, None, 1, "Owner", rng.randrange(1, 9), ref(20))
             for i in range(1, 21)]
    patrons = [(i, "A", "B", None, ref(8)) for i in range(1, 20)]
    items = [(i, "dish", Decimal("2.50"), 1, ref(8)) for i in range(1, 15)]
    orders = [(i, DAY, "10:00:00", None, 1, ref(19)) for i in range(1, 40)]
    lines = {(rng.randrange(1, 41), rng.randrange(1, 16)): rng.choice([None, 1, 2]) for _ in range(80)}
    lots = [(i, "salt", None, None, ref(8), ref(14)) for i in range(1, 30)]
    rows = dict(truck=trucks, employee=staff, patron=patrons, menu_item=items, food_order=orders,
                order_has_menu_item=[(*k, q) for k, q in lines.items()], inventory=lots)
    return rows, bundle(spark, **{n: r + r[:3] for n, r in rows.items()}).by_name()


def as_dicts(rows):
    return {n: [dict(zip(TABLES[n].column_names, r, strict=True)) for r in found] for n, found in rows.items()}


def check_clean_load(spark, tables, rows, target):
    kept, rejected = largest_consistent_set(rows)
    try:
        found = clean_load.clean_load(spark, tables, target)
        assert all(kept.values())
    except QualityGateFailed as failure:
        assert not all(kept.values()) and {r["check_type"] for r in failure.failed} == {"row_count"}
        found = failure.rejected
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == rejected
    for name, expected in kept.items():
        got = [tuple(r) for r in clean_load.read_rows(spark, target, name).collect()]
        assert sorted(got, key=str) == sorted((tuple(r.values()) for r in expected.values()), key=str)
    return rejected


def test_parents_load_before_children():
    order = clean_load.load_order()
    assert ["employee", "truck"] in order and sum(order, []).__len__() == len(TABLES)
    place = {n: i for i, group in enumerate(order) for n in group}
    assert all(place[fk.parent] <= place[fk.table] for fk in FOREIGN_KEYS)


@pytest.mark.parametrize("seed", [1, 2])
def test_clean_load_keeps_the_largest_consistent_set(spark, scratch, seed):
    rows, tables = made_up_tables(spark, random.Random(seed))
    rejected = check_clean_load(spark, tables, as_dicts(rows), scratch)
    assert {own for *_, own in rejected} == {True, False}


def test_clean_load_takes_the_filled_line(spark, scratch):
    rows = dict(truck=[(1, "T", "x", None)], employee=[(1, "A", "B", None, None, 1, None, 1, None)],
                patron=[(1, "A", "B", None, 1)], menu_item=[(1, "d", Decimal("1.00"), 1, 1), (2, "e", Decimal("1.00"), 1, 1)],
                food_order=[(1, DAY, "10:00:00", None, 1, 1)], inventory=[(1, "salt", None, None, 1, 1)],
                order_has_menu_item=[(1, 1, None), (1, 1, 2), (1, 1, None), (1, 2, None)])
    found = clean_load.clean_load(spark, bundle(spark, **rows).by_name(), scratch)
    assert [tuple(r) for r in found.collect()] == [("order_has_menu_item", 1, 2, True)]
    assert [tuple(r) for r in clean_load.read_rows(spark, scratch, "order_has_menu_item").collect()] == [(1, 1, 2)]


def test_readers_see_whole_published_versions(spark, scratch):
    good = dict(truck=[(1, "T", "x", 1)], employee=[(1, "A", "B", None, None, 1, None, 1, None)],
                patron=[(1, "A", "B", None, 1)], menu_item=[(1, "d", Decimal("1.00"), 1, 1)],
                food_order=[(1, DAY, "10:00:00", None, 1, 1)], inventory=[(1, "salt", None, None, 1, 1)],
                order_has_menu_item=[(1, 1, 2)])
    bad = {**good, "patron": good["patron"] * 2}
    more = {**good, "patron": [*good["patron"], (2, "C", "D", None, None)]}

    def load(rows):
        found = snapshots.snapshot_load(spark, bundle(spark, **rows).by_name(), scratch)
        return {r["table_name"]: tuple(r)[1:] for r in found.collect()}

    assert snapshots.published_tables(spark, scratch) is None
    assert load(bad)["patron"] == (2, False, None)
    assert load(good)["patron"] == (1, True, 1)
    reader = snapshots.published_tables(spark, scratch)
    assert load(bad)["patron"] == (2, False, 1)
    # A load that stops before its entry in the log leaves files that no reader finds.
    frame(spark, "patron", more["patron"]).write.parquet(f"{commits.new_folder(scratch)}/patron")
    assert snapshots.published_tables(spark, scratch)["patron"].count() == 1
    assert load(more)["patron"] == load(more)["patron"] == (2, True, 2)
    assert reader["patron"].count() == 1


def test_lots_are_used_first_to_expire_first(spark, scratch):
    rng = random.Random(5)

    def day(low, high):
        return DAY + dt.timedelta(days=rng.randrange(low, high))

    lots = [(i, "salt", None, rng.choice([None, day(3, 40), day(3, 40)]), rng.choice([1, 1, 1, 2]), rng.choice([1, 1, 1, 2, 3]))
            for i in range(1, 200)]
    counts = [(i, rng.randrange(1, 205), day(0, 30), rng.choice([None, -1, 0, 2, 5, 9])) for i in range(1, 500)]
    orders = [(i, day(0, 45), "10:00:00", None, 1, 1) for i in range(1, 300)]
    lines = [(rng.randrange(1, 305), rng.randrange(1, 5), rng.choice([None, -2, 1, 3, 8])) for _ in range(500)]
    lines = list({line[:2]: line for line in lines}.values())
    as_of = DAY + dt.timedelta(days=35)
    t = bundle(spark, menu_item=[(i, "d", Decimal("1.00"), 1, 1) for i in (1, 2, 3)], inventory=lots + lots[:9],
               food_order=orders + orders[:9], order_has_menu_item=lines + lines[:9])
    stock_count = spark.createDataFrame(counts + counts[:9], "count_id bigint, item_id bigint, count_date date, servings int")

    first = {}
    for count_id, item, date, servings in sorted(counts, key=lambda c: (c[2], -c[0])):
        if servings is not None and servings >= 0 and date <= as_of:
            first.setdefault(item, (date, servings))
    held = {i: dict(dish=dish, last=last or dt.date.max, start=first[i][0], size=first[i][1], left=first[i][1], used=None)
            for i, _, _, last, truck, dish in lots if truck == 1 and i in first}
    dates, sold = {o[0]: o[1] for o in orders}, collections.Counter()
    for order, dish, quantity in lines:
        if order in dates and dates[order] <= as_of and quantity and quantity > 0:
            sold[dates[order], dish] += quantity
    for (date, dish), units in sorted(sold.items()):
        for _ in range(units):
            usable = [(lot["last"], i) for i, lot in held.items()
                      if lot["dish"] == dish and lot["left"] and lot["start"] <= date <= lot["last"]]
            if usable:
                lot = held[min(usable)[1]]
                lot["left"], lot["used"] = lot["left"] - 1, date
    expected = {(i, x["dish"], x["size"], x["size"] - x["left"], x["used"], x["left"] if x["last"] < as_of else 0,
                 0 if x["last"] < as_of else x["left"]) for i, x in held.items()}
    found = drawdown.stock_drawdown(t, stock_count, scratch, as_of)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 90
    assert {r["item_id"] for r in spark.read.parquet(scratch).collect()} == {e[0] for e in expected if e[3]}
    # Small ranges of lots put one dish into several parts.
    lots_of = drawdown.stock_lots(t, stock_count, as_of)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        taken = drawdown.servings_taken(t, lots_of, as_of).groupBy("item_id").agg(F.sum("units"), F.max("day"))
        assert {tuple(r) for r in taken.collect()} == {(e[0], e[3], e[4]) for e in expected if e[3]}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_totals_equal_a_full_count_after_every_batch(spark, scratch):
    folder = data_dir("odd")
    t, feed = load_tables(spark, folder), read_table(spark, folder, "order_feed")
    running_revenue.start_totals(t, scratch)
    for last in (0, 2, 7, 7, 99):
        running_revenue.start_totals(t, scratch)
        # Parts without an entry in the log were never finished.
        frame(spark, "order_feed", []).write.parquet(f"{commits.new_folder(scratch)}/totals")
        running_revenue.add_batches(t, feed.where(F.col("batch_id") <= last), scratch)
    found = {}
    for r in running_revenue.total_changes(spark, scratch).collect():
        assert (r["batch_id"], r["truck_id"], r["month"]) not in found
        found[r["batch_id"], r["truck_id"], r["month"]] = tuple(r)[3:]
    con = duckdb.connect()
    for name in ("patron", "menu_item", "order_has_menu_item"):
        con.execute(f"CREATE VIEW {name} AS SELECT DISTINCT * FROM '{folder}/{name}.parquet'")
    con.execute("""CREATE TABLE order_value AS SELECT order_id, sum(price * quantity) AS value
                   FROM order_has_menu_item JOIN menu_item USING (menu_item_id) GROUP BY order_id""")
    totals = {}
    accepted = conform_feed(feed).cache()
    for batch in range(0, 21, 4):
        orders = merge_order_feed(t.food_order, accepted.where(F.col("batch_id") <= batch)).toPandas()
        con.register("merged", orders)
        totals = {r[:2]: r[2:] for r in con.execute("""
            SELECT truck_id, CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE), count(*),
                   CAST(coalesce(sum(points), 0) AS BIGINT), CAST(coalesce(sum(value), 0) AS DECIMAL(27,2))
            FROM merged JOIN (SELECT DISTINCT customer_id, truck_id FROM patron) USING (customer_id)
            LEFT JOIN order_value USING (order_id) WHERE order_date IS NOT NULL GROUP BY 1, 2""").fetchall()}
        latest = {}
        for (b, truck, month), figures in sorted(found.items(), key=lambda f: f[0][0]):
            if b <= batch:
                latest[truck, month] = figures
        assert {k: v for k, v in latest.items() if any(v)} == {k: v for k, v in totals.items() if any(v)}
    now = {tuple(r)[:2]: tuple(r)[2:] for r in running_revenue.current_totals(spark, scratch).collect()}
    assert {k: v for k, v in now.items() if v[0]} == totals


def test_profiles_merge_files_and_skip_known_ones(spark, scratch):
    rng = random.Random(6)
    rows = [(rng.choice([None, rng.randrange(-50, 5000)]), Decimal(rng.randrange(999)) / 4, rng.choice(["", "b", "É", None, "B "]),
             DAY + dt.timedelta(days=rng.randrange(400)), None) for _ in range(6000)]
    df = spark.createDataFrame(rows, "n int, price decimal(6,2), name string, day date, nothing bigint")
    df.repartition(5).write.parquet(f"{scratch}/files")
    files = spark.read.parquet(f"{scratch}/files").inputFiles()
    store = f"{scratch}/store"
    assert profiles.add_files(spark, store, {"sales": files[:2]}) == 2
    assert profiles.add_files(spark, store, {"sales": files, "empty": []}) == 3
    assert profiles.add_files(spark, store, {"sales": files[::-1]}) == 0
    found = {r["column_name"]: r for r in profiles.table_profiles(spark, store).collect()}
    assert len(found) == 5
    for i, name in enumerate(df.columns):
        values, r = [row[i] for row in rows if row[i] is not None], found[name]
        assert (r["table_name"], r["row_count"], r["null_count"]) == ("sales", 6000, 6000 - len(values))
        assert abs(r["distinct_count"] - len(set(values))) <= 0.05 * len(set(values))
        if not values:
            assert r["min_value"] is None and r["max_value"] is None
        elif name == "price":
            assert (r["min_value"], r["max_value"]) == (f"{min(values):.2f}", f"{max(values):.2f}")
        else:
            assert (r["min_value"], r["max_value"]) == (str(min(values)), str(max(values)))
        if name in ("n", "price"):
            assert max(sum(v < r["median"] for v in values), sum(v > r["median"] for v in values)) <= 0.51 * len(values)
        else:
            assert r["median"] is None
