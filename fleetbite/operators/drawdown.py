"""Which stock lots the sales of each day used up, first to expire first.

What a day takes from a lot depends on all days before, so the lots of a dish are served in
order. A dish may have any number of lots, though. They are dealt to parts, in the order in which
they expire. First each dish's sales are shared among its parts, which needs one row per part and
pair of dates; then every part shares its own among its lots.
"""

from __future__ import annotations

from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbite.functions.exprs import as_date
from fleetbite.operators.sales import distinct_lines, distinct_orders
from fleetbite.operators.stock import _lots, counts_by_lot
from fleetbite.schema import Tables
from fleetbite.session import ensure_checkpoint_dir

NEVER = 2**31 - 1
SHARES = pa.schema([("menu_item_id", pa.int64()), ("part", pa.int32()), ("last", pa.int32()),
                    ("day", pa.int32()), ("units", pa.int64())])
TAKEN = pa.schema([("item_id", pa.int64()), ("day", pa.int32()), ("units", pa.int64())])


def serve(sales: Iterable[tuple], lots: Iterable[tuple]) -> list[tuple]:
    """Rows (day, key, units) taken, for sales (day, units) by day and lots (first day, key, last
    day, servings) by first day. Each day takes from the lowest key that can serve it."""
    taken, usable, lots = [], [], list(lots)
    waiting = iter(enumerate(lots))
    following = next(waiting, None)
    for day, units in sales:
        while following and following[1][0] <= day:
            number, (_, key, last, servings) = following
            heappush(usable, (key, number, last, [servings]))
            following = next(waiting, None)
        while units > 0 and usable:
            key, _, last, left = usable[0]
            if last < day or not left[0]:
                heappop(usable)
                continue
            used = min(units, left[0])
            left[0] -= used
            units -= used
            taken.append((day, key, used))
    return taken


def _rows(table: pa.Table, *columns: str) -> list[tuple]:
    return list(zip(*[table[c].to_numpy().tolist() for c in columns], strict=True))


def _share_among_parts(lots: pa.Table, sales: pa.Table) -> pa.Table:
    supply = [(first, (last, part), last, servings)
              for first, last, part, servings in sorted(_rows(lots, "first", "last", "part", "servings"))]
    taken = serve(sorted(_rows(sales, "day", "units")), supply)
    dish = lots["menu_item_id"][0].as_py() if len(lots) else None
    rows = [(dish, part, last, day, units) for day, (last, part), units in taken]
    return pa.table([[r[i] for r in rows] for i in range(len(SHARES))], SHARES)


def _share_among_lots(lots: pa.Table, sales: pa.Table) -> pa.Table:
    supply, demand, out = {}, {}, []
    for first, item, last, servings in sorted(_rows(lots, "first", "item_id", "last", "servings")):
        supply.setdefault(last, []).append((first, item, last, servings))
    for last, day, units in _rows(sales, "last", "day", "units"):
        demand[last, day] = demand.get((last, day), 0) + units
    for last, days in groupby(sorted(demand.items()), lambda entry: entry[0][0]):
        out += serve([(day, units) for (_, day), units in days], supply[last])
    return pa.table([[r[i] for r in out] for i in (1, 0, 2)], TAKEN)


def stock_lots(t: Tables, stock_count: DataFrame, as_of=None) -> DataFrame:
    """Lots on their dish's own truck that were counted by `as_of`: item_id, menu_item_id,
    expiration_date, and the day and servings of the first count (of counts on one day, the one
    entered last). Counts without servings, or with fewer than none, are left out."""
    rows = max(stock_count.count(), t.inventory.count())
    first = (counts_by_lot(stock_count.where((F.col("servings") >= 0) & (F.col("count_date") <= as_date(as_of))), rows)
             .groupBy("item_id").agg(F.min(F.struct("count_date", -F.col("count_id"), "servings")).alias("first"))
             .select("item_id", F.col("first.count_date").alias("first_day"),
                     F.col("first.servings").cast("bigint").alias("start_servings")))
    homes = t.menu_item.select("menu_item_id", "truck_id").dropDuplicates(["menu_item_id"])
    return (_lots(t, "expiration_date", "truck_id", "menu_item_id", rows=rows).join(first, "item_id")
            .join(homes, ["menu_item_id", "truck_id"]).drop("truck_id"))


def servings_taken(t: Tables, lots: DataFrame, as_of=None) -> DataFrame:
    """(item_id, day, units) that the sales up to `as_of` took from each lot on each day. A sale
    takes from the usable lot that expires first, then from the lowest id, and from none if all
    are empty or expired."""
    ensure_checkpoint_dir(lots.sparkSession)
    by_day = (distinct_lines(t).where("quantity > 0")
              .join(distinct_orders(t, "order_date").where(F.col("order_date") <= as_date(as_of)), "order_id")
              .groupBy("menu_item_id", F.unix_date("order_date").alias("day"))
              .agg(F.sum("quantity").alias("units")))
    lots = lots.select("menu_item_id", "item_id", F.unix_date("first_day").alias("first"),
                       F.coalesce(F.unix_date("expiration_date"), F.lit(NEVER)).alias("last"),
                       F.col("start_servings").alias("servings"))
    # Ranges are drawn from a sample: keep them, so that both steps see the same parts.
    lots = (lots.repartitionByRange("menu_item_id", "last", "item_id")
            .withColumn("part", F.spark_partition_id()).checkpoint())
    pooled = lots.groupBy("menu_item_id", "part", "last", "first").agg(F.sum("servings").alias("servings"))
    shares = (pooled.groupBy("menu_item_id").cogroup(by_day.groupBy("menu_item_id"))
              .applyInArrow(_share_among_parts, "menu_item_id bigint, part int, last int, day int, units bigint"))
    return (lots.groupBy("menu_item_id", "part").cogroup(shares.groupBy("menu_item_id", "part"))
            .applyInArrow(_share_among_lots, "item_id bigint, day int, units bigint")
            .select("item_id", F.date_from_unix_date("day").alias("day"), "units"))


def stock_drawdown(t: Tables, stock_count: DataFrame, target: str, as_of=None) -> DataFrame:
    """Write the servings taken per lot and day to `target`. Return per lot: start_servings, those
    used, the last day it served, those wasted (never used, and expired before `as_of`) and those
    on hand."""
    lots = stock_lots(t, stock_count, as_of)
    servings_taken(t, lots, as_of).write.mode("overwrite").parquet(target)
    taken = lots.sparkSession.read.parquet(target)
    used = taken.groupBy("item_id").agg(F.sum("units").alias("used"), F.max("day").alias("last_used"))
    rest = F.col("start_servings") - F.col("used")
    gone = F.coalesce(F.col("expiration_date") < as_date(as_of), F.lit(False))
    return (lots.join(used, "item_id", "left").fillna(0, ["used"])
            .select("item_id", "menu_item_id", "start_servings", "used", "last_used",
                    F.when(gone, rest).otherwise(0).alias("wasted"), F.when(gone, 0).otherwise(rest).alias("on_hand")))
