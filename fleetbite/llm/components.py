"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbite.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links of (a, b); the component is its lowest id.

    Every round ties each node's higher neighbours, then its lower ones, to the lowest node it
    knows, until every component is a star around its lowest id. The number of rounds grows
    with the logarithm of a component's size. Links from an id to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    stars = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before = None
    while True:
        both = stars.unionByName(stars.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.least(a, F.min("b")).alias("low"))
        up = both.where(b > a).join(lowest, "a").select(b.alias("a"), F.col("low").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        stars = down.unionByName(lowest.withColumnRenamed("low", "b")).distinct().checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(b.alias("id"), b.alias("component")).distinct()
    return stars.select(a.alias("id"), b.alias("component")).unionByName(roots)
