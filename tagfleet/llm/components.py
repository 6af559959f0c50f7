"""Connected components of a large graph by repeated joins.

Each node keeps the smallest node it knows of. A round points every node's neighbours at
its smallest neighbour, which shortens paths by half or more, until nothing changes. Only
counts reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagfleet.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    The large star does this for neighbours greater than the node, the small star for
    those smaller, the node included.
    """
    around = _both_ways(edges) if large else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = around.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    low = low.withColumn("low", F.least("low", "node"))
    joined = around.join(low, F.col("a") == F.col("node"))
    if large:
        linked = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("node", "low"))
    return linked.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in ``edges``.

    ``edges`` has columns ``a`` and ``b`` of one ordered type; direction, repeats and
    loops do not matter, and rows with a null are ignored. A node with only a loop gives
    no row.
    """
    links = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
        links = materialize(_star(_star(links, large=True), large=False))
