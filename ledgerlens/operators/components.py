"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the least node next to it.

    ``both_ways``: every node gathers all its neighbours and passes on the larger ones
    (large star); else each node gathers its smaller neighbours only (small star).
    """
    near = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    if both_ways:
        near = near.union(near.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    if both_ways:
        moved = near.join(least, "node").where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Of each linked node, the least node it is connected to.

    ``links`` has two long columns ``a`` and ``b``; the result has ``node`` and
    ``component``.  Nodes without links do not appear.  Large and small stars alternate
    until nothing changes, in a number of steps that grows with the logarithm of the
    number of nodes.  A node with very many neighbours is only ever met as rows of a
    join or of a pre-aggregated minimum.  Each step is checkpointed in the shared folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        links = _point_to_least(_point_to_least(links, True), False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
