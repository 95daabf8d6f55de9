"""Communities of a weighted graph held in a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.components import components
from ledgerlens.session import new_output_folder, shared_folder


def _written(table: DataFrame, name: str) -> DataFrame:
    """``table`` as a written one, which cuts its lineage and tells Spark its size."""
    folder = new_output_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _offers(links: DataFrame, nodes: DataFrame, total: float, turn: int) -> DataFrame:
    """``nodes`` with the group that each one goes to next, and its links within the present one.

    A node goes where modularity gains most.  All nodes choose at once, so two could swap groups for ever: groups are
    put in an order that changes every other turn, and nodes move only up, then only down.
    """
    sizes = nodes.groupBy("group").agg(F.sum("degree").alias("size"))
    near = links.join(nodes.select(F.col("node").alias("other"), F.col("group").alias("to")), "other").groupBy("node", "to").agg(F.sum("weight").alias("weight"))
    near = near.unionByName(nodes.select("node", F.col("group").alias("to"), F.lit(0.0).alias("weight")))
    stays = F.col("to") == F.col("group")
    others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0.0)
    gains = near.join(nodes, "node").join(sizes.withColumnRenamed("group", "to"), "to").withColumn("gain", F.col("weight") - F.col("degree") * others / total)
    best = gains.groupBy("node", "degree", "inner", "group").agg(
        F.max_by("to", F.struct("gain", -F.col("to"))).alias("to"), F.max("gain").alias("gain"),
        F.max(F.when(stays, F.col("gain"))).alias("stay"), F.sum(F.when(stays, F.col("weight"))).alias("kept"))
    place = lambda group: F.xxhash64(group, F.lit(turn // 2))
    allowed = place("to") > place("group") if turn % 2 else place("to") < place("group")
    better = F.col("gain") > F.col("stay") + 1e-9 * total
    return best.select("node", "degree", "inner", "group", "kept", better.alias("better"), F.when(better & allowed, F.col("to")).otherwise(F.col("group")).alias("next"))


def _best_groups(links: DataFrame, nodes: DataFrame, total: float, tolerance: float) -> tuple[DataFrame, bool]:
    """The grouping of highest modularity met while nodes move, and whether it beats leaving each node alone."""
    best, found, first, idle = None, None, None, 0
    for turn in count():
        offers = _written(_offers(links, nodes, total, turn), "community-moves")
        groups = offers.groupBy("group").agg(F.sum("degree").alias("size"), F.sum(F.col("kept") + F.col("inner")).alias("inside"), F.max("better").alias("better"))
        modularity, better = groups.agg(F.sum(F.col("inside") / total - (F.col("size") / total) ** 2), F.max("better")).first()
        first = modularity if first is None else first
        idle = 0 if best is None or modularity > best + tolerance else idle + 1
        if best is None or modularity > best:
            best, found = modularity, offers
        if not better or idle == 3:
            return found, best > first + 1e-9
        nodes = offers.select("node", "degree", "inner", F.col("next").alias("group"))


def communities(links: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Group linked nodes so that links fall within groups more often than chance would have it.

    ``links`` has two long columns ``a`` and ``b``, each pair once, and a positive ``weight``.  The result has each linked ``node``
    and its ``community``, the least node of its group.  Nodes move between groups while modularity grows; then groups become the
    nodes of a smaller graph, and so on until no level brings more.  A level ends when three turns in a row gain less than
    ``tolerance``.  Groups that fall apart into unlinked parts are split in the end, which never lowers modularity.
    """
    shared_folder(links.sparkSession)  # a local session gets its checkpoint folder here
    links = _written(links.where("a <> b").select("a", "b", F.col("weight").cast("double").alias("weight")), "community-links")
    level = links.select(F.col("a").alias("node"), F.col("b").alias("other"), "weight")
    level = level.union(level.select("other", "node", "weight"))
    nodes = _written(level.groupBy("node").agg(F.sum("weight").alias("degree")).withColumn("inner", F.lit(0.0)), "community-nodes")
    members = nodes.select("node", F.col("node").alias("group"))
    total = nodes.agg(F.sum("degree")).first()[0]
    while total:
        found, gained = _best_groups(level, nodes.withColumn("group", F.col("node")), total, tolerance)
        if not gained:
            break
        moved = found.select(F.col("node").alias("group"), F.col("group").alias("above"))
        members = _written(members.join(moved, "group").select("node", F.col("above").alias("group")), "community-members")
        ends = [moved.select(F.col("group").alias(name), F.col("above").alias(f"{name}_above")) for name in ("node", "other")]
        level = level.join(ends[0], "node").join(ends[1], "other").where("node_above <> other_above").groupBy(
            F.col("node_above").alias("node"), F.col("other_above").alias("other")).agg(F.sum("weight").alias("weight"))
        level = _written(level, "community-links")
        nodes = found.groupBy(F.col("group").alias("node")).agg(F.sum("degree").alias("degree"), F.sum(F.col("inner") + F.col("kept")).alias("inner"))
    ends = [members.select(F.col("node").alias(name), F.col("group").alias(f"group_{name}")) for name in ("a", "b")]
    inside = links.join(ends[0], "a").join(ends[1], "b").where("group_a = group_b").select("a", "b")
    return members.select("node").join(components(inside), "node", "left").select("node", F.coalesce("component", "node").alias("community"))
