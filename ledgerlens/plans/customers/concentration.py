"""How much of the profit few customers bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.operators.financials import line_financials
from ledgerlens.session import shared_folder
from ledgerlens.sources.tables import StarSchema


def customer_profit_concentration(order_lines: DataFrame) -> DataFrame:
    """What the most profitable 1 to 100 percent of customers bring together, in money and as a share of all profit.

    Customers are dealt to tasks by range of profit.  A customer's place follows from the sizes of the ranges above and its
    place in its own, so no task sorts them all.
    """
    shared_folder(order_lines.sparkSession)  # a local session gets its checkpoint folder here
    lines = line_financials(order_lines.select("customerkey", "quantity", "netprice", "unitcost"))
    profits = lines.groupBy("customerkey").agg(F.coalesce(F.sum("profit"), F.lit(0)).cast(money.TOTAL).alias("own"))
    dealt = profits.repartitionByRange(F.desc("own"), F.xxhash64("customerkey")).select("own", F.spark_partition_id().alias("part")).checkpoint()
    above = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    every = Window.partitionBy()
    parts = dealt.groupBy("part").agg(F.count("*").alias("many"), F.sum("own").alias("sum")).select(
        "part", F.coalesce(F.sum("many").over(above), F.lit(0)).alias("many_above"), F.coalesce(F.sum("sum").over(above), F.lit(0)).alias("sum_above"),
        F.sum("many").over(every).alias("customers"), F.sum("sum").over(every).alias("all_profit"))
    within = Window.partitionBy("part").orderBy(F.desc("own")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.select("part", F.count("*").over(within).alias("place"), F.sum("own").over(within).alias("sum")).join(F.broadcast(parts), "part")
    placed = placed.withColumns({"place": F.col("place") + F.col("many_above"), "profit": (F.col("sum") + F.col("sum_above")).cast(money.TOTAL)})
    # The shares p for which p percent of the customers, rounded up, is this place.
    first, last = F.expr("(place - 1) * 100 div customers + 1"), F.expr("least(place * 100 div customers, 100)")
    found = placed.where(first <= last).select(F.explode(F.sequence(first, last)).alias("top_percent"), "place", "profit", "all_profit")
    share = F.when(F.col("all_profit") != 0, F.col("profit").cast("double") / F.col("all_profit").cast("double"))
    return found.select(F.col("top_percent").cast("int").alias("top_percent"), F.col("place").alias("customer_count"), "profit", share.alias("profit_share"))


def run_customer_profit_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return customer_profit_concentration(StarSchema(spark, folder).order_lines)
