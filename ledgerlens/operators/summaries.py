"""Measure sets shared by the reports, as partial and merge aggregates.

Each measure set is written as *partial* aggregates, which can be computed
at any finer grain, and *merge* aggregates, which combine partials into the
final grain.  All partials are exact decimal sums or counts, so merging is
associative and the result does not depend on the grain of the first step.
That lets a report aggregate order lines to the customer grain before it
joins the customer dimension (see :mod:`ledgerlens.operators.rollup`).

``profit`` measures, over priced lines (extended basis):
    total_items, total_revenue, total_cost, total_profit, avg_margin
``revenue`` measures:
    total_items, total_revenue, avg_revenue_per_item
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import money


def profit_partials(with_items: bool = True, with_cost: bool = True) -> list[Column]:
    r, c, p = F.col("revenue"), F.col("cost"), F.col("profit")
    margin = money.line_margin(p, r)
    aggs = []
    if with_items:
        aggs.append(F.count(F.lit(1)).alias("total_items"))
    aggs.append(F.sum(r).alias("total_revenue"))
    if with_cost:
        aggs.append(F.sum(c).alias("total_cost"))
    aggs += [
        F.sum(p).alias("total_profit"),
        F.sum(margin).alias("margin_sum"),
        F.count(margin).alias("margin_lines"),
    ]
    return aggs


def profit_merges(with_items: bool = True, with_cost: bool = True) -> list[Column]:
    names = (["total_items"] if with_items else []) + ["total_revenue"] + (
        ["total_cost"] if with_cost else []) + ["total_profit", "margin_sum", "margin_lines"]
    return [F.sum(n).alias(n) for n in names]


def profit_finish(df: DataFrame, keys: list[str], with_items: bool = True, with_cost: bool = True) -> DataFrame:
    """Final PROFIT columns from merged (or single-step) partials."""
    cols = [F.col(k) for k in keys]
    if with_items:
        cols.append(F.col("total_items").cast("bigint").alias("total_items"))
    cols.append(F.col("total_revenue").cast(money.TOTAL).alias("total_revenue"))
    if with_cost:
        cols.append(F.col("total_cost").cast(money.TOTAL).alias("total_cost"))
    cols += [
        F.col("total_profit").cast(money.TOTAL).alias("total_profit"),
        F.when(F.col("margin_lines") > 0, F.col("margin_sum") / F.col("margin_lines")).alias("avg_margin"),
    ]
    return df.select(*cols)


def profitability_summary(priced: DataFrame, by: list[str], with_items: bool = True,
                          with_cost: bool = True) -> DataFrame:
    """PROFIT measures of priced lines grouped by ``by``."""
    agg = priced.groupBy(*by).agg(*profit_partials(with_items, with_cost))
    return profit_finish(agg, by, with_items, with_cost)


def revenue_summary(priced: DataFrame, by: list[str]) -> DataFrame:
    """REVENUE measures: lines, total revenue and mean revenue per line.

    The mean is the exact total over the number of lines with a revenue,
    computed in double so no decimal digits are lost to a division.
    """
    return revenue_finish(priced.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum("revenue").alias("total_revenue"),
        F.count("revenue").alias("revenue_lines"),
    ), by)


def revenue_finish(df: DataFrame, by: list[str]) -> DataFrame:
    """Final REVENUE columns from merged (or single-step) partials."""
    return df.select(
        *by,
        F.col("total_items").cast("bigint").alias("total_items"),
        F.col("total_revenue").cast(money.TOTAL).alias("total_revenue"),
        F.when(F.col("revenue_lines") > 0,
               F.col("total_revenue").cast("double") / F.col("revenue_lines")).alias("avg_revenue_per_item"),
    )
