"""Profit at every level of category, country and year at once."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.operators.dimensions import with_calendar, with_products
from ledgerlens.operators.financials import line_financials
from ledgerlens.session import in_portions
from ledgerlens.sources.tables import StarSchema

DIMENSIONS = ["category", "country", "year"]


def profit_cube(order_lines: DataFrame, products: DataFrame, customers: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Lines, customers, revenue and profit for each choice of dimensions to keep; ``level`` names them, and the others are null.

    Lines are brought together by customer once.  Sums per customer at every level are made where the lines then lie, so that
    customers are counted by a second grouping, which moves one row per group and task.  A customer stored twice counts its
    lines twice, but itself once.
    """
    lines = order_lines.select("productkey", "customerkey", "orderdate", "quantity", "netprice", "unitcost")
    known = with_calendar(with_products(line_financials(in_portions(lines, "customerkey")), products, ["categoryname"]), calendar_days, ["year"])
    sums = known.groupBy("customerkey", F.col("categoryname").alias("category"), "year").agg(
        F.count("*").alias("line_count"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    records = customers.select("customerkey", F.col("countryfull").alias("country")).groupBy("customerkey", "country").agg(
        F.count("*").alias("records"))
    measures = ["line_count", "revenue", "profit"]
    counted = sums.join(records, "customerkey").select("customerkey", *DIMENSIONS, *((F.col(m) * F.col("records")).alias(m) for m in measures))
    levels = F.array(*(F.struct(F.lit("+".join(kept) or "all").alias("level"), *((F.col(d) if d in kept else F.lit(None)).alias(f"of_{d}") for d in DIMENSIONS))
                       for many in range(len(DIMENSIONS) + 1) for kept in combinations(DIMENSIONS, many)))
    per_customer = counted.select("customerkey", *measures, F.inline(levels)).groupBy(
        "customerkey", "level", *(F.col(f"of_{d}").alias(d) for d in DIMENSIONS)).agg(*(F.sum(m).alias(m) for m in measures))
    return per_customer.groupBy("level", *DIMENSIONS).agg(
        F.sum("line_count").alias("line_count"), F.count("*").alias("customer_count"),
        money.total(F.col("revenue")).alias("revenue"), money.total(F.col("profit")).alias("profit"))


def run_profit_cube(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return profit_cube(t.order_lines, t.products, t.customers, t.calendar_days)
