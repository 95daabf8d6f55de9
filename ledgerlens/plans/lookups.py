"""Line-level lookups: calendar labels, month numbers and segment lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_number_from_name
from ledgerlens.operators.dimensions import segment_lines, with_calendar
from ledgerlens.plans.profitability.reports import DEFAULT_CATEGORY, DEFAULT_COUNTRY, DEFAULT_SUBCATEGORY
from ledgerlens.sources.tables import StarSchema


def calendar_month_numbers(calendar_days: DataFrame) -> DataFrame:
    """Each distinct (month, monthshort) name pair with its month number."""
    pairs = calendar_days.select("month", "monthshort").distinct()
    return pairs.withColumn("month_number", month_number_from_name("month"))


def order_line_calendar(order_lines: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Order lines with calendar labels; lines of days outside the calendar drop out."""
    lines = order_lines.select("orderkey", "linenumber", "orderdate")
    dated = with_calendar(lines, calendar_days, ["year", "month", "monthshort", "yearmonthshort", "month_number"])
    return dated.select("orderkey", "linenumber", "orderdate", "year", "month", "monthshort",
                        "yearmonthshort", F.col("month_number").cast("int"))


def segment_order_lines(order_lines: DataFrame, products: DataFrame, customers: DataFrame,
                        category: str | None = DEFAULT_CATEGORY, subcategory: str | None = DEFAULT_SUBCATEGORY,
                        country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Lines of one segment with product and customer attributes.

    Product filters are pushed into the broadcast product side; the customer
    filter into the customer scan.  A customer stored twice doubles its lines.
    Without a filter on products or on customers that table is not joined, and its
    columns are null.
    """
    lines = order_lines.select("orderkey", "linenumber", "orderdate", "customerkey", "productkey",
                               "quantity", "netprice", "unitcost")
    product_columns, customer_columns = ["categoryname", "subcategoryname", "productname"], ["countryfull", "statefull"]
    picked = segment_lines(
        lines, products, customers, category=category, subcategory=subcategory, country=country,
        product_columns=product_columns if category is not None or subcategory is not None else [],
        customer_columns=customer_columns if country is not None else [],
    )
    absent = [c for c in product_columns + customer_columns if c not in picked.columns]
    picked = picked.withColumns({c: F.lit(None).cast("string") for c in absent})
    return picked.select("orderkey", "linenumber", "orderdate", "customerkey", "productkey", "quantity",
                         "netprice", "unitcost", "categoryname", "subcategoryname", "productname",
                         "countryfull", "statefull")


def run_calendar_month_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return calendar_month_numbers(StarSchema(spark, folder).calendar_days)


def run_order_line_calendar(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return order_line_calendar(t.order_lines, t.calendar_days)


def run_segment_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return segment_order_lines(t.order_lines, t.products, t.customers)
