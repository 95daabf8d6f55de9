"""Written line tables that later reports and tools read.

* the priced line table: every order line on the extended basis;
* the wide sales table: each priced line with product, customer, cohort and
  calendar attributes.

Both are written as Parquet with ``overwrite``, so a rerun replaces earlier
output, and the write goes through Spark's commit protocol: a lost executor
only repeats its tasks, and readers never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.cohorts import cohort_bucket, cohort_year
from ledgerlens.operators.dimensions import with_calendar, with_products
from ledgerlens.operators.financials import line_financials
from ledgerlens.plans.profitability.reports import order_line_financials
from ledgerlens.session import new_output_folder
from ledgerlens.sources.tables import StarSchema


def write_order_line_financials(order_lines: DataFrame, path: str) -> None:
    order_line_financials(order_lines).write.mode("overwrite").parquet(path)


def enriched_order_lines(order_lines: DataFrame, products: DataFrame, customers: DataFrame,
                         calendar_days: DataFrame) -> DataFrame:
    """The wide sales table.

    One row per line and matching customer row; a line of an unknown
    customer appears once with null customer columns, and unknown products
    or days give null attributes.  The customer join is a sort-merge join whose
    skewed partitions adaptive execution splits.  It comes first, so that only the
    lines' own short columns are shuffled; amounts and the attributes of the broadcast
    products and calendar are added afterwards.
    """
    lines = order_lines.select(
        "orderkey", "linenumber", "orderdate", "customerkey", "productkey", "quantity", "netprice", "unitcost")
    people = customers.select(
        "customerkey", "countryfull", "statefull", cohort_bucket(cohort_year("startdt")).alias("cohort_bucket"))
    priced = line_financials(lines.join(people, "customerkey", "left"))
    wide = with_products(priced, products, ["categoryname", "subcategoryname", "productname"], how="left")
    wide = with_calendar(wide, calendar_days, ["year", "monthshort"], how="left")
    return wide.select(
        "orderkey", "linenumber", "orderdate", "quantity", "revenue", "cost", "profit",
        "categoryname", "subcategoryname", "productname", "countryfull", "statefull", "cohort_bucket",
        F.col("year").cast("int").alias("year"), "monthshort",
    )


def write_enriched_order_lines(order_lines: DataFrame, products: DataFrame, customers: DataFrame,
                               calendar_days: DataFrame, path: str) -> None:
    enriched_order_lines(order_lines, products, customers, calendar_days).write.mode("overwrite").parquet(path)


def run_order_line_financials_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the priced line table to a fresh folder and return it as read back."""
    path = new_output_folder(spark, "order_line_financials")
    write_order_line_financials(StarSchema(spark, folder).order_lines, path)
    return spark.read.parquet(path)


def run_enriched_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide sales table to a fresh folder and return it as read back."""
    t = StarSchema(spark, folder)
    path = new_output_folder(spark, "enriched_order_lines")
    write_enriched_order_lines(t.order_lines, t.products, t.customers, t.calendar_days, path)
    return spark.read.parquet(path)
