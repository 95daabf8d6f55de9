"""Whole studies: compute a family of reports and export each as CSV.

A study reads the raw tables, computes each report with its default
parameters and writes it under ``<output>/<report name>`` as a CSV file set
(header, every field quoted, text byte for byte, null as an empty field).
A rerun to the same folder overwrites.  What several reports of a study need from the lines is summed once and
kept under ``<output>/_shared``.  The returned DataFrame counts the data rows of each
written report by reading the files back, so it reflects what is on disk.

The driver only loops over report *names*; each report is its own Spark job
and no report rows pass through the driver.  Reports are submitted from a
few driver threads at once, so the many small jobs of a study share the
cluster's cores instead of waiting for each other.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.dimensions import with_products
from ledgerlens.operators.financials import UNIT, line_financials, with_margin_band
from ledgerlens.operators.summaries import profit_finish, profit_merges, profit_partials, revenue_finish
from ledgerlens.plans.customers import reports as customer_reports
from ledgerlens.plans.profitability import reports as profit_reports
from ledgerlens.plans.stores import reports as store_reports
from ledgerlens.session import new_output_folder
from ledgerlens.sources.csv_reports import read_report_csv, read_table_csv, write_report_csv, write_table_csv
from ledgerlens.sources.tables import StarSchema


Reports = dict[str, Callable[[], DataFrame]]


def _kept(df: DataFrame, folder: str) -> DataFrame:
    """Write what several reports start from, so that its lines are read once."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _profitability_reports(t: StarSchema, shared: str) -> Reports:
    """Three scans of the lines: for the sample, for sums per product and margin band, and for one segment."""
    pr, cu, cal = t.products, t.customers, t.calendar_days
    priced = with_margin_band(line_financials(t.order_lines.select("productkey", "quantity", "netprice", "unitcost")))
    sums = _kept(priced.groupBy("productkey", "margin_band").agg(
        *profit_partials(), F.count("revenue").alias("revenue_lines"),
        F.min("profit").alias("min_profit"), F.max("profit").alias("max_profit")), f"{shared}/product_sums")
    columns = ["productkey", "customerkey", "orderdate", "quantity", "netprice", "unitcost"]
    segment = _kept(with_products(t.order_lines.select(*columns), pr, [], category=profit_reports.DEFAULT_CATEGORY,
                                  subcategory=profit_reports.DEFAULT_SUBCATEGORY), f"{shared}/segment")

    def by_product(key: str, finish: Callable, order: str, category: str | None = None) -> DataFrame:
        merged = with_products(sums, pr, [key], category=category).groupBy(key).agg(
            *profit_merges(), F.sum("revenue_lines").alias("revenue_lines"))
        return finish(merged, [key]).orderBy(F.col(order).desc_nulls_first(), F.col(key).asc_nulls_last())

    default = profit_reports.DEFAULT_CATEGORY
    return {
        "loss_making_lines": lambda: profit_reports.loss_making_lines(t.order_lines),
        "profit_range": lambda: sums.agg(F.min("min_profit").alias("min_profit"), F.max("max_profit").alias("max_profit")),
        "margin_band_distribution": lambda: sums.groupBy("margin_band").agg(
            F.sum("total_items").alias("item_count")).orderBy(F.col("margin_band").asc_nulls_last()),
        "category_profitability": lambda: by_product("categoryname", profit_finish, "total_profit"),
        "category_revenue": lambda: by_product("categoryname", revenue_finish, "total_revenue"),
        "subcategory_profitability": lambda: by_product("subcategoryname", profit_finish, "total_profit", default),
        "subcategory_revenue": lambda: by_product("subcategoryname", revenue_finish, "total_revenue", default),
        "country_profitability": lambda: profit_reports.country_profitability(segment, pr, cu),
        "monthly_profitability": lambda: profit_reports.monthly_profitability(segment, pr, cu, cal),
        "monthly_seasonality": lambda: profit_reports.monthly_seasonality(segment, pr, cu, cal),
        "month_year_profit_matrix": lambda: profit_reports.month_year_profit_matrix(segment, pr, cu, cal),
    }


def _customer_reports(t: StarSchema, shared: str) -> Reports:
    """One scan of the lines, summed per state, cohort and product."""
    pr, cu = t.products, t.customers
    sums = _kept(customer_reports.cohort_sums(t.order_lines, cu), f"{shared}/cohort_sums")
    one_state = sums.where(F.col("state") == customer_reports.DEFAULT_STATE)
    revenue = sums.select("cohort_bucket", "productkey", F.col("total_revenue").alias("product_revenue"))
    by_category = with_products(one_state, pr, ["categoryname"]).where("cohort_bucket IS NOT NULL").select(
        "cohort_bucket", "categoryname", F.col("total_revenue").alias("revenue"), F.col("total_profit").alias("profit"))
    return {
        "customers_by_country": lambda: customer_reports.customers_by_country(cu),
        "customers_by_state": lambda: customer_reports.customers_by_state(cu),
        "state_category_spend": lambda: customer_reports.spend_of_states(with_products(
            sums.where(F.col("state").isin(customer_reports.DEFAULT_STATES)), pr, ["categoryname"])),
        "cohort_top_category": lambda: customer_reports.top_categories(by_category),
        "cohort_value": lambda: customer_reports.value_of_cohorts(one_state),
        "state_cohort_value": lambda: customer_reports.value_of_state_cohorts(sums),
        "cohort_top_product": lambda: customer_reports.top_products(with_products(revenue, pr, ["productname"])),
    }


def _store_reports(t: StarSchema, shared: str) -> Reports:
    """One scan of the lines, summed per store."""
    sales = _kept(store_reports.store_sales(t.order_lines, UNIT), f"{shared}/store_sales")
    return {
        "store_size_profitability": lambda: store_reports.store_size_profitability(t.order_lines, t.stores, sales=sales),
        "country_store_footprint": lambda: store_reports.country_store_footprint(t.order_lines, t.stores, sales=sales),
    }


# Reports of one study written at the same time.
CONCURRENT_REPORTS = 4


def _export_one(spark: SparkSession, name: str, build: Callable[[], DataFrame], output: str) -> DataFrame:
    report = build()
    path = f"{output.rstrip('/')}/{name}"
    write_report_csv(report, path)
    written = read_report_csv(spark, path, report.schema)
    return written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")


def export_reports(spark: SparkSession, reports: dict[str, Callable[[], DataFrame]], output: str,
                   concurrency: int = CONCURRENT_REPORTS) -> DataFrame:
    """Write each report as CSV under ``output`` and count what was written."""
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = [pool.submit(_export_one, spark, name, build, output) for name, build in reports.items()]
        counted = [f.result() for f in futures]
    return reduce(DataFrame.unionByName, counted)


def profitability_study(spark: SparkSession, tables: StarSchema, output: str) -> DataFrame:
    return export_reports(spark, _profitability_reports(tables, f"{output}/_shared"), output)


def customer_cohort_study(spark: SparkSession, tables: StarSchema, output: str) -> DataFrame:
    return export_reports(spark, _customer_reports(tables, f"{output}/_shared"), output)


def store_performance_study(spark: SparkSession, tables: StarSchema, output: str) -> DataFrame:
    return export_reports(spark, _store_reports(tables, f"{output}/_shared"), output)


def run_profitability_study(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    tables = StarSchema(spark, folder)
    return profitability_study(spark, tables, output or new_output_folder(spark, "profitability"))


def run_customer_cohort_study(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    tables = StarSchema(spark, folder)
    return customer_cohort_study(spark, tables, output or new_output_folder(spark, "customer_cohorts"))


def run_store_performance_study(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    tables = StarSchema(spark, folder)
    return store_performance_study(spark, tables, output or new_output_folder(spark, "store_performance"))


def products_csv_round_trip(spark: SparkSession, products: DataFrame, path: str) -> DataFrame:
    """Export a text-heavy table as CSV and read it back with its own schema."""
    write_table_csv(products, path)
    return read_table_csv(spark, path, products.schema)


def run_products_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    products = StarSchema(spark, folder).products
    return products_csv_round_trip(spark, products, new_output_folder(spark, "products_csv"))
