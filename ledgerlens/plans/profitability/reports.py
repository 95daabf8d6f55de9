"""Profitability reports over priced order lines.

All reports here price lines on the *extended* basis (price x quantity, each
amount rounded to cents on its own) and count a repeated input row each
time it occurs.  Joins to products, stores and the calendar are broadcast
joins of small fixed-size dimensions; reports by customer attributes
aggregate to the customer grain first (:mod:`ledgerlens.operators.rollup`).

Every function takes DataFrames and returns a lazy DataFrame; the
``run_*`` functions read the tables from a folder and call them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.operators.dimensions import customer_segment, with_calendar, with_products
from ledgerlens.operators.financials import line_financials, with_margin_band
from ledgerlens.operators.matrix import period_matrix
from ledgerlens.operators.ranking import top_per_group, with_rank
from ledgerlens.operators.rollup import merge_sums, rollup_through_customers
from ledgerlens.operators.summaries import (
    profit_finish,
    profit_merges,
    profit_partials,
    profitability_summary,
    revenue_summary,
)
from ledgerlens.sources.tables import StarSchema

# The default drill-down segment: desktop computers bought by US customers.
DEFAULT_CATEGORY = "Computers"
DEFAULT_SUBCATEGORY = "Desktops"
DEFAULT_COUNTRY = "United States"
DEFAULT_MATRIX_YEARS = list(range(2016, 2024))

LOSS_LINE_COLUMNS = [
    "orderkey", "linenumber", "productkey", "quantity",
    "unitprice", "netprice", "unitcost", "exchangerate",
]


def _priced(order_lines: DataFrame, *columns: str) -> DataFrame:
    """Extended-basis amounts over just the columns a report needs."""
    needed = {"netprice", "unitcost", "quantity", *columns}
    return line_financials(order_lines.select(*[c for c in order_lines.columns if c in needed]))


# --- line-level outputs --------------------------------------------------

def order_line_financials(order_lines: DataFrame) -> DataFrame:
    """Every order line priced on the extended basis, repeats kept."""
    keep = ["orderkey", "linenumber", "orderdate", "customerkey", "storekey", "productkey", "quantity"]
    return line_financials(order_lines).select(*keep, "revenue", "cost", "profit")


def order_line_unit_financials(order_lines: DataFrame) -> DataFrame:
    """Every order line priced per unit: exact, unrounded, quantity ignored."""
    priced = line_financials(order_lines, basis="unit")
    return priced.select(
        "orderkey", "linenumber", "customerkey", "productkey", "quantity",
        F.col("revenue").alias("unit_revenue"),
        F.col("cost").alias("unit_cost"),
        F.col("profit").alias("unit_profit"),
    )


def line_margin_bands(order_lines: DataFrame) -> DataFrame:
    """Every order line labelled with its profit-margin band."""
    priced = _priced(order_lines, "orderkey", "linenumber")
    return with_margin_band(priced).select("orderkey", "linenumber", "revenue", "profit", "margin_band")


def loss_making_lines(order_lines: DataFrame, limit: int | None = 10) -> DataFrame:
    """Up to ``limit`` lines whose rounded profit is zero or negative.

    Any such lines will do, so tasks stop as soon as enough are found and nothing is sorted.
    """
    priced = line_financials(order_lines.select(*LOSS_LINE_COLUMNS))
    losses = priced.where(F.col("profit") <= 0).select(*LOSS_LINE_COLUMNS, "revenue", "cost", "profit")
    return losses if limit is None else losses.limit(limit)


def profit_range(order_lines: DataFrame) -> DataFrame:
    """One row: the smallest and largest line profit (nulls on empty input)."""
    priced = _priced(order_lines)
    return priced.agg(
        F.min("profit").cast(money.AMOUNT).alias("min_profit"),
        F.max("profit").cast(money.AMOUNT).alias("max_profit"),
    )


def margin_band_distribution(order_lines: DataFrame, edges: list[Decimal] | None = None) -> DataFrame:
    """Lines per margin band, between ``edges`` if given; bands without lines are absent."""
    banded = with_margin_band(_priced(order_lines), edges=edges)
    counts = banded.groupBy("margin_band").agg(F.count(F.lit(1)).alias("item_count"))
    return counts.orderBy(F.col("margin_band").asc_nulls_last())


# --- product hierarchy ----------------------------------------------------

def category_profitability(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, revenue, cost, profit and mean line margin per category."""
    lines = with_products(_priced(order_lines, "productkey"), products, ["categoryname"])
    summary = profitability_summary(lines, ["categoryname"])
    return summary.orderBy(F.col("total_profit").desc_nulls_first(), F.col("categoryname").asc_nulls_last())


def category_revenue(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, total revenue and mean revenue per line, per category."""
    lines = with_products(_priced(order_lines, "productkey"), products, ["categoryname"])
    summary = revenue_summary(lines, ["categoryname"])
    return summary.orderBy(F.col("total_revenue").desc_nulls_first(), F.col("categoryname").asc_nulls_last())


def subcategory_profitability(order_lines: DataFrame, products: DataFrame,
                              category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Profitability per subcategory of one category."""
    lines = with_products(_priced(order_lines, "productkey"), products, ["subcategoryname"],
                          category=category)
    summary = profitability_summary(lines, ["subcategoryname"])
    return summary.orderBy(F.col("total_profit").desc_nulls_first(), F.col("subcategoryname").asc_nulls_last())


def subcategory_revenue(order_lines: DataFrame, products: DataFrame,
                        category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Revenue per subcategory of one category."""
    lines = with_products(_priced(order_lines, "productkey"), products, ["subcategoryname"],
                          category=category)
    summary = revenue_summary(lines, ["subcategoryname"])
    return summary.orderBy(F.col("total_revenue").desc_nulls_first(), F.col("subcategoryname").asc_nulls_last())


def product_group_profitability(order_lines: DataFrame, products: DataFrame,
                                by: list[str] | None = None) -> DataFrame:
    """Profitability at any product grain, by default per brand."""
    by = by or ["brand"]
    lines = with_products(_priced(order_lines, "productkey"), products, by)
    summary = profitability_summary(lines, by)
    return summary.orderBy(F.col("total_profit").desc_nulls_first(), *[F.col(c).asc_nulls_last() for c in by])


def brand_profitability(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Profitability per product brand."""
    return product_group_profitability(order_lines, products, ["brand"])


def loss_making_products(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose lines together lose money or break even.

    Lines are summed per product key first (partial aggregation absorbs a hot
    product), then the at most one-row-per-product result meets the product
    names.
    """
    per_product = (
        _priced(order_lines, "productkey")
        .groupBy("productkey")
        .agg(F.count(F.lit(1)).alias("line_count"),
             money.total(F.col("revenue")).alias("revenue"),
             money.total(F.col("profit")).alias("profit"))
        .where(F.col("profit") <= 0)
    )
    named = with_products(per_product, products, ["productname", "categoryname"])
    return named.select("productkey", "productname", "categoryname", "line_count", "revenue", "profit") \
        .orderBy(F.col("profit").asc_nulls_last(), F.col("productkey").asc_nulls_last())


def category_revenue_share(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of the revenue of all categories.

    The grand total is a window over the per-category result, which has one
    row per category, so the single-partition window stays tiny.
    """
    lines = with_products(_priced(order_lines, "productkey"), products, ["categoryname"])
    per_category = lines.groupBy("categoryname").agg(money.total(F.col("revenue")).alias("total_revenue"))
    whole = F.sum("total_revenue").over(Window.partitionBy())
    share = F.when(whole != 0, F.col("total_revenue").cast("double") / whole.cast("double"))
    return per_category.select("categoryname", "total_revenue", share.alias("revenue_share"))


def category_margin_band_matrix(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines per category and margin band."""
    lines = with_products(_priced(order_lines, "productkey"), products, ["categoryname"])
    banded = with_margin_band(lines)
    return banded.groupBy("categoryname", "margin_band").agg(F.count(F.lit(1)).alias("item_count"))


def top_products_per_category(order_lines: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the highest revenue in each category, ties kept."""
    per_product = (
        _priced(order_lines, "productkey")
        .groupBy("productkey")
        .agg(money.total(F.col("revenue")).alias("revenue"))
    )
    named = with_products(per_product, products, ["productname", "categoryname"])
    top = top_per_group(named, ["categoryname"], "revenue", n)
    return top.select("categoryname", "productkey", "productname", "revenue", "rank")


def return_rate_by_category(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue sold and returned per category and order year.

    Returns are lines with a negative quantity.  Lines of unknown products
    drop out; zero and null quantities count in neither side.  The rate is
    returned units over sold units, null when nothing was sold.
    """
    lines = with_products(_priced(order_lines, "productkey", "orderdate"), products, ["categoryname"])
    qty = F.col("quantity")
    sold, returned = qty > 0, qty < 0
    per_year = lines.groupBy("categoryname", F.year("orderdate").alias("year")).agg(
        F.sum(F.when(sold, qty)).alias("sold_units"),
        F.sum(F.when(returned, -qty)).alias("returned_units"),
        money.total(F.when(sold, F.col("revenue"))).alias("sold_revenue"),
        money.total(F.when(returned, -F.col("revenue"))).alias("returned_revenue"),
    )
    rate = F.when(F.col("sold_units") > 0, F.coalesce(F.col("returned_units"), F.lit(0)) / F.col("sold_units"))
    return per_year.select("categoryname", "year", "sold_units", "returned_units", "sold_revenue",
                           "returned_revenue", rate.alias("return_rate"))


# --- calendar -------------------------------------------------------------

def yearly_profitability(order_lines: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Company-wide profitability per calendar year."""
    lines = with_calendar(_priced(order_lines, "orderdate"), calendar_days, ["year"])
    return profitability_summary(lines, ["year"]).orderBy(F.col("year").asc_nulls_last())


def monthly_revenue_rank_per_year(order_lines: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Months of each year ranked by revenue, ties sharing a rank."""
    lines = with_calendar(_priced(order_lines, "orderdate"), calendar_days, ["year", "monthnumber"])
    per_month = lines.groupBy("year", F.col("monthnumber").alias("month_number")).agg(
        money.total(F.col("revenue")).alias("total_revenue"))
    return with_rank(per_month, ["year"], "total_revenue", "revenue_rank")


def monthly_category_revenue(order_lines: DataFrame, products: DataFrame,
                             calendar_days: DataFrame) -> DataFrame:
    """Lines, revenue and profit per category and calendar month."""
    lines = with_products(_priced(order_lines, "productkey", "orderdate"), products, ["categoryname"])
    lines = with_calendar(lines, calendar_days, ["year", "monthnumber"])
    return lines.groupBy("year", F.col("monthnumber").alias("month_number"), "categoryname").agg(
        F.count(F.lit(1)).alias("line_count"),
        money.total(F.col("revenue")).alias("total_revenue"),
        money.total(F.col("profit")).alias("total_profit"),
    )


def category_monthly_seasonality(order_lines: DataFrame, products: DataFrame,
                                 calendar_days: DataFrame) -> DataFrame:
    """Per category, all years folded into 12 months, months ranked by profit."""
    lines = with_products(_priced(order_lines, "productkey", "orderdate"), products, ["categoryname"])
    lines = with_calendar(lines, calendar_days, ["month_number"])
    per_month = lines.groupBy("categoryname", "month_number").agg(
        money.total(F.col("revenue")).alias("total_revenue"),
        money.total(F.col("profit")).alias("total_profit"),
    )
    return with_rank(per_month, ["categoryname"], "total_profit", "profit_rank")


def category_year_revenue_matrix(order_lines: DataFrame, products: DataFrame, calendar_days: DataFrame,
                                 years: list[int] | None = None) -> DataFrame:
    """Revenue with categories as rows and calendar years as columns."""
    years = years or list(range(2015, 2025))
    lines = with_products(_priced(order_lines, "productkey", "orderdate"), products, ["categoryname"])
    lines = with_calendar(lines, calendar_days, ["year"])
    matrix = period_matrix(lines, ["categoryname"], "year", years, "revenue", cell_type=money.TOTAL)
    return matrix.orderBy(F.col("categoryname").asc_nulls_last())


def local_currency_revenue(order_lines: DataFrame) -> DataFrame:
    """Revenue per sale currency and year, in reporting and local currency.

    The local amount converts each line's rounded revenue at its own rate
    (taken to 6 places) and rounds once at the end.
    """
    priced = _priced(order_lines, "currencycode", "orderdate", "exchangerate")
    rate = money.exact("exchangerate")
    local = F.col("revenue") * rate
    return priced.groupBy("currencycode", F.year("orderdate").alias("year")).agg(
        F.count(F.lit(1)).alias("line_count"),
        money.total(F.col("revenue")).alias("revenue"),
        money.rounded_total(local).alias("local_revenue"),
        F.count(F.when(F.col("revenue").isNotNull() & F.col("exchangerate").isNull(), 1)).alias("unconverted_lines"),
    )


# --- customer geography (aggregated to the customer grain first) ----------

def _customer_profitability(lines: DataFrame, customers: DataFrame, line_keys: list[str],
                            customer_columns: dict, keys: list[str], with_items=True,
                            with_cost=True) -> DataFrame:
    joined = rollup_through_customers(lines, customers, line_keys, customer_columns,
                                      profit_partials(with_items, with_cost))
    merged = joined.groupBy(*keys).agg(*profit_merges(with_items, with_cost))
    return profit_finish(merged, keys, with_items, with_cost)


def country_profitability(order_lines: DataFrame, products: DataFrame, customers: DataFrame,
                          category: str = DEFAULT_CATEGORY,
                          subcategory: str = DEFAULT_SUBCATEGORY) -> DataFrame:
    """Profitability of one subcategory by the customer's country."""
    lines = with_products(_priced(order_lines, "productkey", "customerkey"), products, [],
                          category=category, subcategory=subcategory)
    summary = _customer_profitability(lines, customers, [], {"country": F.col("countryfull")}, ["country"])
    return summary.orderBy(F.col("total_profit").desc_nulls_first(), F.col("country").asc_nulls_last())


def country_category_profitability(order_lines: DataFrame, products: DataFrame,
                                   customers: DataFrame) -> DataFrame:
    """Profitability per customer country and product category."""
    lines = with_products(_priced(order_lines, "productkey", "customerkey"), products, ["categoryname"])
    return _customer_profitability(lines, customers, ["categoryname"], {"country": F.col("countryfull")},
                                   ["country", "categoryname"])


def margin_band_by_country(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines per customer country and margin band."""
    banded = with_margin_band(_priced(order_lines, "customerkey"))
    joined = rollup_through_customers(banded, customers, ["margin_band"], {"country": F.col("countryfull")},
                                      [F.count(F.lit(1)).alias("item_count")])
    return joined.groupBy("country", "margin_band").agg(*merge_sums(["item_count"]))


def country_year_profit_matrix(order_lines: DataFrame, customers: DataFrame, calendar_days: DataFrame,
                               years: list[int] | None = None) -> DataFrame:
    """Profit with customer countries as rows and calendar years as columns."""
    years = years or DEFAULT_MATRIX_YEARS
    lines = with_calendar(_priced(order_lines, "customerkey", "orderdate"), calendar_days, ["year"])
    joined = rollup_through_customers(lines, customers, ["year"], {"country": F.col("countryfull")},
                                      [F.sum("profit").alias("profit")])
    matrix = period_matrix(joined, ["country"], "year", years, "profit", cell_type=money.TOTAL)
    return matrix.orderBy(F.col("country").asc_nulls_last())


def _segment_lines(order_lines, products, calendar_days, category, subcategory, calendar_columns):
    lines = with_products(_priced(order_lines, "productkey", "customerkey", "orderdate"), products, [],
                          category=category, subcategory=subcategory)
    return with_calendar(lines, calendar_days, calendar_columns)


def monthly_profitability(order_lines: DataFrame, products: DataFrame, customers: DataFrame,
                          calendar_days: DataFrame, category: str = DEFAULT_CATEGORY,
                          subcategory: str = DEFAULT_SUBCATEGORY,
                          country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Profitability of one segment per calendar year and month."""
    lines = _segment_lines(order_lines, products, calendar_days, category, subcategory,
                           ["year", "yearmonthshort"])
    summary = _customer_profitability(
        lines, customer_segment(customers, country=country), ["year", "yearmonthshort"], {},
        ["year", "yearmonthshort"], with_items=False)
    summary = summary.withColumnRenamed("yearmonthshort", "month")
    return summary.orderBy(F.col("total_profit").desc_nulls_first(), "year", "month")


def monthly_seasonality(order_lines: DataFrame, products: DataFrame, customers: DataFrame,
                        calendar_days: DataFrame, category: str = DEFAULT_CATEGORY,
                        subcategory: str = DEFAULT_SUBCATEGORY, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One segment with all years folded into months, ranked by profit."""
    lines = _segment_lines(order_lines, products, calendar_days, category, subcategory,
                           ["month", "month_number"])
    joined = rollup_through_customers(
        lines, customer_segment(customers, country=country), ["month", "month_number"], {},
        [F.sum("revenue").alias("total_revenue"), F.sum("profit").alias("total_profit")])
    per_month = joined.groupBy(F.col("month").alias("month_name"), "month_number").agg(
        F.sum("total_revenue").cast(money.TOTAL).alias("total_revenue"),
        F.sum("total_profit").cast(money.TOTAL).alias("total_profit"),
    )
    ranked = with_rank(per_month, [], "total_profit", "profit_rank")
    return ranked.orderBy("month_number")


def month_year_profit_matrix(order_lines: DataFrame, products: DataFrame, customers: DataFrame,
                             calendar_days: DataFrame, years: list[int] | None = None,
                             category: str = DEFAULT_CATEGORY, subcategory: str = DEFAULT_SUBCATEGORY,
                             country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One segment's profit with months as rows and years as columns."""
    years = years or DEFAULT_MATRIX_YEARS
    lines = _segment_lines(order_lines, products, calendar_days, category, subcategory,
                           ["year", "monthshort", "month_number"])
    joined = rollup_through_customers(
        lines, customer_segment(customers, country=country), ["year", "monthshort", "month_number"], {},
        [F.sum("profit").alias("profit")])
    matrix = period_matrix(joined, ["month_number", "monthshort"], "year", years, "profit",
                           cell_type=money.TOTAL)
    return matrix.orderBy("month_number").select(
        F.col("monthshort").alias("month"), *[f"y{y}" for y in years])


# --- readers from a folder of tables ---------------------------------------

def run_order_line_financials(spark: SparkSession, folder: str) -> DataFrame:
    return order_line_financials(StarSchema(spark, folder).order_lines)


def run_order_line_unit_financials(spark: SparkSession, folder: str) -> DataFrame:
    return order_line_unit_financials(StarSchema(spark, folder).order_lines)


def run_line_margin_bands(spark: SparkSession, folder: str) -> DataFrame:
    return line_margin_bands(StarSchema(spark, folder).order_lines)


def run_loss_making_lines(spark: SparkSession, folder: str) -> DataFrame:
    return loss_making_lines(StarSchema(spark, folder).order_lines)


def run_profit_range(spark: SparkSession, folder: str) -> DataFrame:
    return profit_range(StarSchema(spark, folder).order_lines)


def run_margin_band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return margin_band_distribution(StarSchema(spark, folder).order_lines)


def run_category_profitability(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return category_profitability(t.order_lines, t.products)


def run_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return category_revenue(t.order_lines, t.products)


def run_subcategory_profitability(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return subcategory_profitability(t.order_lines, t.products)


def run_subcategory_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return subcategory_revenue(t.order_lines, t.products)


def run_brand_profitability(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return brand_profitability(t.order_lines, t.products)


def run_loss_making_products(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return loss_making_products(t.order_lines, t.products)


def run_category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return category_revenue_share(t.order_lines, t.products)


def run_category_margin_band_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return category_margin_band_matrix(t.order_lines, t.products)


def run_top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return top_products_per_category(t.order_lines, t.products)


def run_return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return return_rate_by_category(t.order_lines, t.products)


def run_yearly_profitability(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return yearly_profitability(t.order_lines, t.calendar_days)


def run_monthly_revenue_rank_per_year(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return monthly_revenue_rank_per_year(t.order_lines, t.calendar_days)


def run_monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return monthly_category_revenue(t.order_lines, t.products, t.calendar_days)


def run_category_monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return category_monthly_seasonality(t.order_lines, t.products, t.calendar_days)


def run_category_year_revenue_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return category_year_revenue_matrix(t.order_lines, t.products, t.calendar_days)


def run_local_currency_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return local_currency_revenue(StarSchema(spark, folder).order_lines)


def run_country_profitability(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return country_profitability(t.order_lines, t.products, t.customers)


def run_country_category_profitability(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return country_category_profitability(t.order_lines, t.products, t.customers)


def run_margin_band_by_country(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return margin_band_by_country(t.order_lines, t.customers)


def run_country_year_profit_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return country_year_profit_matrix(t.order_lines, t.customers, t.calendar_days)


def run_monthly_profitability(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return monthly_profitability(t.order_lines, t.products, t.customers, t.calendar_days)


def run_monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return monthly_seasonality(t.order_lines, t.products, t.customers, t.calendar_days)


def run_month_year_profit_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return month_year_profit_matrix(t.order_lines, t.products, t.customers, t.calendar_days)
