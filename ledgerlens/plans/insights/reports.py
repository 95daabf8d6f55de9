"""Analyses that explain profit, follow customers over time and look ahead.

Money is on the extended basis: price times quantity, rounded to cents per line.  Repeated
rows count as often as they occur, except where a report counts distinct things.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.functions.bands import BANDS, LOWEST_EDGE
from ledgerlens.operators.dimensions import with_calendar, with_products
from ledgerlens.operators.financials import line_financials
from ledgerlens.session import shared_folder
from ledgerlens.sources.tables import StarSchema

PROFIT_EDGES = [Decimal(0), LOWEST_EDGE, *(upper for _, upper in BANDS)]


def discount_profitability(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """What discounts cost: lines, units, revenue, profit and price given away per category and whole percent off.

    The percentage is exact, halves rounded away from zero, and null if a price is missing or the list price is 0.
    """
    listed, paid = money.exact("unitprice"), money.exact("netprice")
    off = listed - paid
    percent = F.signum(off * F.signum(listed)).cast("int") * F.expr(
        "CASE WHEN CAST(unitprice AS DECIMAL(18,6)) <> 0 THEN (200 * abs(CAST(unitprice AS DECIMAL(18,6)) - CAST(netprice AS DECIMAL(18,6))) "
        "+ abs(CAST(unitprice AS DECIMAL(18,6)))) div (2 * abs(CAST(unitprice AS DECIMAL(18,6)))) END").cast("int")
    lines = line_financials(order_lines.select("productkey", "quantity", "unitprice", "netprice", "unitcost")).withColumns({
        "discount_percent": percent, "given": money.cents(listed * F.col("quantity") - paid * F.col("quantity"))})
    return with_products(lines, products, ["categoryname"]).groupBy("categoryname", "discount_percent").agg(
        F.count("*").alias("line_count"), F.sum("quantity").alias("units"), money.total(F.col("revenue")).alias("revenue"),
        money.total(F.col("profit")).alias("profit"), money.total(F.col("given")).alias("discount_amount"))


def margin_band_profit(order_lines: DataFrame, edges: list[Decimal] | None = None) -> DataFrame:
    """Lines, revenue and profit per margin band between ascending ``edges``.

    Band 0 has lines without revenue, band 1 those below the first edge, and the last one those above all edges.
    """
    edges = edges or PROFIT_EDGES
    priced = line_financials(order_lines.select("quantity", "netprice", "unitcost"))
    revenue, last = F.abs("revenue"), len(edges) + 1
    profit = F.when(F.col("revenue") < 0, -F.col("profit")).otherwise(F.col("profit"))
    band = F.when(F.col("revenue") == 0, 0).when(profit < revenue * F.lit(edges[0]), 1)
    for number, edge in enumerate(edges[1:], 2):
        band = band.when(profit <= revenue * F.lit(edge), number)
    band = band.when(profit > revenue * F.lit(edges[-1]), last)

    def edge_at(offset: int) -> Column:
        inside = F.col("band").between(1 + offset, last - 1 + offset)
        return F.when(inside, F.element_at(F.array(*(F.lit(float(e)) for e in edges)), F.greatest(F.col("band") - offset, F.lit(1))))

    return priced.withColumn("band", band).groupBy("band").agg(
        F.count("*").alias("line_count"), money.total(F.col("revenue")).alias("revenue"), money.total(F.col("profit")).alias("profit"),
    ).select("band", edge_at(1).alias("lower_edge"), edge_at(0).alias("upper_edge"), "line_count", "revenue", "profit")


def customer_demographics_value(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, orders, revenue and profit per gender and age, in tens of full years on the order's day.

    Lines are summed per order before they meet the customers; a customer stored twice counts its lines twice.
    """
    priced = line_financials(order_lines.select("customerkey", "orderkey", "orderdate", "quantity", "netprice", "unitcost"))
    orders = priced.groupBy("customerkey", "orderkey", "orderdate").agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    day = lambda c: F.month(c) * 100 + F.day(c)
    age = F.year("orderdate") - F.year("birthday") - F.when(day("orderdate") < day("birthday"), 1).otherwise(0)
    people = orders.join(customers.select("customerkey", "gender", "birthday"), "customerkey")
    return people.groupBy("gender", (F.floor(age / 10) * 10).cast("int").alias("age_group")).agg(
        F.countDistinct("customerkey").alias("customer_count"), F.countDistinct("orderkey").alias("order_count"),
        money.total(F.col("revenue")).alias("revenue"), money.total(F.col("profit")).alias("profit"))


def first_purchase_retention(order_lines: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """How many of the customers who first bought in a month buy again in each later month, and what they spend.

    Returns and days outside the calendar are left out.
    """
    bought = order_lines.where("quantity > 0").select("customerkey", "orderdate", "quantity", "netprice", "unitcost")
    months = with_calendar(line_financials(bought), calendar_days, []).groupBy(
        "customerkey", F.trunc("orderdate", "month").alias("month")).agg(F.sum("revenue").alias("revenue"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customerkey")))
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active_customers"), money.total(F.col("revenue")).alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue")


def fifths(rows: DataFrame, measure: str, score: str) -> DataFrame:
    """The score, 1 to 5, of each value of ``measure`` (larger is better, null is worst), by how many rows are worse.

    Rows are counted per value and values are sorted over all tasks, so neither a common value nor the whole table meets in one.
    """
    values = rows.groupBy(measure).agg(F.count("*").alias("same"))
    placed = values.repartitionByRange(measure).withColumn("part", F.spark_partition_id()).checkpoint()
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("same").alias("all")).withColumn(
        "earlier", F.coalesce(F.sum("all").over(before(Window.orderBy("part"))), F.lit(0)))  # a row for each task
    total = parts.agg(F.sum("all").alias("total"))
    worse = F.col("earlier") + F.coalesce(F.sum("same").over(before(Window.partitionBy("part").orderBy(F.col(measure).asc_nulls_first()))), F.lit(0))
    scored = placed.join(parts.select("part", "earlier"), "part").withColumn("worse", worse).join(F.broadcast(total))
    return scored.select(F.col(measure).alias(f"{score}_value"), (F.expr("5 * worse div total") + 1).cast("int").alias(score))


def customer_rfm_scores(order_lines: DataFrame) -> DataFrame:
    """Every buyer's last order, orders and revenue, each scored from 1 to 5 (best) among all buyers."""
    shared_folder(order_lines.sparkSession)  # a local session gets its checkpoint folder here
    priced = line_financials(order_lines.select("customerkey", "orderkey", "orderdate", "quantity", "netprice", "unitcost"))
    orders = priced.groupBy("customerkey", "orderkey").agg(F.max("orderdate").alias("day"), F.sum("revenue").alias("revenue"))
    buyers = orders.groupBy("customerkey").agg(
        F.max("day").alias("last_order"), F.count("*").alias("order_count"), money.total(F.col("revenue")).alias("revenue")).checkpoint()
    latest = F.broadcast(buyers.agg(F.max("last_order").alias("latest")))
    scored = buyers.join(latest).withColumn("recency_days", F.datediff("latest", "last_order")).drop("latest")
    for measure, score in (("last_order", "recency_score"), ("order_count", "frequency_score"), ("revenue", "monetary_score")):
        table = fifths(buyers, measure, score)
        scored = scored.join(table, F.col(measure).eqNullSafe(F.col(f"{score}_value"))).drop(f"{score}_value")
    return scored.select("customerkey", "last_order", "recency_days", "order_count", "revenue", "recency_score", "frequency_score", "monetary_score")


def products_bought_together(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with support, confidence both ways and lift.

    Repeats and quantities play no part.  Pairs are formed within an order only, so their number follows the orders' sizes.
    """
    baskets = with_products(order_lines.select("orderkey", "productkey"), products, []).distinct()
    left, right = (baskets.select("orderkey", F.col("productkey").alias(name)) for name in ("product_a", "product_b"))
    pairs = left.join(right, "orderkey").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("order_count"))
    holding = baskets.groupBy("productkey").agg(F.count("*").alias("holding"))
    every = F.broadcast(baskets.agg(F.countDistinct("orderkey").alias("baskets")))
    for name in ("a", "b"):
        pairs = pairs.join(holding.select(F.col("productkey").alias(f"product_{name}"), F.col("holding").alias(f"with_{name}")), f"product_{name}")
    return pairs.join(every).select(
        "product_a", "product_b", "order_count", (F.col("order_count") / F.col("baskets")).alias("support"),
        (F.col("order_count") / F.col("with_a")).alias("confidence_a_to_b"), (F.col("order_count") / F.col("with_b")).alias("confidence_b_to_a"),
        (F.col("order_count") * F.col("baskets") / (F.col("with_a") * F.col("with_b"))).alias("lift"))


def profit_change_drivers(order_lines: DataFrame, products: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Each category's profit change from the year before, split into volume, price, cost and assortment.

    The first three compare products sold in both years; assortment is the change of all others.  The four add up to the whole.
    """
    counted = order_lines.where("quantity IS NOT NULL AND netprice IS NOT NULL AND unitcost IS NOT NULL")
    counted = counted.select("productkey", "orderdate", "quantity", *(money.exact(c).alias(c) for c in ("netprice", "unitcost")))
    sums = with_calendar(counted, calendar_days, ["year"]).groupBy("productkey", "year").agg(
        F.sum("quantity").cast("double").alias("u"), F.sum(F.col("netprice") * F.col("quantity")).cast("double").alias("r"),
        F.sum(F.col("unitcost") * F.col("quantity")).cast("double").alias("c"))
    sums = with_products(sums, products, ["categoryname"])
    now, before = (sums.select("productkey", "categoryname", (F.col("year") + k).alias("year"), *(F.col(c).alias(f"{c}{1 - k}") for c in "urc"))
                   for k in (0, 1))
    both = now.join(before, ["productkey", "categoryname", "year"], "full")
    zero = lambda text: F.expr(f"sum(CASE WHEN u1 > 0 AND u0 > 0 THEN {text} ELSE 0 END)")
    change = "coalesce(r1 - c1, 0) - coalesce(r0 - c0, 0)"
    effects = {
        "profit_change": F.expr(f"sum({change})"),
        "volume_effect": zero("(u1 - u0) * (r0 - c0) / u0"),
        "price_effect": zero("u1 * (r1 / u1 - r0 / u0)"),
        "cost_effect": zero("u1 * (c0 / u0 - c1 / u1)"),
        "assortment_effect": F.expr(f"sum(CASE WHEN u1 > 0 AND u0 > 0 THEN 0 ELSE {change} END)"),
    }
    found = both.groupBy("categoryname", "year").agg(F.count("u1").alias("now"), F.count("u0").alias("before"), *(e.alias(n) for n, e in effects.items()))
    return found.where("now > 0 AND before > 0").select(
        "categoryname", "year", *(F.when(F.abs(n) >= 0.005, F.col(n)).otherwise(0.0).alias(n) for n in effects))


def monthly_revenue_forecast(order_lines: DataFrame, products: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Each category's revenue in the next twelve months: a straight trend and a level for each calendar month.

    Fitted by least squares over all months from the first to the last with sales; under 13 months there is no forecast.
    """
    lines = line_financials(order_lines.select("productkey", "orderdate", "quantity", "netprice", "unitcost"))
    lines = with_calendar(with_products(lines, products, ["categoryname"]), calendar_days, [])
    sold = lines.groupBy("categoryname", F.trunc("orderdate", "month").alias("month")).agg(F.sum("revenue").cast("double").alias("revenue"))
    span = sold.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    grid = sold.select("categoryname").distinct().join(F.broadcast(span))  # categories and one row
    number = F.months_between("month", "first").cast("int")
    series = grid.withColumn("month", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))).join(
        sold, ["categoryname", "month"], "left").select("categoryname", "first", "last", F.month("month").alias("season"), number.alias("t"),
                                                        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    season = Window.partitionBy("categoryname", "season")
    off = series.withColumns({"mean_t": F.avg("t").over(season), "mean": F.avg("revenue").over(season)})
    slope = F.try_divide(F.sum((F.col("t") - F.col("mean_t")) * (F.col("revenue") - F.col("mean"))), F.sum((F.col("t") - F.col("mean_t")) ** 2))
    trend = off.groupBy("categoryname").agg(slope.alias("slope"), F.count("*").alias("months"))
    levels = off.select("categoryname", "season", "first", "last", "mean_t", "mean").distinct().join(trend.where("months >= 13"), "categoryname")
    ahead = levels.withColumn("month", F.explode(F.expr("transform(sequence(1, 12), k -> CAST(add_months(last, k) AS DATE))"))).where("month(month) = season")
    return ahead.select("categoryname", "month", (F.col("mean") + F.col("slope") * (number - F.col("mean_t"))).alias("forecast"))


def run_discount_profitability(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return discount_profitability(t.order_lines, t.products)


def run_margin_band_profit(spark: SparkSession, folder: str) -> DataFrame:
    return margin_band_profit(StarSchema(spark, folder).order_lines)


def run_customer_demographics_value(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return customer_demographics_value(t.order_lines, t.customers)


def run_first_purchase_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return first_purchase_retention(t.order_lines, t.calendar_days)


def run_customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customer_rfm_scores(StarSchema(spark, folder).order_lines)


def run_products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return products_bought_together(t.order_lines, t.products)


def run_profit_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return profit_change_drivers(t.order_lines, t.products, t.calendar_days)


def run_monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return monthly_revenue_forecast(t.order_lines, t.products, t.calendar_days)
