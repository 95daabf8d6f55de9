"""Customer, geography and cohort reports.

Money here uses the *unit* basis unless a report is given ``basis="extended"``: the per-unit net price and cost summed over
lines, quantity ignored, rounded only at the end; ``total_items`` and
``units`` are sums of quantity.  This is the basis the cohort study was
designed on, and it differs from the profitability reports on purpose.

A line counts once per customer row with its key, so a customer stored twice
counts its lines twice; lines of unknown customers drop out.  Lines are
aggregated to the customer grain before the customer join
(:mod:`ledgerlens.operators.rollup`): the customer table grows with the data
and some customers are far more active than others.

Cohorts are start-year buckets (:mod:`ledgerlens.functions.cohorts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.functions.cohorts import cohort_bucket, cohort_year
from ledgerlens.operators.dimensions import customer_segment, with_products
from ledgerlens.operators.financials import UNIT, line_financials
from ledgerlens.operators.ranking import top_per_group
from ledgerlens.operators.rollup import merge_sums, rollup_through_customers
from ledgerlens.sources.tables import StarSchema

DEFAULT_COUNTRY = "United States"
DEFAULT_STATE = "California"
DEFAULT_STATES = ["California", "Texas", "Florida", "New York"]


def customer_cohort_buckets(customers: DataFrame) -> DataFrame:
    """Every customer row with its start year and cohort bucket."""
    year = cohort_year("startdt")
    return customers.select("customerkey", year.alias("cohort_year"), cohort_bucket(year).alias("cohort_bucket"))


def _bucket() -> F.Column:
    return cohort_bucket(cohort_year("startdt"))


def _lines(order_lines: DataFrame, *columns: str, basis: str = UNIT) -> DataFrame:
    needed = {"netprice", "unitcost", "quantity", "customerkey", *columns}
    return line_financials(order_lines.select(*[c for c in order_lines.columns if c in needed]), basis=basis)


# Partials of the unit-basis measures; merged by sum.
def _unit_partials(items: str | None = "total_items", revenue: str | None = "total_revenue",
                   profit: str | None = "total_profit") -> list[F.Column]:
    aggs = []
    if items:
        aggs.append(F.sum("quantity").alias(items))
    if revenue:
        aggs.append(F.sum("revenue").alias(revenue))
    if profit:
        aggs.append(F.sum("profit").alias(profit))
    return aggs


def _round(name: str) -> F.Column:
    return F.round(F.col(name), 2).cast(money.TOTAL).alias(name)


# --- customers alone ---------------------------------------------------------

def customers_by_country(customers: DataFrame) -> DataFrame:
    """Distinct customers per country, buyers or not (exact count)."""
    counts = customers.groupBy(F.col("countryfull").alias("country")).agg(
        F.countDistinct("customerkey").alias("customer_count"))
    return counts.orderBy(F.col("customer_count").desc(), F.col("country").asc_nulls_last())


def customers_by_state(customers: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Distinct customers per state of one country; states exactly as stored."""
    counts = customers.where(F.col("countryfull") == F.lit(country)).groupBy(
        F.col("statefull").alias("state")).agg(F.countDistinct("customerkey").alias("customer_count"))
    return counts.orderBy(F.col("customer_count").desc(), F.col("state").asc_nulls_last())


def cohort_customer_counts(customers: DataFrame) -> DataFrame:
    """Distinct customers per country and cohort bucket."""
    return customers.groupBy(F.col("countryfull").alias("country"), _bucket().alias("cohort_bucket")).agg(
        F.countDistinct("customerkey").alias("customer_count"))


def cohort_sums(order_lines: DataFrame, customers: DataFrame, basis: str = UNIT) -> DataFrame:
    """Sums per state, cohort and product key, from which every report on states and cohorts follows."""
    dim = customers.select("customerkey", F.col("statefull").alias("state"), _bucket().alias("cohort_bucket"))
    joined = _lines(order_lines, "productkey", basis=basis).join(dim, "customerkey")
    return joined.groupBy("state", "cohort_bucket", "productkey").agg(*_unit_partials())


# --- lines through customers ---------------------------------------------------

def state_category_spend(order_lines: DataFrame, customers: DataFrame, products: DataFrame,
                         states: list[str] | None = None, basis: str = UNIT) -> DataFrame:
    """Units and unrounded unit-price revenue per listed state and category."""
    states = list(states or DEFAULT_STATES)
    lines = with_products(_lines(order_lines, "productkey", basis=basis), products, ["categoryname"])
    joined = rollup_through_customers(
        lines, customer_segment(customers, states=states, columns=["statefull"]), ["categoryname"],
        {"state": F.col("statefull")}, _unit_partials(profit=None))
    return spend_of_states(joined)


def spend_of_states(joined: DataFrame) -> DataFrame:
    """The spend report from sums per state and category, at any finer grain."""
    spend = joined.groupBy("state", "categoryname").agg(*merge_sums(["total_items", "total_revenue"]))
    spend = spend.select("state", "categoryname", F.col("total_items").cast("bigint"),
                         F.col("total_revenue").cast(money.TOTAL6).alias("total_revenue"))
    return spend.orderBy(F.col("state").asc_nulls_last(), F.col("total_revenue").desc_nulls_first(),
                         F.col("categoryname").asc_nulls_last())


def cohort_top_category(order_lines: DataFrame, customers: DataFrame, products: DataFrame,
                        state: str = DEFAULT_STATE, basis: str = UNIT) -> DataFrame:
    """Each cohort's totals for one state beside its top category by revenue.

    One aggregation to (cohort, category) serves both outputs: the cohort
    totals are a window sum over that small result, and the top category is
    a rank over the same rows, so the lines are read and shuffled once.
    Customers without a bucket are left out; tied categories repeat totals.
    """
    lines = with_products(_lines(order_lines, "productkey", basis=basis), products, ["categoryname"])
    segment = customer_segment(customers, states=[state], columns=["startdt"]).where(_bucket().isNotNull())
    joined = rollup_through_customers(lines, segment, ["categoryname"], {"cohort_bucket": _bucket()},
                                      _unit_partials(items=None, revenue="revenue", profit="profit"))
    return top_categories(joined)


def top_categories(joined: DataFrame) -> DataFrame:
    """The top category report from sums per cohort and category, at any finer grain."""
    per_category = joined.groupBy("cohort_bucket", "categoryname").agg(*merge_sums(["revenue", "profit"]))
    cohort = Window.partitionBy("cohort_bucket")
    with_totals = per_category.withColumns({
        "cohort_revenue": F.sum("revenue").over(cohort),
        "cohort_profit": F.sum("profit").over(cohort),
    })
    top = top_per_group(with_totals, ["cohort_bucket"], "revenue", 1)
    return top.select(
        "cohort_bucket",
        F.round("cohort_revenue", 2).cast(money.TOTAL).alias("revenue"),
        F.round("cohort_profit", 2).cast(money.TOTAL).alias("profit"),
        F.col("categoryname").alias("top_category"),
    ).orderBy(F.col("cohort_bucket").asc_nulls_last(), F.col("top_category").asc_nulls_last())


def cohort_value(order_lines: DataFrame, customers: DataFrame, state: str = DEFAULT_STATE, basis: str = UNIT) -> DataFrame:
    """Revenue, units and profit per cohort of one state's customers."""
    segment = customer_segment(customers, states=[state], columns=["startdt"])
    joined = rollup_through_customers(_lines(order_lines, basis=basis), segment, [], {"cohort_bucket": _bucket()},
                                      _unit_partials())
    return value_of_cohorts(joined)


def value_of_cohorts(joined: DataFrame) -> DataFrame:
    """The cohort value report from sums per cohort, at any finer grain."""
    merged = joined.groupBy("cohort_bucket").agg(*merge_sums(["total_revenue", "total_items", "total_profit"]))
    return merged.select("cohort_bucket", _round("total_revenue"), F.col("total_items").cast("bigint"),
                         _round("total_profit")).orderBy(F.col("cohort_bucket").asc_nulls_last())


def state_cohort_value(order_lines: DataFrame, customers: DataFrame, basis: str = UNIT) -> DataFrame:
    """Revenue and units per state and cohort, over all countries."""
    joined = rollup_through_customers(_lines(order_lines, basis=basis), customers, [],
                                      {"state": F.col("statefull"), "cohort_bucket": _bucket()},
                                      _unit_partials(profit=None))
    return value_of_state_cohorts(joined)


def value_of_state_cohorts(joined: DataFrame) -> DataFrame:
    """The state and cohort report from sums per state and cohort, at any finer grain."""
    merged = joined.groupBy("state", "cohort_bucket").agg(*merge_sums(["total_revenue", "total_items"]))
    return merged.select("state", "cohort_bucket", _round("total_revenue"),
                         F.col("total_items").cast("bigint")).orderBy(
        F.col("total_revenue").desc_nulls_first(), F.col("state").asc_nulls_last(),
        F.col("cohort_bucket").asc_nulls_last())


def cohort_top_product(order_lines: DataFrame, customers: DataFrame, products: DataFrame,
                       basis: str = UNIT) -> DataFrame:
    """Top product name by revenue in each cohort, ties kept.

    Lines meet their customers' cohorts in the only shuffle of their size and are summed per
    cohort and product key at once.  Names are attached to those few sums; products sharing
    a name merge.  Ranking uses the unrounded sums.
    """
    cohorts = customers.select("customerkey", _bucket().alias("cohort_bucket"))
    per_key = _lines(order_lines, "productkey", basis=basis).join(cohorts, "customerkey").groupBy(
        "cohort_bucket", "productkey").agg(F.sum("revenue").alias("product_revenue"))
    return top_products(with_products(per_key, products, ["productname"]))


def top_products(joined: DataFrame) -> DataFrame:
    """The top product report from sums per cohort and product name, at any finer grain."""
    per_name = joined.groupBy("cohort_bucket", "productname").agg(*merge_sums(["product_revenue"]))
    top = top_per_group(per_name, ["cohort_bucket"], "product_revenue", 1)
    return top.select("cohort_bucket", F.col("productname").alias("top_product"),
                      _round("product_revenue")).orderBy(F.col("cohort_bucket").asc_nulls_last(),
                                                         F.col("top_product").asc_nulls_last())


def cohort_category_revenue(order_lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit and units per cohort and product category."""
    lines = with_products(_lines(order_lines, "productkey"), products, ["categoryname"])
    joined = rollup_through_customers(lines, customers, ["categoryname"], {"cohort_bucket": _bucket()},
                                      _unit_partials(items="units", revenue="revenue", profit="profit"))
    merged = joined.groupBy("cohort_bucket", "categoryname").agg(*merge_sums(["revenue", "profit", "units"]))
    return merged.select("cohort_bucket", "categoryname", _round("revenue"), _round("profit"),
                         F.col("units").cast("bigint"))


def cohort_country_value(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, units and profit per customer country and cohort."""
    joined = rollup_through_customers(_lines(order_lines), customers, [],
                                      {"country": F.col("countryfull"), "cohort_bucket": _bucket()},
                                      _unit_partials())
    merged = joined.groupBy("country", "cohort_bucket").agg(
        *merge_sums(["total_revenue", "total_items", "total_profit"]))
    return merged.select("country", "cohort_bucket", _round("total_revenue"),
                         F.col("total_items").cast("bigint"), _round("total_profit"))


def yearly_cohort_value(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Per cohort and order year: distinct buyers, revenue and units."""
    lines = _lines(order_lines, "orderdate").withColumn("order_year", F.year("orderdate"))
    joined = rollup_through_customers(lines, customers, ["order_year"], {"cohort_bucket": _bucket()},
                                      _unit_partials(profit=None), keep_customerkey=True)
    merged = joined.groupBy("cohort_bucket", "order_year").agg(
        F.countDistinct("customerkey").alias("buyer_count"),
        *merge_sums(["total_revenue", "total_items"]))
    return merged.select("cohort_bucket", "order_year", "buyer_count", _round("total_revenue"),
                         F.col("total_items").cast("bigint"))


def state_top_category(order_lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Top category by unit-price revenue per customer country and state."""
    lines = with_products(_lines(order_lines, "productkey"), products, ["categoryname"])
    joined = rollup_through_customers(lines, customers, ["categoryname"],
                                      {"country": F.col("countryfull"), "state": F.col("statefull")},
                                      [F.sum("revenue").alias("category_revenue")])
    per_category = joined.groupBy("country", "state", "categoryname").agg(*merge_sums(["category_revenue"]))
    top = top_per_group(per_category, ["country", "state"], "category_revenue", 1)
    return top.select("country", "state", F.col("categoryname").alias("top_category"),
                      _round("category_revenue"))


# --- customer value (extended basis) -------------------------------------------

def customer_lifetime_value(order_lines: DataFrame) -> DataFrame:
    """Per buying customer: orders, lines, units, revenue, profit, first and last day."""
    priced = line_financials(order_lines.select("customerkey", "orderkey", "orderdate", "quantity",
                                                "netprice", "unitcost"))
    return priced.groupBy("customerkey").agg(
        F.countDistinct("orderkey").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        money.total(F.col("revenue")).alias("revenue"),
        money.total(F.col("profit")).alias("profit"),
        F.min("orderdate").alias("first_order"),
        F.max("orderdate").alias("last_order"),
    )


def buyer_share_by_country(customers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Customers per country and how many of them ever bought.

    Buyers are the distinct customer keys of the order lines, deduplicated
    with partial aggregation before the shuffle, then matched to the
    distinct (country, customer) pairs.
    """
    buyers = order_lines.select("customerkey").distinct().withColumn("bought", F.lit(1))
    people = customers.select(F.col("countryfull").alias("country"), "customerkey").distinct()
    flagged = people.join(buyers, "customerkey", "left")
    counts = flagged.groupBy("country").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count("bought").alias("buyer_count"),
    )
    return counts.withColumn("buyer_share", F.col("buyer_count") / F.col("customer_count")).orderBy(
        F.col("customer_count").desc(), F.col("country").asc_nulls_last())


def top_customers_per_country(order_lines: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue per country, ties kept.

    Each line counts once per customer, whatever the number of its customer
    rows; a customer belongs to each distinct country among its rows.  The
    rank filter becomes a per-task group limit before the shuffle, so a large
    country never reaches one task with all its customers.
    """
    priced = line_financials(order_lines.select("customerkey", "quantity", "netprice", "unitcost"))
    per_customer = priced.groupBy("customerkey").agg(money.total(F.col("revenue")).alias("revenue"))
    countries = customers.select(F.col("countryfull").alias("country"), "customerkey").distinct()
    located = per_customer.join(countries, "customerkey")
    top = top_per_group(located, ["country"], "revenue", n)
    return top.select("country", "customerkey", "revenue", "rank")


def cohort_spend_correlation(order_lines: DataFrame, customers: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Pearson correlation of start year and unit-price spend in one state.

    Customers are distinct keys with one known start year and some priced
    line; each line counts once.  Null below two customers or without
    variance.
    """
    spend = order_lines.groupBy("customerkey").agg(F.sum(money.exact("netprice")).alias("spend"))
    starters = (
        customers.where((F.col("statefull") == F.lit(state)) & F.col("startdt").isNotNull())
        .groupBy("customerkey")
        .agg(F.min(F.year("startdt")).alias("start_year"),
             F.countDistinct(F.year("startdt")).alias("start_years"))
        .where(F.col("start_years") == 1)
    )
    paired = starters.join(spend.where(F.col("spend").isNotNull()), "customerkey")
    year, amount = F.col("start_year").cast("double"), F.col("spend").cast("double")
    stats = paired.agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.try_divide(F.covar_pop(year, amount), F.stddev_pop(year) * F.stddev_pop(amount)).alias("correlation"),
    )
    return stats.select("customer_count", F.when(F.col("customer_count") >= 2, F.col("correlation")).alias("correlation"))


# --- readers from a folder of tables ---------------------------------------------

def run_customer_cohort_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return customer_cohort_buckets(StarSchema(spark, folder).customers)


def run_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return customers_by_country(StarSchema(spark, folder).customers)


def run_customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return customers_by_state(StarSchema(spark, folder).customers)


def run_cohort_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_customer_counts(StarSchema(spark, folder).customers)


def run_state_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return state_category_spend(t.order_lines, t.customers, t.products)


def run_cohort_top_category(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return cohort_top_category(t.order_lines, t.customers, t.products)


def run_cohort_value(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return cohort_value(t.order_lines, t.customers)


def run_state_cohort_value(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return state_cohort_value(t.order_lines, t.customers)


def run_cohort_top_product(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return cohort_top_product(t.order_lines, t.customers, t.products)


def run_cohort_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return cohort_category_revenue(t.order_lines, t.customers, t.products)


def run_cohort_country_value(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return cohort_country_value(t.order_lines, t.customers)


def run_yearly_cohort_value(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return yearly_cohort_value(t.order_lines, t.customers)


def run_state_top_category(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return state_top_category(t.order_lines, t.customers, t.products)


def run_customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return customer_lifetime_value(StarSchema(spark, folder).order_lines)


def run_buyer_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return buyer_share_by_country(t.customers, t.order_lines)


def run_top_customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return top_customers_per_country(t.order_lines, t.customers)


def run_cohort_spend_correlation(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return cohort_spend_correlation(t.order_lines, t.customers)
