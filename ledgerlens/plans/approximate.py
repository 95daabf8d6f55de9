"""Approximate aggregates for very large inputs.

Exact distinct counts need a shuffle keyed by every distinct value; a
HyperLogLog sketch (``hll_sketch_agg``) is merged from per-task
partial sketches of fixed size instead, so a hot group costs no more than a
cold one.  Quantiles use Spark's Greenwald-Khanna summaries
(``percentile_approx``), again merged from bounded partial summaries, and
return values that actually occur in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.operators.dimensions import with_products
from ledgerlens.operators.financials import line_financials
from ledgerlens.sources.tables import StarSchema

# Sketches have two to this power buckets: a standard error of 1.3%, so the
# promised 5% bound is almost four of them away.
SKETCH_BITS = 12

# Quantiles of line profit reported per category, and the summary accuracy:
# rank error at most n / QUANTILE_ACCURACY, well inside the promised 0.01 n.
PROFIT_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
QUANTILE_ACCURACY = 10_000


def approx_customers_by_country(customers: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    return customers.groupBy(F.col("countryfull").alias("country")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customerkey", F.lit(bits))).alias("customer_count"))


def approx_distinct_products_per_store(order_lines: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    return order_lines.groupBy("storekey").agg(F.hll_sketch_estimate(F.hll_sketch_agg("productkey", F.lit(bits))).alias("product_count"))


def approx_line_profit_quantiles(order_lines: DataFrame, products: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    priced = line_financials(order_lines.select("productkey", "quantity", "netprice", "unitcost"))
    lines = with_products(priced, products, ["categoryname"]).where(F.col("profit").isNotNull())
    q = F.percentile_approx("profit", PROFIT_QUANTILES, accuracy)
    per_category = lines.groupBy("categoryname").agg(q.alias("q"))
    names = ["p01", "p25", "p50", "p75", "p99"]
    return per_category.select(
        "categoryname", *[F.col("q")[i].cast(money.AMOUNT).alias(n) for i, n in enumerate(names)])


def run_approx_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return approx_customers_by_country(StarSchema(spark, folder).customers)


def run_approx_distinct_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_products_per_store(StarSchema(spark, folder).order_lines)


def run_approx_line_profit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return approx_line_profit_quantiles(t.order_lines, t.products)
