"""Sketch-based aggregates stay within their promised error of the exact answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators.financials import line_financials
from ledgerlens.operators.dimensions import with_products
from ledgerlens.plans import approximate as A
from ledgerlens.plans.customers import reports as C
from ledgerlens.sources.tables import StarSchema


def test_distinct_estimates_within_five_percent(spark, data_root):
    t = StarSchema(spark, f"{data_root}/sf0.01")
    exact = {r.country: r.customer_count for r in C.customers_by_country(t.customers).collect()}
    approx = {r.country: r.customer_count for r in A.approx_customers_by_country(t.customers).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n
    per_store = t.order_lines.groupBy("storekey").agg(F.countDistinct("productkey").alias("n"))
    exact_p = {r.storekey: r.n for r in per_store.collect()}
    approx_p = {r.storekey: r.product_count for r in A.approx_distinct_products_per_store(t.order_lines).collect()}
    assert approx_p.keys() == exact_p.keys()
    for k, n in exact_p.items():
        assert abs(approx_p[k] - n) <= 0.05 * n


def test_quantiles_are_actual_profits_with_close_ranks(spark, data_root):
    t = StarSchema(spark, f"{data_root}/sf0.01")
    got = {r.categoryname: r for r in A.approx_line_profit_quantiles(t.order_lines, t.products).collect()}
    priced = with_products(line_financials(t.order_lines), t.products, ["categoryname"])
    profits = priced.where(F.col("profit").isNotNull()).groupBy("categoryname").agg(
        F.sort_array(F.collect_list("profit")).alias("p")).collect()
    assert {r.categoryname for r in profits} == got.keys()
    for r in profits:
        values, n, est = r.p, len(r.p), got[r.categoryname]
        estimates = [est.p01, est.p25, est.p50, est.p75, est.p99]
        assert estimates == sorted(estimates)
        for q, v in zip(A.PROFIT_QUANTILES, estimates):
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n
