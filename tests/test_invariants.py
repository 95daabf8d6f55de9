"""Laws between reports, and independence from the input's partitioning."""

from __future__ import annotations

from decimal import Decimal

from helpers import assert_same_rows, rows_of
from ledgerlens.plans import lookups
from ledgerlens.plans.customers import reports as C
from ledgerlens.plans.profitability import reports as P
from ledgerlens.sources.tables import StarSchema


def _t(spark, data_root, name="sf0.01"):
    return StarSchema(spark, f"{data_root}/{name}")


def test_drill_down_adds_up(spark, data_root):
    t = _t(spark, data_root)
    cat = {r.categoryname: r for r in P.category_profitability(t.order_lines, t.products).collect()}
    sub = P.subcategory_profitability(t.order_lines, t.products).collect()
    assert sum(r.total_items for r in sub) == cat["Computers"].total_items
    assert sum(r.total_profit for r in sub) == cat["Computers"].total_profit
    rev = {r.categoryname: r for r in P.category_revenue(t.order_lines, t.products).collect()}
    for k, r in cat.items():
        assert (rev[k].total_items, rev[k].total_revenue) == (r.total_items, r.total_revenue)
    shares = [r.revenue_share for r in P.category_revenue_share(t.order_lines, t.products).collect()]
    assert abs(sum(shares) - 1) < 1e-9


def test_band_matrix_adds_up_to_distribution(spark, data_root):
    t = _t(spark, data_root)
    per_band = {}
    for r in P.category_margin_band_matrix(t.order_lines, t.products).collect():
        per_band[r.margin_band] = per_band.get(r.margin_band, 0) + r.item_count
    known = t.order_lines.join(t.products.select("productkey"), "productkey")
    whole = {r.margin_band: r.item_count for r in P.margin_band_distribution(known).collect()}
    assert per_band == whole


def test_states_add_up_to_country(spark, data_root):
    t = _t(spark, data_root, "odd")
    us = {r.country: r.customer_count for r in C.customers_by_country(t.customers).collect()}["United States"]
    assert sum(r.customer_count for r in C.customers_by_state(t.customers).collect()) >= us


def test_month_numbers_agree_with_calendar(spark, data_root):
    t = _t(spark, data_root)
    names = {(r.month, r.monthshort): r.month_number for r in lookups.calendar_month_numbers(t.calendar_days).collect()}
    stored = {(r.month, r.monthshort): r.monthnumber for r in t.calendar_days.select(
        "month", "monthshort", "monthnumber").distinct().collect()}
    assert names == stored


def test_results_do_not_depend_on_partitioning(spark, data_root):
    t = _t(spark, data_root, "odd")
    shuffled = t.order_lines.repartition(13)
    for report in (lambda ol: P.category_profitability(ol, t.products),
                   lambda ol: C.cohort_value(ol, t.customers),
                   lambda ol: C.state_category_spend(ol, t.customers, t.products)):
        assert_same_rows(rows_of(report(shuffled)), rows_of(report(t.order_lines)), "repartitioned")


def test_cohort_value_adds_up_to_state_spend_within_rounding(spark, data_root):
    t = _t(spark, data_root)
    cohorts = C.cohort_value(t.order_lines, t.customers).collect()
    spend = [r for r in C.state_category_spend(t.order_lines, t.customers, t.products,
                                               states=["California"]).collect()]
    known = t.order_lines.join(t.products.select("productkey"), "productkey")
    cohorts_known = C.cohort_value(known, t.customers).collect()
    assert sum(r.total_items for r in cohorts_known) == sum(r.total_items for r in spend)
    assert abs(sum(r.total_revenue for r in cohorts_known) - sum(r.total_revenue for r in spend)) \
        <= Decimal("0.01") * len(cohorts_known)
    assert sum(r.total_items for r in cohorts) >= sum(r.total_items for r in cohorts_known)
