"""Forecasts, profit drivers and table loads on small tables built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import builders
import pytest
from ledgerlens.plans.insights import loads
from ledgerlens.plans.insights import reports as R
from ledgerlens.sources.tables import StarSchema


def test_forecast_continues_a_trend_with_seasons(spark):
    months = [dt.date(2018 + k // 12, k % 12 + 1, 3) for k in range(30)]
    value = lambda k: 100.0 + 7 * k + 10 * ((k % 12) ** 2 % 5)
    sales = builders.lines(spark, [{"orderdate": day, "netprice": value(k)} for k, day in enumerate(months)])
    days = builders.calendar(spark, dt.date(2018, 1, 1), dt.date(2020, 12, 31))
    things = builders.products(spark, [{"productkey": 1}])
    rows = sorted(R.monthly_revenue_forecast(sales, things, days).collect(), key=lambda r: r.month)
    assert [r.month for r in rows] == [dt.date(2018 + k // 12, k % 12 + 1, 1) for k in range(30, 42)]
    assert [r.forecast for r in rows] == pytest.approx([value(k) for k in range(30, 42)])
    assert R.monthly_revenue_forecast(sales.where("orderdate < '2019-01-01'"), things, days).count() == 0


def test_drivers_add_up(spark):
    old, new = dt.date(2018, 5, 1), dt.date(2019, 5, 1)
    sales = builders.lines(spark, [
        {"orderdate": old, "quantity": 10, "netprice": 5.0, "unitcost": 3.0}, {"orderdate": new, "quantity": 12, "netprice": 6.0, "unitcost": 3.5},
        {"orderdate": new, "productkey": 2, "quantity": 1, "netprice": 9.0, "unitcost": 2.0}, {"orderdate": old, "quantity": None}])
    things = builders.products(spark, [{"productkey": 1}, {"productkey": 2}])
    days = builders.calendar(spark, dt.date(2018, 1, 1), dt.date(2019, 12, 31))
    row = R.profit_change_drivers(sales, things, days).collect()
    assert [tuple(r) for r in row] == [("Computers", 2019, pytest.approx(17), pytest.approx(4), pytest.approx(12), pytest.approx(-6), pytest.approx(7))]


def test_customer_master_merges_and_names_conflicts(spark):
    rows = loads.customer_master(builders.customers(spark, [
        {"customerkey": 1, "statefull": "Texas ", "city": "A"}, {"customerkey": 1, "statefull": "TEXAS", "city": "B", "gender": "female"},
        {"customerkey": 2, "statefull": "Texas"}, {"customerkey": 2, "statefull": "Texas"}, {"customerkey": 3, "statefull": "texas", "country": "CA"}])).collect()
    found = {r.customerkey: r for r in rows}
    assert (found[1].statefull, found[1].city, found[1].gender, found[1].record_count, found[1].conflicts) == ("Texas", None, "female", 2, ["city"])
    assert (found[2].record_count, found[2].conflicts, found[3].statefull) == (2, [], "texas")


def test_customer_master_keeps_regions_without_a_country(spark):
    rows = loads.customer_master(builders.customers(spark, [
        {"customerkey": 1, "statefull": "Texas", "country": None}, {"customerkey": 2, "statefull": "texas ", "country": None},
        {"customerkey": 3, "statefull": "texas ", "country": None}, {"customerkey": 4, "statefull": None, "country": None}])).collect()
    assert {r.customerkey: r.statefull for r in rows} == {1: "texas", 2: "texas", 3: "texas", 4: None}


def test_discount_of_prices_too_small_to_count(spark):
    sales = builders.lines(spark, [{"unitprice": 1e-7, "netprice": 1.0}, {"unitprice": 0.0}, {"unitprice": 8.0, "netprice": 6.0}])
    rows = R.discount_profitability(sales, builders.products(spark, [{"productkey": 1}])).collect()
    assert {(r.discount_percent, r.line_count) for r in rows} == {(None, 2), (25, 1)}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_sales_mart_reconciles(spark, data_root, tmp_path, name):
    folder, output = f"{data_root}/{name}", str(tmp_path / "mart")
    loads.run_sales_mart_load(spark, folder, output)
    rows = loads.run_sales_mart_load(spark, folder, output).collect()
    assert all(r.rows_read == r.repeats_dropped + r.rows_rejected + r.rows_loaded for r in rows)
    lines = StarSchema(spark, folder).order_lines
    assert sum(r.rows_read for r in rows) == lines.count()
    assert sum(r.rows_rejected + r.rows_loaded for r in rows) == lines.distinct().count()
    loaded, rejected = spark.read.parquet(f"{output}/loaded"), spark.read.parquet(f"{output}/rejected")
    assert (loaded.count(), rejected.count()) == (sum(r.rows_loaded for r in rows), sum(r.rows_rejected for r in rows))
    assert "reason" not in loaded.columns and rejected.where("reason IS NULL").count() == 0


def test_restatement_ranks_each_dimension(spark, data_root, tmp_path):
    rows = loads.run_extended_basis_restatement(spark, f"{data_root}/sf0.001", str(tmp_path)).collect()
    assert {r.dimension for r in rows} == {"cohort", "state", "category", "store"}
    for dimension in ("category", "store"):
        own = [r for r in rows if r.dimension == dimension]
        for r in own:
            assert r.extended_rank == 1 + sum((o.extended_revenue or Decimal(0)) > r.extended_revenue for o in own if o.extended_revenue is not None)
    assert (tmp_path / "cohort_top_product").is_dir()
