"""Report semantics on tiny tables built here: cohorts, ties, nulls, matrices, stores."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import builders
import pytest
from pyspark.sql import functions as F
from ledgerlens.plans import lookups
from ledgerlens.plans.customers import reports as C
from ledgerlens.plans.profitability import reports as P


def test_cohort_buckets_uneven_and_null(spark):
    years = [1979, 1980, 1985, 1986, 1990, 2015, 2016, 2020, 2021, None]
    people = builders.customers(spark, [
        {"customerkey": i, "startdt": None if y is None else dt.date(y, 7, 1)} for i, y in enumerate(years)])
    got = {r.customerkey: r.cohort_bucket for r in C.customer_cohort_buckets(people).collect()}
    assert [got[i] for i in range(len(years))] == [
        None, "1980 - 1985", "1980 - 1985", "1986 - 1990", "1986 - 1990", "2011 - 2015",
        "2016 - 2020", "2016 - 2020", None, None]


def test_customer_counts_distinct_and_text_as_stored(spark):
    people = builders.customers(spark, [
        {"customerkey": 1, "statefull": "Texas"},
        {"customerkey": 1, "statefull": "Texas"},          # the same record twice
        {"customerkey": 2, "statefull": "Texas "},         # trailing space: another state
        {"customerkey": 3, "statefull": "Limburg", "countryfull": "Netherlands"},
        {"customerkey": 4, "countryfull": None},
    ])
    by_country = {r.country: r.customer_count for r in C.customers_by_country(people).collect()}
    assert by_country == {"United States": 2, "Netherlands": 1, None: 1}
    by_state = {r.state: r.customer_count for r in C.customers_by_state(people).collect()}
    assert by_state == {"Texas": 1, "Texas ": 1}


def _cohort_tables(spark):
    people = builders.customers(spark, [
        {"customerkey": 1, "startdt": dt.date(1982, 1, 1)},
        {"customerkey": 2, "startdt": dt.date(1983, 1, 1)},
        {"customerkey": 3, "startdt": None},                       # no bucket
        {"customerkey": 4, "startdt": dt.date(1999, 1, 1), "statefull": "Texas"},
    ])
    things = builders.products(spark, [
        {"productkey": 1, "productname": "Alpha", "categoryname": "Audio"},
        {"productkey": 2, "productname": "Beta", "categoryname": "Phones"},
        {"productkey": 3, "productname": "Alpha", "categoryname": "Audio"},   # shares a name
    ])
    sales = builders.lines(spark, [
        {"customerkey": 1, "productkey": 1, "netprice": 10.0, "unitcost": 4.0, "quantity": 3},
        {"customerkey": 2, "productkey": 2, "netprice": 15.0, "unitcost": 5.0, "quantity": 1},
        {"customerkey": 1, "productkey": 3, "netprice": 5.0, "unitcost": 1.0, "quantity": 2},
        {"customerkey": 3, "productkey": 2, "netprice": 7.0, "unitcost": 1.0, "quantity": 1},
        {"customerkey": 4, "productkey": 1, "netprice": 9.0, "unitcost": None, "quantity": 1},
        {"customerkey": 99, "productkey": 1, "netprice": 1000.0, "quantity": 1},  # unknown customer
    ])
    return people, things, sales


def test_cohort_top_category_ties_repeat_totals_and_null_bucket_dropped(spark):
    people, things, sales = _cohort_tables(spark)
    rows = [tuple(r) for r in C.cohort_top_category(sales, people, things).collect()]
    # Audio 10 + 5 = 15 ties Phones 15 in the 1980 - 1985 cohort: both kept, totals repeated.
    assert rows == [
        ("1980 - 1985", Decimal("30.00"), Decimal("20.00"), "Audio"),
        ("1980 - 1985", Decimal("30.00"), Decimal("20.00"), "Phones"),
    ]


def test_cohort_value_unit_basis_keeps_null_bucket(spark):
    people, _, sales = _cohort_tables(spark)
    rows = [tuple(r) for r in C.cohort_value(sales, people).collect()]
    assert rows == [
        ("1980 - 1985", Decimal("30.00"), 6, Decimal("20.00")),
        (None, Decimal("7.00"), 1, Decimal("6.00")),
    ]


def test_cohort_top_product_merges_names(spark):
    people, things, sales = _cohort_tables(spark)
    rows = [tuple(r) for r in C.cohort_top_product(sales, people, things).collect()]
    assert rows == [
        ("1980 - 1985", "Alpha", Decimal("15.00")),
        ("1980 - 1985", "Beta", Decimal("15.00")),
        ("1996 - 2000", "Alpha", Decimal("9.00")),
        (None, "Beta", Decimal("7.00")),
    ]


def test_repeated_customer_rows_multiply_lines(spark):
    people = builders.customers(spark, [{"customerkey": 1}, {"customerkey": 1}])
    sales = builders.lines(spark, [{"customerkey": 1, "netprice": 10.0, "quantity": 2}])
    rows = [tuple(r) for r in C.cohort_value(sales, people).collect()]
    assert rows == [("2001 - 2005", Decimal("20.00"), 4, Decimal("10.00"))]


def test_month_year_matrix_null_cells_and_outside_years(spark):
    cal = builders.calendar(spark, dt.date(2015, 1, 1), dt.date(2024, 12, 31))
    people = builders.customers(spark, [{"customerkey": 1}])
    things = builders.products(spark, [{"productkey": 1}])
    sales = builders.lines(spark, [
        {"orderdate": dt.date(2016, 2, 3), "netprice": 10.0, "unitcost": 4.0, "quantity": 1},
        {"orderdate": dt.date(2016, 2, 9), "netprice": 10.0, "unitcost": 4.0, "quantity": 1},
        {"orderdate": dt.date(2024, 5, 1), "netprice": 10.0, "unitcost": 4.0, "quantity": 1},  # outside
        {"orderdate": dt.date(2014, 5, 1), "netprice": 10.0, "unitcost": 4.0, "quantity": 1},  # no calendar
    ])
    out = P.month_year_profit_matrix(sales, things, people, cal)
    assert out.columns == ["month"] + [f"y{y}" for y in range(2016, 2024)]
    rows = [tuple(r) for r in out.collect()]
    assert rows == [("Feb", Decimal("12.00"), *[None] * 7), ("May", *[None] * 8)]


def test_monthly_seasonality_rank_has_gaps(spark):
    cal = builders.calendar(spark, dt.date(2019, 1, 1), dt.date(2019, 12, 31))
    people = builders.customers(spark, [{"customerkey": 1}])
    things = builders.products(spark, [{"productkey": 1}])
    sales = builders.lines(spark, [
        {"orderdate": dt.date(2019, 1, 1), "netprice": 10.0, "unitcost": 0.0},
        {"orderdate": dt.date(2019, 2, 1), "netprice": 10.0, "unitcost": 0.0},
        {"orderdate": dt.date(2019, 3, 1), "netprice": 5.0, "unitcost": 0.0},
        {"orderdate": dt.date(2019, 4, 1), "netprice": None, "unitcost": 0.0},
    ])
    rows = [(r.month_name, r.month_number, r.profit_rank)
            for r in P.monthly_seasonality(sales, things, people, cal).collect()]
    assert rows == [("January", 1, 2), ("February", 2, 2), ("March", 3, 4), ("April", 4, 1)]


def test_report_order(spark, small_folder):
    rows = P.run_category_profitability(spark, small_folder).collect()
    profits = [r.total_profit for r in rows]
    assert profits == sorted(profits, reverse=True)
    bands = [r.margin_band for r in P.run_margin_band_distribution(spark, small_folder).collect()]
    assert bands == sorted(b for b in bands if b is not None) + ([None] if None in bands else [])
    months = [r.month_number for r in P.run_monthly_seasonality(spark, small_folder).collect()]
    assert months == sorted(months)


def test_return_rate_counts_negative_quantities_only(spark):
    things = builders.products(spark, [{"productkey": 1, "categoryname": "Audio"},
                                       {"productkey": 2, "categoryname": "Phones"}])
    sales = builders.lines(spark, [
        {"productkey": 1, "quantity": 4, "netprice": 10.0},
        {"productkey": 1, "quantity": -1, "netprice": 10.0},
        {"productkey": 1, "quantity": 0, "netprice": 10.0},
        {"productkey": 1, "quantity": None, "netprice": 10.0},
        {"productkey": 2, "quantity": -2, "netprice": 5.0},     # only returns
        {"productkey": 9, "quantity": -5, "netprice": 5.0},     # unknown product
    ])
    rows = {r.categoryname: tuple(r)[1:] for r in P.return_rate_by_category(sales, things).collect()}
    assert rows == {
        "Audio": (2019, 4, 1, Decimal("40.00"), Decimal("10.00"), 0.25),
        "Phones": (2019, None, 2, None, Decimal("10.00"), None),
    }


def test_loss_making_lines_are_some_lines_without_profit(spark):
    sales = builders.lines(spark, [{"netprice": float(n), "unitcost": 5.0} for n in range(10)])
    assert {r.orderkey for r in P.loss_making_lines(sales, None).collect()} == {1, 2, 3, 4, 5, 6}
    some = P.loss_making_lines(sales, 4).collect()
    assert len(some) == 4 and all(r.profit <= 0 for r in some)


@pytest.mark.parametrize("years,prices", [((2001, 2001, 2001), (1.0, 2.0, 3.0)), ((2001, 2002, 2003), (2.0, 2.0, 2.0))])
def test_correlation_without_variance_is_null(spark, years, prices):
    people = builders.customers(spark, [{"customerkey": i, "startdt": dt.date(y, 1, 1)} for i, y in enumerate(years)])
    sales = builders.lines(spark, [{"customerkey": i, "netprice": p} for i, p in enumerate(prices)])
    assert tuple(C.cohort_spend_correlation(sales, people).first()) == (3, None)


def test_correlation_of_a_straight_line_is_one(spark):
    people = builders.customers(spark, [{"customerkey": i, "startdt": dt.date(2000 + i, 1, 1)} for i in range(4)])
    sales = builders.lines(spark, [{"customerkey": i, "netprice": 2.0 * i} for i in range(4)])
    assert C.cohort_spend_correlation(sales, people).first().correlation == pytest.approx(1)


def test_segment_without_a_filter_does_not_join_its_table(spark):
    sales = builders.lines(spark, [{"customerkey": 1}, {"customerkey": 99}, {"productkey": 99}])
    people = builders.customers(spark, [{"customerkey": 1}, {"customerkey": 1}])  # stored twice
    things = builders.products(spark, [{"productkey": 1}])
    rows = lookups.segment_order_lines(sales, things, people, country=None).collect()
    assert sorted((r.orderkey, r.productname, r.countryfull) for r in rows) == [(1, "Thing", None), (2, "Thing", None)]
    rows = lookups.segment_order_lines(sales, things, people, None, None, None).collect()
    assert sorted((r.orderkey, r.productname, r.countryfull) for r in rows) == [(k, None, None) for k in (1, 2, 3)]


def test_margin_bands_with_own_edges(spark):
    sales = builders.lines(spark, [{"netprice": 100.0, "unitcost": float(c)} for c in (120, 100, 95, 90, 50)])
    edges = [Decimal("0"), Decimal("0.05"), Decimal("0.125")]
    got = {r.margin_band: r.item_count for r in P.margin_band_distribution(sales, edges).collect()}
    assert got == {"< 0%": 1, "0% - 5%": 2, "5% - 12.5%": 1, "> 12.5%": 1}


def test_order_line_calendar_values(spark):
    days = builders.calendar(spark, dt.date(2019, 3, 1), dt.date(2019, 3, 31))
    sales = builders.lines(spark, [{}, {"orderdate": dt.date(2014, 1, 1)}])
    assert [tuple(r) for r in lookups.order_line_calendar(sales, days).collect()] == [
        (1, 0, dt.date(2019, 3, 5), 2019, "March", "Mar", "Mar 2019", 3)]


def test_enriched_lines_keep_lines_of_unknown_keys(spark):
    from ledgerlens.plans.tables import enriched_order_lines

    sales = builders.lines(spark, [{"quantity": 2}, {"customerkey": 9, "productkey": 9, "orderdate": dt.date(2014, 1, 1)}])
    wide = enriched_order_lines(sales, builders.products(spark, [{"productkey": 1}]), builders.customers(spark, [{"customerkey": 1}]),
                                builders.calendar(spark, dt.date(2019, 3, 1), dt.date(2019, 3, 31)))
    assert {tuple(r) for r in wide.drop("linenumber", "orderdate", "cost").collect()} == {
        (1, 2, Decimal("20.00"), Decimal("10.00"), "Computers", "Desktops", "Thing", "United States", "California", "2001 - 2005", 2019, "Mar"),
        (2, 1, Decimal("10.00"), Decimal("5.00"), *[None] * 8)}
