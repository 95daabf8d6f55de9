"""Line pricing and margin bands against exact Decimal arithmetic in Python."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import builders
from ledgerlens.functions.bands import BAND_LABELS
from ledgerlens.plans.profitability.reports import (
    line_margin_bands,
    order_line_financials,
    order_line_unit_financials,
    profit_range,
)

CENT = Decimal("0.01")
MICRO = Decimal("0.000001")


def exact(x: float) -> Decimal:
    return Decimal(repr(x)).quantize(MICRO, ROUND_HALF_UP)


def cents(x: Decimal) -> Decimal:
    return x.quantize(CENT, ROUND_HALF_UP)


def expected_band(revenue, profit):
    if revenue is None or profit is None:
        return None
    if revenue == 0:
        return "No Revenue"
    m = profit / revenue
    if m < Decimal("0.25"):
        return "< 25%"
    for label, upper in [("25% - 35%", "0.35"), ("35% - 45%", "0.45"), ("45% - 55%", "0.55"),
                         ("55% - 65%", "0.65"), ("65% - 75%", "0.75")]:
        if m <= Decimal(upper):
            return label
    return "> 75%"


# (netprice, unitcost, quantity) cases with known traps
CASES = [
    (0.145, 0.0, 3),        # decimal gives 0.44 where doubles give 0.43
    (1.005, 0.004, 1),      # profit rounded on its own: 1.00, not 1.01 - 0.00
    (0.125, 0.0, -1),       # a return: halves go away from zero, -0.13
    (21.68, 5.42, 1),       # margin exactly 0.75
    (20.0, 13.0, 1),        # margin exactly 0.35
    (20.0, 15.0, 1),        # margin exactly 0.25
    (100.0, 150.0, 2),      # loss line
    (0.0, 3.0, 2),          # free line: zero revenue
    (10.1234567, 2.0000004, 7),
    (None, 3.0, 1),
    (5.0, None, 1),
    (5.0, 3.0, None),
    (-50.0, -10.0, 1),      # negative price: m = 0.8
    (99999.999999, 0.000001, 1000),
]


def _lines(spark):
    return builders.lines(spark, [{"netprice": p, "unitcost": c, "quantity": q} for p, c, q in CASES])


def test_extended_amounts_match_exact_arithmetic(spark):
    got = {r.orderkey: r for r in order_line_financials(_lines(spark)).collect()}
    for i, (p, c, q) in enumerate(CASES, start=1):
        row = got[i]
        rev = None if p is None or q is None else cents(exact(p) * q)
        cost = None if c is None or q is None else cents(exact(c) * q)
        prof = None if None in (p, c, q) else cents(exact(p) * q - exact(c) * q)
        assert (row.revenue, row.cost, row.profit) == (rev, cost, prof), (p, c, q)


def test_known_traps(spark):
    got = {r.orderkey: r for r in order_line_financials(_lines(spark)).collect()}
    assert got[1].revenue == Decimal("0.44")
    assert (got[2].revenue, got[2].cost, got[2].profit) == (Decimal("1.01"), Decimal("0.00"), Decimal("1.00"))
    assert got[3].revenue == Decimal("-0.13")


def test_unit_amounts_ignore_quantity(spark):
    got = {r.orderkey: r for r in order_line_unit_financials(_lines(spark)).collect()}
    for i, (p, c, q) in enumerate(CASES, start=1):
        row = got[i]
        assert row.unit_revenue == (None if p is None else exact(p))
        assert row.unit_cost == (None if c is None else exact(c))
        assert row.unit_profit == (None if p is None or c is None else exact(p) - exact(c))
        assert row.quantity == q


def test_margin_bands_first_match_and_closed_edges(spark):
    got = {r.orderkey: r for r in line_margin_bands(_lines(spark)).collect()}
    for i in got:
        row = got[i]
        assert row.margin_band == expected_band(row.revenue, row.profit), (CASES[i - 1], row)
    assert got[4].margin_band == "65% - 75%"
    assert got[5].margin_band == "25% - 35%"
    assert got[6].margin_band == "25% - 35%"
    assert got[8].margin_band == "No Revenue"
    assert got[13].margin_band == "> 75%"
    assert got[10].margin_band is None
    assert set(r.margin_band for r in got.values()) - {None} <= set(BAND_LABELS)


def test_profit_range_one_row_even_when_empty(spark):
    empty = builders.lines(spark, []).limit(0)
    assert [tuple(r) for r in profit_range(empty).collect()] == [(None, None)]
    row = profit_range(_lines(spark)).collect()[0]
    assert row.min_profit == Decimal("-100.00")
