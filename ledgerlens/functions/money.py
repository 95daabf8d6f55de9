"""Exact money arithmetic as Spark column expressions.

Prices and costs are stored as doubles.  Every amount is computed on exact
decimals: inputs are first taken to 6 decimal places, products are exact, and
results are rounded half away from zero (``F.round`` on decimals), never on
doubles, where 0.145 x 3 would round to 0.43 instead of 0.44.  Because
decimal sums are associative, partial aggregates can be merged in any order
and on any partitioning without changing a cent.

Two pricing bases exist:

* extended - price x quantity per line, each of revenue, cost and profit
  rounded once to cents on its own (so profit may differ from revenue - cost
  by a cent);
* unit     - price and cost per unit, quantity ignored and nothing rounded per
  line; reports round only their final sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE = T.DecimalType(18, 6)   # an input price or rate taken to 6 places
AMOUNT = T.DecimalType(18, 2)  # one line's rounded amount
TOTAL = T.DecimalType(38, 2)   # a sum of rounded amounts
TOTAL6 = T.DecimalType(38, 6)  # a sum of unrounded unit amounts
RATIO4 = T.DecimalType(38, 4)  # a margin rounded to 4 places


def exact(column: str | Column) -> Column:
    """A double price taken exactly to 6 decimal places."""
    c = F.col(column) if isinstance(column, str) else column
    return c.cast(PRICE)


def cents(value: Column) -> Column:
    """Round an exact amount half away from zero to cents."""
    return F.round(value, 2).cast(AMOUNT)


def extended_revenue() -> Column:
    return cents(exact("netprice") * F.col("quantity"))


def extended_cost() -> Column:
    return cents(exact("unitcost") * F.col("quantity"))


def extended_profit() -> Column:
    """Profit rounded on its own from the unrounded difference."""
    qty = F.col("quantity")
    return cents(exact("netprice") * qty - exact("unitcost") * qty)


def unit_revenue() -> Column:
    return exact("netprice")


def unit_cost() -> Column:
    return exact("unitcost")


def unit_profit() -> Column:
    return (exact("netprice") - exact("unitcost")).cast(PRICE)


def total(value: Column) -> Column:
    """Sum of rounded amounts; null when every amount is null."""
    return F.sum(value).cast(TOTAL)


def rounded_total(value: Column) -> Column:
    """Sum of unrounded amounts, rounded once to cents at the end."""
    return F.round(F.sum(value), 2).cast(TOTAL)


def line_margin(profit: Column, revenue: Column) -> Column:
    """profit / revenue of one line as a double; null for zero or null revenue."""
    return F.when(revenue != 0, profit.cast("double") / revenue.cast("double"))


def ratio4(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero to 4 places.

    Null when the denominator is zero or null.
    """
    return F.round(F.try_divide(numerator, F.when(denominator != 0, denominator)), 4).cast(RATIO4)
