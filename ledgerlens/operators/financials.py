"""Line financials: price every order line on the extended or unit basis."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from ledgerlens.functions import money
from ledgerlens.functions.bands import margin_band

EXTENDED = "extended"
UNIT = "unit"


def line_financials(lines: DataFrame, basis: str = EXTENDED) -> DataFrame:
    """Add ``revenue``, ``cost`` and ``profit`` to each order line.

    * ``extended``: price x quantity, each amount rounded once to cents on
      its own, as ``decimal(18,2)``;
    * ``unit``: price and cost per unit as exact ``decimal(18,6)``, quantity
      ignored, unrounded.

    A null input gives null in the amounts that use it.  No currency
    conversion is applied: amounts stay in the reporting currency.
    """
    if basis == EXTENDED:
        return lines.withColumns(
            {
                "revenue": money.extended_revenue(),
                "cost": money.extended_cost(),
                "profit": money.extended_profit(),
            }
        )
    if basis == UNIT:
        return lines.withColumns(
            {
                "revenue": money.unit_revenue(),
                "cost": money.unit_cost(),
                "profit": money.unit_profit(),
            }
        )
    raise ValueError(f"unknown pricing basis {basis!r}; use 'extended' or 'unit'")


def with_margin_band(priced: DataFrame, name: str = "margin_band", edges: list[Decimal] | None = None) -> DataFrame:
    """Label each priced line with its profit-margin band, between ``edges`` if given."""
    return priced.withColumn(name, margin_band(priced["profit"], priced["revenue"], edges))
