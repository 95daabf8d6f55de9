"""Profit-margin bands of an order line.

The bands are checked in order and the first that holds wins.  The edges
overlap on purpose: exactly 0.35 falls in '25% - 35%' (closed at both ends)
and exactly 0.75 in '65% - 75%', so neither ``width_bucket`` nor a
``Bucketizer`` reproduces them.

The margin m = profit / revenue is compared without dividing: for revenue r
and profit p, m < k holds exactly when p * sign(r) < k * |r|.  That keeps the
test exact on decimals and costs no decimal division per line.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels with their upper edges (inclusive), in the order they are tried
# after 'No Revenue' and '< 25%'; margins above the last edge are '> 75%'.
NO_REVENUE = "No Revenue"
BELOW_LOWEST = "< 25%"
LOWEST_EDGE = Decimal("0.25")
BANDS = [
    ("25% - 35%", Decimal("0.35")),
    ("35% - 45%", Decimal("0.45")),
    ("45% - 55%", Decimal("0.55")),
    ("55% - 65%", Decimal("0.65")),
    ("65% - 75%", Decimal("0.75")),
]
ABOVE_HIGHEST = "> 75%"

BAND_LABELS = [NO_REVENUE, BELOW_LOWEST] + [label for label, _ in BANDS] + [ABOVE_HIGHEST]


def bands_between(edges: list[Decimal]) -> list[tuple[str, Decimal]]:
    """Labels and upper edges of the bands between ascending ``edges``, at least two of them."""
    percent = [f"{edge * 100:f}".rstrip("0").rstrip(".") + "%" if "." in f"{edge * 100:f}" else f"{edge * 100}%" for edge in edges]
    return [(f"{low} - {high}", upper) for low, high, upper in zip(percent, percent[1:], edges[1:])]


def margin_band(profit: Column, revenue: Column, edges: list[Decimal] | None = None) -> Column:
    """The band label of a line, or null when the margin is undefined.

    ``edges`` replaces the usual edges from 25% to 75%.
    """
    edges = edges or [LOWEST_EDGE, *(upper for _, upper in BANDS)]
    bands = bands_between(edges)
    lowest, highest = bands[0][0].split(" - ")[0], bands[-1][0].split(" - ")[1]
    signed_profit = F.when(revenue < 0, -profit).otherwise(profit)
    size = F.abs(revenue)

    def edge(k: Decimal) -> Column:
        return size * F.lit(k)

    expr = F.when(revenue == 0, F.lit(NO_REVENUE)).when(
        signed_profit < edge(edges[0]), F.lit(f"< {lowest}")
    )
    for label, upper in bands:
        expr = expr.when(signed_profit <= edge(upper), F.lit(label))
    return expr.when(signed_profit > edge(edges[-1]), F.lit(f"> {highest}"))
