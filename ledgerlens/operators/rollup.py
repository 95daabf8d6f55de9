"""Aggregating order lines through the customer dimension.

Customer reports group order lines by customer attributes (country, state,
cohort).  The customer table grows with the data, so joining every line to
it means shuffling every line by customer key, and a very active customer
makes one join partition huge.

Instead the lines are first aggregated to the customer grain (plus any
line-side keys such as category or year).  Partial aggregation runs before
the shuffle, so a hot customer collapses to one row per task.  The much
smaller per-customer result is joined to the customer rows and rolled up to
the report's grain.  A customer stored k times joins k times, so its sums
count k times, exactly as joining the lines first would; the partials are
exact decimal sums and counts, so the result is the same to the cent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_through_customers(
    lines: DataFrame,
    customers: DataFrame,
    line_keys: list[str],
    customer_columns: dict[str, Column],
    partials: list[Column],
    keep_customerkey: bool = False,
) -> DataFrame:
    """Per-customer partials joined to the customer rows.

    Returns one row per (customer row, line-side key) with the customer
    attributes named in ``customer_columns`` and the partial aggregates.  The
    caller groups by the attributes and merges the partials with ``sum``.
    ``customers`` may be pre-filtered; lines of absent customers drop out.
    """
    per_customer = lines.groupBy("customerkey", *line_keys).agg(*partials)
    dim = customers.select("customerkey", *[expr.alias(name) for name, expr in customer_columns.items()])
    joined = per_customer.join(dim, "customerkey", "inner")
    return joined if keep_customerkey else joined.drop("customerkey")


def merge_sums(names: list[str]) -> list[Column]:
    return [F.sum(n).alias(n) for n in names]
