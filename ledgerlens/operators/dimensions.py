"""Joining order lines to their dimensions.

Products, stores and the calendar are small and do not grow with the order
lines, so they are broadcast: each executor gets a copy and the order lines
are joined where they are read, without a shuffle.  The broadcast is still
guarded by the optimizer's size estimate of the (filtered, pruned)
dimension; above the limit the hint is dropped and Spark chooses a
sort-merge join, which adaptive execution may still turn into a broadcast
from runtime sizes.  Customers grow with the data and are never hinted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_number_from_name

# Largest estimated dimension, in bytes, that is broadcast by hint.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a DataFrame, or None if unavailable."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    except AttributeError:  # Spark Connect has no plan here: leave the choice to Spark's own threshold
        return None


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the estimated size is within ``limit_bytes``."""
    size = estimated_size_bytes(df)
    if size is not None and size <= limit_bytes:
        return F.broadcast(df)
    return df


def _equals(column: str, value) -> Column:
    return F.col(column) == F.lit(value)


def product_filter(category: str | None = None, subcategory: str | None = None) -> Column | None:
    conditions = []
    if category is not None:
        conditions.append(_equals("categoryname", category))
    if subcategory is not None:
        conditions.append(_equals("subcategoryname", subcategory))
    if not conditions:
        return None
    cond = conditions[0]
    for c in conditions[1:]:
        cond = cond & c
    return cond


def with_products(
    lines: DataFrame,
    products: DataFrame,
    columns: list[str],
    how: str = "inner",
    category: str | None = None,
    subcategory: str | None = None,
) -> DataFrame:
    """Attach product attributes; ``inner`` drops lines of unknown products.

    Optional exact-match filters on category and subcategory are applied to
    the product table before the join, so they reach the Parquet scan.
    """
    dim = products.select("productkey", *[c for c in columns if c != "productkey"])
    cond = product_filter(category, subcategory)
    if cond is not None:
        dim = dim.where(cond)
    return lines.join(broadcast_if_small(dim), "productkey", how)


def with_stores(lines: DataFrame, stores: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    dim = stores.select("storekey", *[c for c in columns if c != "storekey"])
    return lines.join(broadcast_if_small(dim), "storekey", how)


def calendar_months(calendar: DataFrame) -> DataFrame:
    """The calendar with ``month_number`` parsed from the English month name."""
    return calendar.withColumn("month_number", month_number_from_name("month"))


def with_calendar(lines: DataFrame, calendar: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Attach calendar attributes of the order day.

    ``inner`` drops lines whose order date has no calendar row.  The column
    ``month_number`` may be requested; it is parsed from the month name on
    the calendar side, once per day rather than once per line.
    """
    dim = calendar_months(calendar) if "month_number" in columns else calendar
    dim = dim.select(F.col("date").alias("orderdate"), *[c for c in columns if c != "date"])
    return lines.join(broadcast_if_small(dim), "orderdate", how)


def segment_lines(
    lines: DataFrame,
    products: DataFrame | None = None,
    customers: DataFrame | None = None,
    category: str | None = None,
    subcategory: str | None = None,
    country: str | None = None,
    states: list[str] | None = None,
    product_columns: list[str] = (),
    customer_columns: list[str] = (),
) -> DataFrame:
    """Lines of one segment with the requested dimension attributes.

    Only the dimensions whose filters or columns are asked for are joined.
    A customer stored twice doubles its lines, as an inner join does.
    """
    out = lines
    if products is not None and (category is not None or subcategory is not None or product_columns):
        out = with_products(out, products, list(product_columns), "inner", category, subcategory)
    if customers is not None and (country is not None or states is not None or customer_columns):
        out = out.join(customer_segment(customers, country, states, list(customer_columns)), "customerkey")
    return out


def customer_segment(
    customers: DataFrame,
    country: str | None = None,
    states: list[str] | None = None,
    columns: list[str] = (),
) -> DataFrame:
    """Customer rows of one country and/or list of states, key plus ``columns``.

    Repeated customer rows are kept: a line joins once per matching row.
    """
    dim = customers
    if country is not None:
        dim = dim.where(_equals("countryfull", country))
    if states is not None:
        dim = dim.where(F.col("statefull").isin(list(states)))
    return dim.select("customerkey", *[c for c in columns if c != "customerkey"])
