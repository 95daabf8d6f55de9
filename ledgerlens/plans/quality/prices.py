"""Filling gaps in the prices of order lines from other lines of the same product or currency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import StarSchema

#: The columns that are filled, and what a value is looked up by.
LOOKED_UP_BY = {"unitprice": "productkey", "unitcost": "productkey", "exchangerate": "currencycode"}
COLUMNS = ["orderkey", "linenumber", "orderdate", "customerkey", "storekey", "productkey", "quantity", "unitprice", "netprice",
           "unitcost", "currencycode", "exchangerate"]


def values_in_force(lines: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """For each ``key`` and order day with a gap: the value of each column in force, named ``<column>_in_force``.

    That is the highest value of the latest day, up to this one, with any.  Lines are first reduced to one row per key and day,
    so that even the most frequent key brings no more rows than there are days.
    """
    gaps = reduce(Column.__or__, [F.col(c).isNull() for c in columns])
    days = lines.groupBy(key, "orderdate").agg(*(F.max(c).alias(c) for c in columns), F.bool_or(gaps).alias("gaps"))
    so_far = Window.partitionBy(key).orderBy("orderdate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.select(key, "orderdate", "gaps", *(F.last(c, ignorenulls=True).over(so_far).alias(f"{c}_in_force") for c in columns))
    return known.where("gaps").drop("gaps")


def price_in_force(order_lines: DataFrame) -> DataFrame:
    """Every order line, with missing list prices, costs and exchange rates filled by those in force on the order day.

    ``filled`` names the columns filled in.  Only lines with a gap are joined to the values in force; all others
    pass through where they are read.
    """
    lines = order_lines.select(COLUMNS)
    gaps = reduce(Column.__or__, [F.col(c).isNull() for c in LOOKED_UP_BY])
    open_lines = lines.where(gaps)
    for key in dict.fromkeys(LOOKED_UP_BY.values()):
        known = values_in_force(lines, key, [c for c, by in LOOKED_UP_BY.items() if by == key])
        open_lines = open_lines.join(known, [key, "orderdate"], "left")
    found = {c: F.col(c).isNull() & F.col(f"{c}_in_force").isNotNull() for c in LOOKED_UP_BY}
    names = F.array_compact(F.array(*(F.when(found[c], F.lit(c)) for c in sorted(found))))
    filled = open_lines.select(*(F.coalesce(c, f"{c}_in_force").alias(c) if c in found else c for c in COLUMNS), names.alias("filled"))
    return lines.where(~gaps).withColumn("filled", F.array().cast("array<string>")).unionByName(filled)


def run_price_in_force(spark: SparkSession, folder: str) -> DataFrame:
    return price_in_force(StarSchema(spark, folder).order_lines)
