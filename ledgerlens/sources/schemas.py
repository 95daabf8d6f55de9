"""Declared schemas of the five input tables of the retail star schema.

Tables are always read with these schemas rather than inferred ones, so a
file written with a drifting type fails loudly instead of silently changing
a report's arithmetic.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_LINES = T.StructType(
    [
        T.StructField("orderkey", T.LongType()),
        T.StructField("linenumber", T.IntegerType()),
        T.StructField("orderdate", T.DateType()),
        T.StructField("deliverydate", T.DateType()),
        T.StructField("customerkey", T.LongType()),
        T.StructField("storekey", T.LongType()),
        T.StructField("productkey", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unitprice", T.DoubleType()),
        T.StructField("netprice", T.DoubleType()),
        T.StructField("unitcost", T.DoubleType()),
        T.StructField("currencycode", T.StringType()),
        T.StructField("exchangerate", T.DoubleType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customerkey", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("givenname", T.StringType()),
        T.StructField("middleinitial", T.StringType()),
        T.StructField("surname", T.StringType()),
        T.StructField("streetaddress", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("statefull", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("countryfull", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("birthday", T.DateType()),
        T.StructField("startdt", T.DateType()),
        T.StructField("enddt", T.DateType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("company", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("productkey", T.LongType()),
        T.StructField("productcode", T.StringType()),
        T.StructField("productname", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("weightunitmeasure", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("categorykey", T.IntegerType()),
        T.StructField("categoryname", T.StringType()),
        T.StructField("subcategorykey", T.IntegerType()),
        T.StructField("subcategoryname", T.StringType()),
    ]
)

STORES = T.StructType(
    [
        T.StructField("storekey", T.LongType()),
        T.StructField("storecode", T.IntegerType()),
        T.StructField("countryname", T.StringType()),
        T.StructField("countrycode", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("opendate", T.DateType()),
        T.StructField("closedate", T.DateType()),
        T.StructField("description", T.StringType()),
        T.StructField("squaremeters", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

CALENDAR_DAYS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("datekey", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("yearquarter", T.StringType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("yearmonth", T.StringType()),
        T.StructField("yearmonthshort", T.StringType()),
        T.StructField("yearmonthnumber", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("monthshort", T.StringType()),
        T.StructField("monthnumber", T.IntegerType()),
        T.StructField("dayofweek", T.StringType()),
        T.StructField("dayofweekshort", T.StringType()),
        T.StructField("dayofweeknumber", T.IntegerType()),
        T.StructField("workingday", T.BooleanType()),
    ]
)

SCHEMAS = {
    "order_lines": ORDER_LINES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "stores": STORES,
    "calendar_days": CALENDAR_DAYS,
}


def require_columns(df, columns, table: str) -> None:
    """Raise a clear error when a DataFrame lacks columns a report needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")
