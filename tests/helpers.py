"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

STAR_TABLES = ["order_lines", "customers", "products", "stores", "calendar_days"]


def normalise(value):
    """A sortable, engine-neutral form of one value (numbers to 6 places)."""
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, (int, float, Decimal)):
        f = float(value)
        if math.isnan(f):
            return (2, "nan")
        return (3, f"{f:.6f}" if abs(f) < 1e12 else f"{f:.9e}")
    if isinstance(value, (dt.date, dt.datetime)):
        return (4, value.isoformat())
    return (5, str(value))


def multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def assert_same_rows(actual, expected, context: str = ""):
    a, e = multiset(actual), multiset(expected)
    if a != e:
        only_a = list((a - e).elements())[:5]
        only_e = list((e - a).elements())[:5]
        raise AssertionError(f"{context}: {sum(a.values())} vs {sum(e.values())} rows; "
                             f"only in result {only_a}; only expected {only_e}")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per table of ``folder``."""
    con = duckdb.connect()
    for name in STAR_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def rows_of(df):
    return [tuple(r) for r in df.collect()]
