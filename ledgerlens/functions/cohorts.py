"""Start-year cohort buckets of customers.

A customer's cohort is the year of ``startdt`` (the start of the customer
relation, not the first purchase).  The buckets are uneven: the first spans
six years, the rest five.  Any other year, or no start date, has no bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cohort buckets as (first year, last year), both inclusive, in order.
COHORT_BUCKETS = [
    (1980, 1985),
    (1986, 1990),
    (1991, 1995),
    (1996, 2000),
    (2001, 2005),
    (2006, 2010),
    (2011, 2015),
    (2016, 2020),
]


def bucket_label(first: int, last: int) -> str:
    return f"{first} - {last}"


def cohort_year(start_date: str | Column = "startdt") -> Column:
    c = F.col(start_date) if isinstance(start_date, str) else start_date
    return F.year(c)


def cohort_bucket(year: Column, buckets=COHORT_BUCKETS) -> Column:
    """The bucket label of a start year; null outside every bucket."""
    first, last = buckets[0]
    expr = F.when(year.between(first, last), F.lit(bucket_label(first, last)))
    for first, last in buckets[1:]:
        expr = expr.when(year.between(first, last), F.lit(bucket_label(first, last)))
    return expr
