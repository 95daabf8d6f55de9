"""Small input tables built by the tests, with the declared schemas.

All names, keys and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ledgerlens.sources.schemas import CALENDAR_DAYS, CUSTOMERS, ORDER_LINES, PRODUCTS, STORES


def _rows(schema, records):
    names = [f.name for f in schema.fields]
    return [tuple(r.get(n) for n in names) for r in records]


def lines(spark, records):
    """Order lines; unspecified columns default to simple valid values."""
    base = {"linenumber": 0, "orderdate": dt.date(2019, 3, 5), "customerkey": 1, "storekey": 1,
            "productkey": 1, "quantity": 1, "netprice": 10.0, "unitcost": 5.0, "unitprice": 10.0,
            "currencycode": "USD", "exchangerate": 1.0}
    full = []
    for i, r in enumerate(records):
        full.append({"orderkey": i + 1, **base, **r})
    return spark.createDataFrame(_rows(ORDER_LINES, full), ORDER_LINES)


def products(spark, records):
    base = {"productcode": "P", "productname": "Thing", "manufacturer": "Maker", "brand": "Brand",
            "cost": 1.0, "price": 2.0, "categorykey": 1, "categoryname": "Computers",
            "subcategorykey": 1, "subcategoryname": "Desktops"}
    return spark.createDataFrame(_rows(PRODUCTS, [{**base, **r} for r in records]), PRODUCTS)


def customers(spark, records):
    base = {"givenname": "Ann", "surname": "Lee", "streetaddress": "1 Road", "city": "Town",
            "state": "CA", "statefull": "California", "country": "US", "countryfull": "United States",
            "continent": "North America", "birthday": dt.date(1970, 1, 1), "startdt": dt.date(2001, 6, 1)}
    return spark.createDataFrame(_rows(CUSTOMERS, [{**base, **r} for r in records]), CUSTOMERS)


def stores(spark, records):
    base = {"storecode": 1, "countryname": "United States", "countrycode": "US", "state": "CA",
            "opendate": dt.date(2010, 1, 1), "description": "A store", "status": "Open"}
    return spark.createDataFrame(_rows(STORES, [{**base, **r} for r in records]), STORES)


MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]


def calendar(spark, first: dt.date, last: dt.date):
    """A clean calendar from ``first`` to ``last`` with English month names."""
    records, day = [], first
    while day <= last:
        m = MONTHS[day.month - 1]
        records.append({
            "date": day, "datekey": day.year * 10000 + day.month * 100 + day.day, "year": day.year,
            "yearquarter": f"Q{(day.month - 1) // 3 + 1}-{day.year}", "quarter": f"Q{(day.month - 1) // 3 + 1}",
            "yearmonth": f"{m} {day.year}", "yearmonthshort": f"{m[:3]} {day.year}",
            "yearmonthnumber": day.year * 12 + day.month - 1, "month": m, "monthshort": m[:3],
            "monthnumber": day.month, "dayofweek": day.strftime("%A"), "dayofweekshort": day.strftime("%a"),
            "dayofweeknumber": day.isoweekday(), "workingday": day.isoweekday() <= 5,
        })
        day += dt.timedelta(days=1)
    return spark.createDataFrame(_rows(CALENDAR_DAYS, records), CALENDAR_DAYS)
