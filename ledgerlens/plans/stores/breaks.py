"""Months in which the revenue of a store changed its level for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.dimensions import with_calendar
from ledgerlens.operators.financials import line_financials
from ledgerlens.sources.tables import StarSchema

#: Months of a run, at least.
SHORTEST = 3


def level_runs(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the runs of a series begin that lower its cost most.

    The cost adds up the squared distance of each value to the mean of its run and, per break, three times the variance
    between neighbours times the logarithm of the length.  At equal cost fewer breaks win, then earlier ones.  For each
    number of breaks, the cheapest way to cut the series up to each value builds on those with one break less.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    centred = values - values.mean()  # keeps the sums of squares small
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    start, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None]
    size = np.maximum(end - start, 1)
    cost = np.where(end - start >= shortest, np.maximum(squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / size, 0), np.inf)
    penalty = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    slack = 1e-9 * max(squares[-1], 1e-300)  # costs this close are equal
    best, cuts, least, found = cost[0], [], cost[0, n], [0]
    for breaks in range(1, n // shortest):
        ways = best[:, None] + cost  # the last run begins at the row
        cheapest = ways.min(axis=0)
        cuts.append((ways <= cheapest + slack).argmax(axis=0))
        best = cheapest
        if best[n] + breaks * penalty < least - slack:
            least, found, at = best[n] + breaks * penalty, [0], n
            for earlier in reversed(cuts):
                at = int(earlier[at])
                found.insert(1, at)
    return found


def store_revenue_breaks(order_lines: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """The runs of months in which a store's revenue kept its level, from its first to its last month with lines.

    Months without lines count as no revenue.  Lines are summed per store and month first, so a store brings as many rows
    as it has months, however many lines it sold.
    """

    def runs(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month")
        series = np.zeros(int(months["month"].iloc[-1] - months["month"].iloc[0]) + 1)
        series[(months["month"] - months["month"].iloc[0]).to_numpy()] = months["revenue"].to_numpy()
        starts = np.array(level_runs(series))
        ends, first = np.append(starts[1:], len(series)), int(months["month"].iloc[0])
        return pd.DataFrame({"storekey": months["storekey"].iloc[0], "first": starts + first, "last": ends - 1 + first,
                             "mean_revenue": [series[a:b].mean() for a, b in zip(starts, ends)]})

    lines = line_financials(with_calendar(order_lines.select("storekey", "orderdate", "quantity", "netprice", "unitcost"), calendar_days, []))
    month = (F.year("orderdate") * 12 + F.month("orderdate") - 1).alias("month")
    months = lines.groupBy("storekey", month).agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))
    found = months.groupBy("storekey").applyInPandas(runs, "storekey long, first int, last int, mean_revenue double")
    day = lambda c: F.make_date(F.floor(F.col(c) / 12).cast("int"), (F.col(c) % 12 + 1).cast("int"), F.lit(1))
    return found.select("storekey", day("first").alias("start_month"), day("last").alias("end_month"), "mean_revenue")


def run_store_revenue_breaks(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return store_revenue_breaks(t.order_lines, t.calendar_days)
