"""Level changes and price responses: known answers recovered from series made up here."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import builders
import numpy as np
import pytest
from ledgerlens.plans.stores.breaks import level_runs, store_revenue_breaks


def cheapest_runs(values: np.ndarray) -> list[int]:
    """By trying every way to cut the series."""
    n = len(values)
    penalty = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    ways = []
    for breaks in range(n // 3):
        for cuts in combinations(range(3, n - 2), breaks):
            runs = list(zip([0, *cuts], [*cuts, n]))
            if all(b - a >= 3 for a, b in runs):
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in runs) + breaks * penalty
                ways.append((round(cost, 6), breaks, [0, *cuts]))
    return min(ways)[2]


def test_runs_equal_trying_all_cuts():
    rng = np.random.default_rng(1)
    for n in [*range(6, 14)] * 6:
        values = rng.choice([0.0, 10.0, 10.0, 50.0], n).cumsum() * rng.choice([0, 1]) + np.repeat(rng.integers(0, 90, 4), 4)[:n] + rng.choice([0, 1.5], n)
        assert level_runs(values) == cheapest_runs(values)
    assert level_runs(np.full(40, 7.1)) == [0]


def test_planted_break_of_a_store(spark):
    months = [dt.date(2019 + k // 12, k % 12 + 1, 9) for k in range(24)]
    rows = [{"orderdate": day, "netprice": 100.0 + k % 3 if k < 10 else 20.0 + k % 2} for k, day in enumerate(months) if k != 15]
    rows += [{"storekey": 2, "orderdate": months[4], "netprice": None}, {"storekey": 2, "orderdate": months[6]}, {"storekey": 3, "orderdate": dt.date(2001, 1, 1)}]
    days = builders.calendar(spark, dt.date(2019, 1, 1), dt.date(2020, 12, 31))
    found = sorted(tuple(r) for r in store_revenue_breaks(builders.lines(spark, rows), days).collect())
    first = lambda k: months[k].replace(day=1)
    assert [r[:3] for r in found] == [(1, first(0), first(9)), (1, first(10), first(23)), (2, first(4), first(6))]
    assert [r[3] for r in found] == pytest.approx([100.9, (20 * 13 + 6) / 14, 10 / 3])
