"""Scores of customers who may order again, on small tables built here."""

from __future__ import annotations

import datetime as dt

import builders
from ledgerlens.plans.insights.buyers import next_year_buyer_scores

AS_OF = dt.date(2020, 1, 1)


def lines(spark, later: bool):
    """Customers under 40 order every 90 days, the others once; made up for this test."""
    rows = [{"customerkey": k, "orderdate": dt.date(2017, 1, 1) + dt.timedelta(days=90 * n + k)}
            for k in range(80) for n in range(16 if k < 40 else 1)]
    rows += [{"customerkey": 50, "orderdate": dt.date(2019, 6, 1)}, {"customerkey": 3, "orderdate": dt.date(2019, 1, 3)}] * 2
    rows += [{"customerkey": 99, "orderdate": dt.date(2020, 5, 1)}, {"customerkey": None}, {"orderdate": None}]
    return builders.lines(spark, [r for r in rows if later or (r.get("orderdate") or AS_OF) <= AS_OF])


def test_regular_buyers_score_higher_and_later_lines_change_no_score(spark):
    people = builders.customers(spark, [{"customerkey": k % 80} for k in range(90)])
    full, cut = ({r.customerkey: r for r in next_year_buyer_scores(lines(spark, later), people, AS_OF).collect()} for later in (True, False))
    assert sorted(full) == sorted(cut) == list(range(80))
    assert min(full[k].score for k in range(40)) > max(full[k].score for k in range(41, 80) if k != 50)
    assert all(abs(full[k].score - cut[k].score) < 1e-5 for k in full)
    assert [full[k].reordered for k in (0, 39, 41, 50)] == [True, True, False, False]
    assert not any(r.reordered for r in cut.values())


def test_nothing_to_learn_from(spark):
    people = builders.customers(spark, [{"customerkey": 1}])
    assert next_year_buyer_scores(builders.lines(spark, []), people).collect() == []
    new = builders.lines(spark, [{"orderdate": dt.date(2019, 12, 1)}])
    assert [tuple(r) for r in next_year_buyer_scores(new, people, AS_OF).collect()] == [(1, 0.5, False)]
