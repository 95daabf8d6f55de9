"""Totals under corrections, and lapsed customers, against a computation over all lines at once.  All lines are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import builders
import pytest
from ledgerlens.streaming import corrections, lapses
from ledgerlens.streaming.jobs import ORDER_LINES, read_file_stream

START = dt.date(2019, 1, 1)


def batches(seed: int, days: int) -> list[list[dict]]:
    """Four batches in which many lines come again, with another quantity or product."""
    rng = random.Random(seed)
    return [[{
        "orderkey": rng.choice([1, 20_000_000]) + rng.randint(0, 12), "linenumber": rng.randint(0, 2), "productkey": rng.randint(1, 6),
        "quantity": rng.choice([None, -1, 0, 1, 2, 3]), "netprice": rng.choice([None, 1.005, 2.5]), "customerkey": rng.randint(1, 25),
        "orderdate": START + dt.timedelta(rng.randint(0, days)),
    } for _ in range(40)] for _ in range(4)]


def arrive(spark, inbox, number: int, rows: list[dict]) -> None:
    builders.lines(spark, rows).coalesce(1).write.parquet(f"{inbox}/batch={number}")


def totals(every: list[dict]) -> dict:
    current = {(r["orderkey"], r["linenumber"]): r for r in every}
    found = defaultdict(lambda: [0, None, None])
    for r in current.values():
        if r["productkey"] > 5:  # not in products
            continue
        row = found["Computers" if r["productkey"] < 4 else "Phones"]
        row[0] += 1
        if r["quantity"] is not None and r["netprice"] is not None:
            price, cost = Decimal(str(r["netprice"])), Decimal(5)
            for k, amount in ((1, price * r["quantity"]), (2, (price - cost) * r["quantity"])):
                row[k] = (row[k] or 0) + amount.quantize(Decimal("0.01"), "ROUND_HALF_UP")
    return {k: tuple(v) for k, v in found.items()}


@pytest.mark.parametrize("files", [1, None])
def test_totals_follow_corrections(spark, tmp_path, files):
    parts, inbox, output = batches(files or 0, 500), str(tmp_path / "in"), str(tmp_path / "out")
    products = builders.products(spark, [{"productkey": k, "categoryname": "Computers" if k < 4 else "Phones"} for k in range(1, 6)])
    run = lambda: {r.categoryname: tuple(r)[1:] for r in corrections.category_profit_corrections(
        spark, f"{inbox}/batch=*", products, output, inbox, files).collect()}
    arrive(spark, inbox, 0, parts[0])
    assert run() == totals(parts[0])
    arrive(spark, inbox, 1, parts[1])
    arrive(spark, inbox, 2, parts[2])
    expected = totals(parts[0] + parts[1] + parts[2])
    assert run() == expected
    assert run() == expected  # nothing new
    arrive(spark, inbox, 3, parts[2])  # the last batch again
    assert run() == expected


def test_repeated_batch_changes_nothing(spark, tmp_path):
    parts, inbox, output = batches(7, 500), str(tmp_path / "in"), str(tmp_path / "out")
    products = builders.products(spark, [{"productkey": k} for k in range(1, 4)] + [{"productkey": k, "categoryname": "Phones"} for k in (4, 5)])
    for number in (0, 1):
        arrive(spark, inbox, number, parts[number])
        corrections.category_profit_corrections(spark, f"{inbox}/batch=*", products, output, inbox)
    again = corrections.with_load_position(spark.read.schema(ORDER_LINES).parquet(f"{inbox}/batch=1"))
    corrections.apply_corrections(again, 1, products, output)  # as after a failure before the batch was marked done
    assert {r.categoryname: tuple(r)[1:] for r in corrections.read_running_report(spark, f"{output}/report").collect()} == totals(parts[0] + parts[1])


def lapsed(every: list[dict], gap: int) -> set[tuple]:
    bought, found = defaultdict(set), set()
    for r in every:
        if (r["quantity"] or 0) > 0:
            bought[r["customerkey"]].add(r["orderdate"])
    newest = max(r["orderdate"] for r in every)
    for key, days in bought.items():
        days = sorted(days)
        for day, after in zip(days, [*days[1:], None]):
            if ((after or newest) - day).days > gap:
                found.add((key, day, day + dt.timedelta(gap), after))
    return found


@pytest.mark.parametrize("files", [1, 10])
def test_lapses_equal_those_of_all_lines(spark, tmp_path, files):
    """Batches hold days from all over the period, so that many purchases are late and withdraw a lapse."""
    parts, inbox, output = batches(files, 900), str(tmp_path / "in"), str(tmp_path / "out")
    seen = []
    for upto in (1, 4):
        for number in range(len(seen) // 40, upto):
            arrive(spark, inbox, number, parts[number])
            seen += parts[number]
        stream = read_file_stream(spark, f"{inbox}/batch=*", ORDER_LINES, inbox, files)
        lapses.start_lapsed_customers(stream, output, 100).awaitTermination()
        assert {tuple(r) for r in lapses.read_lapsed_customers(spark, output, 100).collect()} == lapsed(seen, 100)
