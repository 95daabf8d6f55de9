"""Communities and product offers on small purchases made up here, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import builders
import pyarrow as pa
import pytest
from ledgerlens.operators.communities import communities
from ledgerlens.plans.insights import offers as offers_job
from ledgerlens.plans.insights.offers import copurchase_communities, product_recommendations

DAY = dt.date(2020, 1, 1)


def modularity(links, group):
    every = sum(links.values())
    size, inside = Counter(), Counter()
    for (a, b), w in links.items():
        size[group[a]] += w
        size[group[b]] += w
        inside[group[a]] += w * (group[a] == group[b])
    return sum(inside[g] / every - (size[g] / (2 * every)) ** 2 for g in size)


def partitions(items):
    """Every way to part ``items`` into groups."""
    if not items:
        yield []
        return
    for rest in partitions(items[1:]):
        yield [[items[0]], *rest]
        for k in range(len(rest)):
            yield [*rest[:k], [items[0], *rest[k]], *rest[k + 1:]]


def found_groups(spark, links):
    rows = [(a, b, w) for (a, b), w in links.items()]
    return {r.node: r.community for r in communities(spark.createDataFrame(rows, "a long, b long, weight long")).collect()}


@pytest.mark.parametrize("links", [
    {(1, 2): 1},
    {(1, 2): 5, (3, 4): 5, (2, 3): 1},
    {(1, k): 1 for k in range(2, 8)},
    {**{pair: 3 for pair in combinations((-4, 2, 7), 2)}, **{pair: 3 for pair in combinations((1, 3, 9, 11), 2)}, (7, 9): 2},
])
def test_small_graphs_come_near_the_best_grouping(spark, links):
    group = found_groups(spark, links)
    nodes = sorted({n for pair in links for n in pair})
    best = max(modularity(links, {n: k for k, part in enumerate(p) for n in part}) for p in partitions(nodes))
    assert sorted(group) == nodes
    assert modularity(links, group) >= best - 0.03
    assert all(g == min(n for n in nodes if group[n] == g) for g in group.values())


def test_planted_groups_of_products_are_found(spark):
    rng = random.Random(3)
    orders = [rng.sample(range(g * 20, g * 20 + 20), 4) + ([rng.randrange(100)] if k % 5 == 0 else []) for k in range(600) for g in [k % 5]]
    rows = [{"orderkey": k, "productkey": p, "quantity": None} for k, items in enumerate(orders) for p in [*items, items[0]]]
    rows += [{"orderkey": 9999, "productkey": 500}, {"orderkey": 3, "productkey": 777}]  # alone in its order; not a product
    products = builders.products(spark, [{"productkey": k} for k in [*range(100), 500]])
    found = {r.productkey: r.community for r in copurchase_communities(builders.lines(spark, rows), products).collect()}
    assert found == {p: p // 20 * 20 for p in range(100)}


def test_no_links_give_no_communities(spark):
    lines = builders.lines(spark, [{"productkey": 1}, {"productkey": 2}])
    assert copurchase_communities(lines, builders.products(spark, [{"productkey": 1}, {"productkey": 2}])).count() == 0


def offered(spark, rows, keys, as_of=DAY):
    lines = builders.lines(spark, [{"customerkey": c, "productkey": p, "orderdate": day, "quantity": q} for c, p, day, q in rows])
    result = defaultdict(list)
    for r in sorted(product_recommendations(lines, builders.products(spark, [{"productkey": k} for k in keys]), as_of).collect()):
        result[r.customerkey].append(r.productkey)
        assert r.product_rank == len(result[r.customerkey])
    return dict(result)


def test_each_customer_gets_five_qualifying_products_or_all(spark):
    rng = random.Random(8)
    rows = [(c, rng.randrange(c % 4 * 12, c % 4 * 12 + rng.choice([3, 12])), DAY, rng.choice([1, 2, 2, 0, None, -1])) for c in range(40) for _ in range(c % 9)]
    rows += [(100, p, DAY, 1) for p in range(48, 90)] + [(101, 48, DAY, 1), (102, 95, DAY, 1), (103, 999, DAY, 1)]
    later = [(c, rng.randrange(48), DAY + dt.timedelta(days=1), 1) for c in range(60)]
    found = offered(spark, rows + later, range(100))
    assert found == offered(spark, rows, range(100))
    had = defaultdict(set)
    for c, p, _, q in rows:
        if q and q > 0 and p < 100:
            had[c].add(p)
    for c, mine in had.items():
        qualify = set().union(*(other for other in had.values() if other & mine)) - mine
        assert len(set(found.get(c, []))) == len(found.get(c, [])) == min(5, len(qualify))
        assert set(found.get(c, [])) <= qualify
    assert set(found) <= set(had)


def test_offers_stay_within_the_taste_of_a_group(spark):
    """Three groups of 100 customers buy nine times in ten from 50 products of their own, else mostly one hit of all."""
    rng = random.Random(1)
    rows = [(g * 100 + c, rng.randrange(g * 50, g * 50 + 50) if rng.random() < 0.9 else rng.choice([150, rng.randrange(150)]), DAY, 1)
            for g in range(3) for c in range(100) for _ in range(10)]
    found = offered(spark, rows, range(151))
    inside = [p // 50 == c // 100 for c, items in found.items() for p in items]
    assert len(inside) == 1500 and sum(inside) >= 0.8 * len(inside)


def test_large_baskets_are_worked_on_in_steps(monkeypatch):
    """However little is worked on at once, pairs and offers are those of plain Python."""
    monkeypatch.setattr(offers_job, "PAIRS_AT_ONCE", 7)
    monkeypatch.setattr(offers_job, "AT_ONCE", 7)
    rng = random.Random(5)
    baskets = [sorted(rng.sample(range(-5, 25), rng.choice([1, 2, 3, 12]))) for _ in range(40)]
    batches = [pa.RecordBatch.from_arrays([pa.array(baskets[k:k + 9], pa.list_(pa.int64()))], ["items"]) for k in range(0, 40, 9)]
    found = Counter()
    for part in offers_job._pair_counts(iter(batches)):
        for row in part.to_pylist():
            found[row["a"], row["b"]] += row["both"]
    assert found == Counter(pair for items in baskets for pair in combinations(items, 2))

    near = {p: sorted(((rng.randrange(1, 9) / 8, o) for o in rng.sample(range(-5, 25), 14) if o != p), reverse=True) for p in range(-5, 20)}
    rng.shuffle(keys := [*near])
    lists = pa.table({"productkey": keys, "near": [[{"share": s, "offer": o} for s, o in some] for some in map(near.get, keys)]})
    result = offers_job._best_offers(2, 3)(pa.table({"customerkey": range(100, 140), "items": baskets}), lists).to_pylist()
    expected = []
    for k, items in enumerate(baskets):
        scores = Counter()
        for p in items:
            for share, offer in near.get(p, [])[:len(items) + 2]:
                scores[offer] += share
        best = sorted((-score, offer) for offer, score in scores.items() if offer not in items)[:3]
        expected += [(100 + k, rank, offer) for rank, (_, offer) in enumerate(best, 1)]
    assert sorted(tuple(row.values()) for row in result) == expected


def test_nothing_bought_gives_no_offers(spark):
    assert offered(spark, [], [1], None) == {}
