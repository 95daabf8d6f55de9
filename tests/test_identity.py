"""People under several keys, against a comparison of all pairs.  All people are made up."""

from __future__ import annotations

import datetime as dt
import random

import builders
import pytest
from ledgerlens.plans.customers.identity import compared_names, customer_identity_groups, name_parts


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def brute_force(records: list[dict]) -> set[tuple[int, int, int]]:
    tidy = lambda text: None if text is None else text.strip().lower()
    person = {r["customerkey"]: r["customerkey"] for r in records}

    def top(key: int) -> int:
        while person[key] != key:
            key = person[key]
        return key

    for k, r in enumerate(records):
        for o in records[:k]:
            home = [(tidy(x["streetaddress"]), tidy(x["city"])) for x in (r, o)]
            if None in (r["surname"], o["surname"]) or not (r["birthday"] == o["birthday"] or (home[0] == home[1] and None not in home[0])):
                continue
            if edits(*(f"{tidy(x['givenname'])} {tidy(x['surname'])}" for x in (r, o))) <= 2:
                low, high = sorted((top(r["customerkey"]), top(o["customerkey"])))
                person[high] = low
    tops = [top(k) for k in person]
    return {(k, top(k), tops.count(top(k))) for k in person}


def misspelt(rng: random.Random, name: str) -> str:
    for _ in range(rng.randint(0, 3)):
        at = rng.randint(0, len(name))
        name = name[:at] + rng.choice(["", "é", "b", "Ü"]) + name[at + rng.randint(0, 1):]
    return name


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    surnames = ["Åberg", "Ab", "", "Smith", "Smithson", "Li", "Muñoz-García", "🙂"]
    records = []
    for key in range(400):
        records.append({
            "customerkey": rng.randint(1, 350), "givenname": misspelt(rng, rng.choice(["Anna", "Jo", "Maximilian"])),
            "surname": None if key % 97 == 0 else misspelt(rng, rng.choice(surnames)), "birthday": dt.date(1970, 1, rng.choice([1, 1, 1, 2, 3, 4, 5])),
            "streetaddress": rng.choice(["1 Road", " 1 road ", "2 Lane", "3 Way", None]) if key % 3 else f"{key} Street", "city": rng.choice(["Town", "TOWN\t", "Ville"])})
    table = builders.customers(spark, records)
    assert {tuple(r) for r in customer_identity_groups(table).collect()} == brute_force(records)


def test_crowded_birthday(spark):
    """Planted duplicates among many people with one birthday are found, and nobody else is."""
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = {k: "".join(rng.choices(letters, k=12)) for k in range(3_000)}
    copies = {10_000 + k: names[k][:5] + names[k][6:] + "x" for k in range(0, 3_000, 10)}
    records = [{"customerkey": k, "surname": n, "streetaddress": str(k)} for k, n in (names | copies).items()]
    found = {r.customerkey: r.person_key for r in customer_identity_groups(builders.customers(spark, records)).collect()}
    assert found == {k: k for k in names} | {k: k - 10_000 for k in copies}


@pytest.mark.parametrize("crowd", [0, 20])
def test_crowded_places_give_the_same_people(spark, crowd):
    """Links found by comparing names and those found without it make up the same people."""
    rng = random.Random(5)
    records = [{"customerkey": key, "givenname": "Jo", "surname": misspelt(rng, rng.choice(["Smith", "Smithson", "Li"])),
                "birthday": dt.date(1970, 1, rng.choice([1, 1, 1, 2, 3, 4, 5, 6])), "streetaddress": f"{key % 70} Road", "city": "Town"}
               for key in range(150)]
    assert {tuple(r) for r in customer_identity_groups(builders.customers(spark, records), crowd).collect()} == brute_force(records)


def test_few_parts_link_all_similar_names(spark):
    """Names of every length, up to two edits apart, meet in one of twelve parts each."""
    rng = random.Random(6)
    names = {"".join(rng.choices("ab é", k=rng.randint(1, 7))) for _ in range(250)}
    rows = [("here", name, key) for key, name in enumerate(sorted(names))]
    table = spark.createDataFrame(rows, "place string, name string, customerkey long")
    assert name_parts(table).count() == 12 * len(rows)
    found = {tuple(sorted(r)) for r in compared_names(table).collect()}
    assert found == {(a, b) for _, x, a in rows for _, y, b in rows if a < b and edits(x, y) <= 2}
