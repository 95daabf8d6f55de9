"""Column profiles and frequent baskets against plain Python on small tables made up here."""

from __future__ import annotations

import random
from collections import Counter

import builders
import pytest
from helpers import STAR_TABLES
from ledgerlens.plans.quality.profile import run_source_tables_profile, source_tables_profile
from ledgerlens.sources.tables import StarSchema


def test_profile_equals_counting(spark, data_root):
    folder = f"{data_root}/odd"
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in run_source_tables_profile(spark, folder).collect()}
    t = StarSchema(spark, folder)
    for name in STAR_TABLES:
        rows = getattr(t, name).collect()
        for k, field in enumerate(getattr(t, name).schema):
            values = Counter(r[k] for r in rows if r[k] is not None)
            text = field.dataType.typeName() == "string"
            untidy = sum(n for v, n in values.items() if text and (v == "" or v[0] in " \t\r\n" or v[-1] in " \t\r\n"))
            assert found.pop((name, field.name)) == (
                len(rows), len(rows) - values.total(), len(values), max(values.values(), default=0), untidy if text else None)
    assert not found


def test_profile_of_untidy_and_missing_values(spark):
    table = spark.createDataFrame([("",), ("a\n",), ("\ta",), ("a\nb",), (None,)], "a string")
    found = source_tables_profile({"t": table, "none": table.where("a = 'z'")}).collect()
    assert {tuple(r) for r in found} == {("t", "a", 5, 1, 4, 1, 3), ("none", "a", 0, 0, 0, 0, 0)}
