"""CSV export keeps text byte for byte; studies write every report and count it."""

from __future__ import annotations

import builders
import pytest
from helpers import assert_same_rows, rows_of
from ledgerlens.plans import studies
from ledgerlens.sources.csv_reports import read_report_csv, write_report_csv, write_table_csv
from ledgerlens.sources.tables import StarSchema

# Made-up product texts chosen to break naive CSV handling.
AWKWARD_NAMES = [
    "Cameras ",                 # trailing space
    " leading space",
    "Games, Toys and Hobbies",  # comma
    'The "Pro" model',          # quotes
    "two\nlines",               # line break
    "Café Ünïcödé 東京",          # non-ASCII
    "",                         # empty text
    "back\\slash",
    '"', ",", "\n", "a\r\nb", "tab\t", "\x00null",
]


def _awkward_table(spark):
    records = [{"productkey": i, "productname": name, "color": None if i % 2 else "red",
                "weight": None if i % 3 else 1.25 / (i + 3), "brand": name}
               for i, name in enumerate(AWKWARD_NAMES)]
    return builders.products(spark, records)


@pytest.mark.parametrize("parts", [1, 3])
def test_table_round_trip_keeps_text_and_nulls(spark, tmp_path, parts):
    table = _awkward_table(spark).repartition(parts)
    back = studies.products_csv_round_trip(spark, table, str(tmp_path / "t"))
    assert {r.productkey: r for r in back.collect()} == {r.productkey: r for r in table.collect()}


def test_table_csv_quotes_all_but_null(spark, tmp_path):
    write_table_csv(spark.createDataFrame([(1, "", None)], "a int, b string, c string").coalesce(1), str(tmp_path / "t"))
    assert [f.read_text() for f in (tmp_path / "t").glob("part*")] == ['"a","b","c"\n"1","",\n']


def test_report_csv_writes_empty_text_like_null(spark, tmp_path):
    table, path = _awkward_table(spark), str(tmp_path / "products_csv")
    write_report_csv(table, path)
    got = {r.productkey: r for r in read_report_csv(spark, path, table.schema).collect()}
    for r in table.collect():
        expected = {k: None if v == "" else v for k, v in r.asDict().items()}
        assert got[r.productkey].asDict() == expected


def test_rerun_overwrites(spark, tmp_path):
    path = str(tmp_path / "report")
    table = builders.products(spark, [{"productkey": 1}, {"productkey": 2}])
    write_report_csv(table, path)
    write_report_csv(table, path)
    assert read_report_csv(spark, path, table.schema).count() == 2


def test_products_round_trip_on_real_table(spark, data_root, tmp_path):
    products = StarSchema(spark, f"{data_root}/odd").products
    back = studies.products_csv_round_trip(spark, products, str(tmp_path / "p"))
    assert_same_rows(rows_of(back), rows_of(products), "products round trip")
