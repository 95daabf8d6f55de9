"""Data-quality jobs checked against brute force in pandas."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from ledgerlens.plans.quality import jobs as Q
from ledgerlens.sources.tables import StarSchema


def _tables(spark, data_root):
    return StarSchema(spark, f"{data_root}/odd")


def test_dedup_removes_exact_repeats_only_and_is_idempotent(spark, data_root):
    t = _tables(spark, data_root)
    once = Q.distinct_order_lines(t.order_lines)
    raw = t.order_lines.toPandas()
    expected = raw.astype(object).where(raw.notna(), None).drop_duplicates()
    assert_same_rows(rows_of(once), expected.itertuples(index=False), "distinct lines")
    assert_same_rows(rows_of(Q.distinct_order_lines(once)), rows_of(once), "second pass")


def test_quarantine_partitions_the_input(spark, data_root):
    t = _tables(spark, data_root)
    classified = Q.classify_order_lines(t.order_lines, t.products, t.customers, t.calendar_days)
    accepted = Q.accepted_lines(classified)
    quarantined = Q.quarantined_lines(classified)
    both = rows_of(accepted) + [tuple(r)[:-1] for r in rows_of(quarantined)]
    assert_same_rows(both, rows_of(t.order_lines), "accepted + quarantined")
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {Q.MISSING_AMOUNT, Q.UNKNOWN_PRODUCT, Q.UNKNOWN_CUSTOMER, Q.UNDATED}


def test_integrity_summary_matches_brute_force(spark, data_root):
    t = _tables(spark, data_root)
    got = Q.financial_integrity_check(t.order_lines, t.products, t.customers, t.calendar_days).collect()[0]
    lines = t.order_lines.toPandas()
    products = set(t.products.toPandas().productkey)
    customers = set(t.customers.toPandas().customerkey)
    days = set(t.calendar_days.toPandas().date)
    keyed = lines.astype(object).where(lines.notna(), "<null>")
    distinct = keyed.drop_duplicates()
    versions = distinct.groupby(["orderkey", "linenumber"]).size()
    assert got.line_count == len(lines)
    assert got.repeated_row_count == len(lines) - len(distinct)
    assert got.conflicting_key_count == int((versions >= 2).sum())
    assert got.missing_amount_count == int((lines.quantity.isna() | lines.netprice.isna()
                                            | lines.unitcost.isna()).sum())
    assert got.free_line_count == int((lines.netprice == 0).sum())
    assert got.unknown_product_count == int((~lines.productkey.isin(products)).sum())
    assert got.unknown_customer_count == int((~lines.customerkey.isin(customers)).sum())
    assert got.undated_count == int((~lines.orderdate.isin(days)).sum())
    assert got.loss_line_count > 0 and got.min_profit < 0 < got.max_profit


def test_customer_flags_same_with_broadcast_or_join(spark, data_root):
    t = _tables(spark, data_root)
    broadcast = Q.with_reference_flags(t.order_lines, t.products, t.customers, t.calendar_days)
    joined = Q.with_reference_flags(t.order_lines, t.products, t.customers, t.calendar_days,
                                    unknown_keys_limit=-1)
    assert_same_rows(rows_of(broadcast), rows_of(joined.select(*broadcast.columns)), "customer flags")
    unknown = {r.customerkey for r in broadcast.where(~broadcast.has_customer).collect()}
    known = {r.customerkey for r in t.customers.select("customerkey").collect()}
    assert unknown.isdisjoint(known)


def _last_loaded_per_key(path):
    """Brute force: walk the files in path order and their rows in order, keeping the last per key."""
    import glob
    import os

    import pyarrow.parquet as pq

    files = sorted(glob.glob(f"{path}/**/*.parquet", recursive=True)) if os.path.isdir(path) else [path]
    latest = {}
    for name in files:
        for row in pq.read_table(name, columns=Q.LINE_COLUMNS).to_pylist():
            latest[(row["orderkey"], row["linenumber"])] = tuple(row[c] for c in Q.LINE_COLUMNS)
    return list(latest.values())


def test_latest_line_versions_match_file_order(spark, data_root):
    for name in ["odd", "sf0.01"]:
        folder = f"{data_root}/{name}"
        result = Q.run_latest_line_versions(spark, folder)
        assert result.columns == Q.LINE_COLUMNS
        assert_same_rows(rows_of(result), _last_loaded_per_key(f"{folder}/order_lines.parquet"), name)


def test_latest_line_version_is_the_last_loaded_even_when_it_repeats_an_older_one(spark, tmp_path):
    import builders
    from ledgerlens.sources.tables import read_table

    sales = builders.lines(spark, [
        {"quantity": 1}, {"quantity": 5}, {"quantity": 2}, {"quantity": None},
    ]).withColumn("orderkey", F.when(F.col("orderkey") <= 3, 7).otherwise(F.col("orderkey")))
    # Key 7 is loaded three times: 1, then corrected to 5, then back to 2; key 4 has one null version.
    sales.coalesce(1).write.parquet(str(tmp_path / "order_lines.parquet"))
    got = Q.latest_line_versions(Q.with_load_position(read_table(spark, str(tmp_path), "order_lines")))
    assert {r.orderkey: r.quantity for r in got.collect()} == {7: 2, 4: None}


def test_latest_version_follows_the_batch_and_not_the_file_name(spark, tmp_path):
    import builders
    from ledgerlens.sources.tables import read_table

    table = tmp_path / "order_lines.parquet"
    # The later batch has the file name that sorts first.
    for name, quantity in (("b", 1), ("a", 5)):
        builders.lines(spark, [{"quantity": quantity}]).coalesce(1).write.parquet(str(tmp_path / name))
        part = next((tmp_path / name).glob("*.parquet"))
        table.mkdir(exist_ok=True)
        (table / f"{name}.parquet").write_bytes(part.read_bytes())
    batch = F.when(F.endswith(F.col("_metadata.file_name"), F.lit("a.parquet")), 2).otherwise(1)
    got = Q.latest_line_versions(Q.with_load_position(read_table(spark, str(tmp_path), "order_lines"), batch))
    assert [r.quantity for r in got.collect()] == [5]


def test_quarantine_gives_the_first_reason_that_applies(spark, tmp_path):
    import datetime as dt

    import builders

    early = dt.date(2014, 1, 1)
    sales = builders.lines(spark, [
        {}, {"netprice": None, "productkey": 9, "customerkey": 9, "orderdate": early},
        {"productkey": 9, "customerkey": 9, "orderdate": early}, {"customerkey": 9, "orderdate": early}, {"orderdate": early}])
    paths = str(tmp_path / "accepted"), str(tmp_path / "quarantined")
    Q.write_quarantine(sales, builders.products(spark, [{"productkey": 1}]), builders.customers(spark, [{"customerkey": 1}]),
                       builders.calendar(spark, dt.date(2019, 3, 1), dt.date(2019, 3, 31)), *paths)
    assert [r.orderkey for r in spark.read.parquet(paths[0]).collect()] == [1]
    assert {r.orderkey: r.reason for r in spark.read.parquet(paths[1]).collect()} == {
        2: "missing_amount", 3: "unknown_product", 4: "unknown_customer", 5: "undated"}


def test_a_renamed_column_is_an_error(spark, tmp_path):
    import builders
    import pytest
    from ledgerlens.plans.profitability import reports as P

    builders.lines(spark, [{}]).withColumnRenamed("netprice", "price").write.parquet(str(tmp_path / "order_lines.parquet"))
    with pytest.raises(ValueError, match="netprice"):
        P.run_profit_range(spark, str(tmp_path))
