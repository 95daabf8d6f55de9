"""Streaming and incremental jobs equal their batch reports, across restarts.

The order lines of the smallest table set are split here into several
Parquet files that "arrive" one after another; each run processes the new
files only, and a run is restarted from its checkpoint half way.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from ledgerlens.plans.customers.reports import customers_by_country
from ledgerlens.plans.profitability.reports import category_profitability, order_line_financials
from ledgerlens.sources.schemas import CUSTOMERS, ORDER_LINES
from ledgerlens.sources.tables import StarSchema
from ledgerlens.streaming import jobs as J

PARTS = 3


def _split(df, folder, parts=PARTS):
    """Write ``df`` as ``parts`` separate file sets; return their folders in order."""
    tagged = df.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
    out = []
    for p in range(parts):
        path = f"{folder}/part={p}"
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _arrive(spark, sources, inbox, upto):
    """Copy the first ``upto`` parts into the watched folder (as new files)."""
    for p in range(upto):
        target = f"{inbox}/batch={p}"
        if not os.path.exists(target):
            spark.read.parquet(sources[p]).coalesce(1).write.parquet(target)


def test_incremental_line_table_resumes_without_loss_or_repeat(spark, small_folder, tmp_path):
    t = StarSchema(spark, small_folder)
    sources = _split(t.order_lines, str(tmp_path / "parts"))
    inbox, table, ck = str(tmp_path / "inbox"), str(tmp_path / "table"), str(tmp_path / "ck")
    _arrive(spark, sources, inbox, 1)
    J.incremental_order_line_financials(spark, f"{inbox}/batch=*", table, ck, base_path=inbox)
    _arrive(spark, sources, inbox, 2)
    J.incremental_order_line_financials(spark, f"{inbox}/batch=*", table, ck, base_path=inbox)
    # a rerun with nothing new adds nothing
    J.incremental_order_line_financials(spark, f"{inbox}/batch=*", table, ck, base_path=inbox)
    _arrive(spark, sources, inbox, 3)
    result = J.incremental_order_line_financials(spark, f"{inbox}/batch=*", table, ck, base_path=inbox)
    expected = order_line_financials(t.order_lines)
    assert result.select(*expected.columns).count() == t.order_lines.count()
    assert_same_rows(rows_of(result.select(*expected.columns)), rows_of(expected), "incremental table")


def test_running_category_profitability_equals_batch_after_restart(spark, small_folder, tmp_path):
    t = StarSchema(spark, small_folder)
    sources = _split(t.order_lines, str(tmp_path / "parts"))
    inbox, table, ck = str(tmp_path / "inbox"), str(tmp_path / "table"), str(tmp_path / "ck")
    for upto in (1, 3):  # second run restarts from the checkpoint with more files
        _arrive(spark, sources, inbox, upto)
        stream = J.read_file_stream(spark, f"{inbox}/batch=*", ORDER_LINES, base_path=inbox,
                                    max_files_per_trigger=1)
        query = J.start_running_report(J.running_category_profitability(stream, t.products), table, ck)
        query.awaitTermination()
    expected = category_profitability(t.order_lines, t.products)
    assert_same_rows(rows_of(J.read_running_report(spark, table).select(*expected.columns)), rows_of(expected),
                     "streamed category profitability")


def test_running_store_and_month_totals_equal_batch(spark, small_folder, tmp_path):
    t = StarSchema(spark, small_folder)
    sources = _split(t.order_lines, str(tmp_path / "parts"))
    inbox = str(tmp_path / "inbox")
    _arrive(spark, sources, inbox, PARTS)
    for name, build in [("store", J.running_store_revenue), ("month", J.running_monthly_revenue)]:
        stream = J.read_file_stream(spark, f"{inbox}/batch=*", ORDER_LINES, base_path=inbox,
                                    max_files_per_trigger=1)
        table, ck = str(tmp_path / f"{name}_table"), str(tmp_path / f"{name}_ck")
        J.start_running_report(build(stream), table, ck).awaitTermination()
        expected = build(t.order_lines)
        assert_same_rows(rows_of(J.read_running_report(spark, table).select(*expected.columns)), rows_of(expected), name)


def test_streamed_customer_counts_ignore_repeated_records(spark, small_folder, tmp_path):
    t = StarSchema(spark, small_folder)
    people = t.customers.unionByName(t.customers.limit(50))   # some records arrive twice
    sources = _split(people, str(tmp_path / "parts"))
    inbox, table, ck = str(tmp_path / "inbox"), str(tmp_path / "table"), str(tmp_path / "ck")
    for upto in (2, 3):
        _arrive(spark, sources, inbox, upto)
        stream = J.read_file_stream(spark, f"{inbox}/batch=*", CUSTOMERS, base_path=inbox)
        J.start_running_report(J.running_customers_by_country(stream), table, ck).awaitTermination()
    expected = customers_by_country(t.customers)
    assert_same_rows(rows_of(J.read_running_report(spark, table).select(*expected.columns)), rows_of(expected),
                     "streamed customer counts")


def test_running_sums_stay_with_their_tasks(spark, tmp_path):
    """Writing a result as one file doesn't make one task hold the state of all others."""
    tasks = spark.range(0, 8, 1, 8).select(F.spark_partition_id().alias("task"))
    J._new_version_in(str(tmp_path))(tasks, 0)
    assert sorted(r.task for r in J.read_running_report(spark, str(tmp_path)).collect()) == list(range(8))
    assert len(list((tmp_path / "version=0").glob("*.parquet"))) == 1
