"""Physical plans: no Python in the hot path, no pair explosion, pushdown and pruning."""

from __future__ import annotations

import re

import pytest

from ledgerlens.plans import  tables
from ledgerlens.plans.customers import reports as C
from ledgerlens.plans.profitability import reports as P
from ledgerlens.plans.profitability.cube import run_profit_cube
from ledgerlens.plans.quality import jobs as Q
from ledgerlens.operators.dimensions import broadcast_if_small
from ledgerlens.sources.tables import StarSchema

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_segment_filters_reach_the_scans(spark, small_folder):
    plan = plan_text(P.run_month_year_profit_matrix(spark, small_folder))
    assert "PushedFilters: [IsNotNull(categoryname), IsNotNull(subcategoryname), " \
           "EqualTo(categoryname,Computers), EqualTo(subcategoryname,Desktops)" in plan
    assert "EqualTo(countryfull,United States)" in plan


def test_scan_reads_only_needed_columns(spark, small_folder):
    plan = plan_text(P.run_profit_range(spark, small_folder))
    assert "ReadSchema: struct<quantity:int,netprice:double,unitcost:double>" in plan


def test_dimensions_are_broadcast_by_their_own_size_check(spark, small_folder):
    products = StarSchema(spark, small_folder).products
    lines = StarSchema(spark, small_folder).order_lines
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan_text(P.category_profitability(lines, products))
        assert "BroadcastHashJoin" in plan_text(lines.join(broadcast_if_small(products), "productkey"))
        assert "BroadcastHashJoin" not in plan_text(lines.join(broadcast_if_small(products, limit_bytes=10), "productkey"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_small_dimensions_are_broadcast(spark, small_folder):
    plan = plan_text(P.run_category_profitability(spark, small_folder))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_customer_reports_aggregate_before_the_customer_join(spark, small_folder):
    """Lines are summed per customer key before meeting the customer table."""
    df = C.run_cohort_value(spark, small_folder)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join Inner")
    assert "Aggregate [customerkey" in optimized[join_at:]


def test_wide_table_shuffles_only_columns_of_the_lines(spark, small_folder):
    t = StarSchema(spark, small_folder)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(tables.enriched_order_lines(t.order_lines, t.products, t.customers, t.calendar_days))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"\) Exchange\nInput.*", plan)
    assert len(moved) == 2 and not [row for row in moved if "productname" in row or "revenue" in row]


def test_cube_moves_lines_once_and_not_per_level(spark, small_folder):
    assert "Expand" not in plan_text(run_profit_cube(spark, small_folder))


@pytest.mark.parametrize("lines", [
    lambda t: Q.distinct_order_lines(t.order_lines),
    lambda t: Q.run_latest_line_versions(t.spark, t.folder)], ids=["distinct", "latest"])
def test_lines_are_dealt_out_before_they_are_grouped(spark, small_folder, lines):
    """Grouping every line where it is read would take memory for all lines of a file."""
    tree = plan_text(lines(StarSchema(spark, small_folder))).split("\n\n")[0]
    assert "Aggregate" in tree and "Aggregate" not in tree[tree.index("Exchange"):]
