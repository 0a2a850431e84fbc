"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import inspect

import pytest

from tillroll.operators import cleaning, extract
from tillroll.plans import reads
from tillroll.sources.tables import Tables

from conftest import tables_dir

READS = [name for name, fn in inspect.getmembers(reads, inspect.isfunction)
         if fn.__module__ == reads.__name__ and not name.startswith("_")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READS)
def test_no_python_in_read_plans(spark, name):
    plan = _plan(getattr(reads, name)(spark, tables_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_date_window_reaches_the_scan(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    df = extract.extract_sales(t.sales, t.products, t.categories, t.regions,
                               date_from="2026-10-13", date_to="2026-10-15 12:00:00")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(reads.sales_by_period(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<quantity:int,total_amount:decimal(12,2),transaction_date:timestamp_ntz>" in plan


def test_top_k_has_no_full_sort(spark):
    plan = reads.top_products(spark, tables_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_dedup_limits_groups_before_the_shuffle(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    lines = extract.extract_sales(t.sales, t.products, t.categories, t.regions)
    plan = cleaning.dedup_transactions(lines)._jdf.queryExecution().sparkPlan().toString()
    # The partial limit runs on each task before rows are shuffled by transaction id.
    assert "row_number(), 1, Partial" in plan and "row_number(), 1, Final" in plan


def test_sales_are_never_the_broadcast_side(spark):
    plan = _plan(reads.extract_sales(spark, tables_dir("sf0.1")))
    for part in plan.split("BroadcastExchange")[1:]:
        head = part.split("BroadcastHashJoin")[0]
        assert "sales_transactions" not in head
