"""Queries with non-default parameters, checked against their SQL equivalents, adapted to them."""

from __future__ import annotations

from importlib import resources

import pytest

from tillroll.plans import reads

from compare import assert_same_rows
from conftest import duck_for, tables_dir


def _sql(name: str) -> str:
    return resources.files("tillroll.operators").joinpath(f"{name}.sql").read_text()


@pytest.fixture(scope="module")
def con():
    connection = duck_for("sf0.01")
    yield connection
    connection.close()


@pytest.mark.parametrize("grain, unit", [("daily", "day"), ("weekly", "week"), ("monthly", "month")])
def test_sales_by_period_grains(spark, con, grain, unit):
    sql = _sql("sales_by_period").replace("date_trunc('month', transaction_date)", f"date_trunc('{unit}', transaction_date)")
    assert_same_rows(reads.sales_by_period(spark, tables_dir("sf0.01"), grain=grain), con, sql, ordered=True)


@pytest.mark.parametrize("grain, unit", [("daily", "day"), ("monthly", "month")])
def test_revenue_trend_grains(spark, con, grain, unit):
    sql = _sql("revenue_trends").replace("date_trunc('week', metric_date)", f"date_trunc('{unit}', metric_date)")
    assert_same_rows(reads.revenue_trends(spark, tables_dir("sf0.01"), grain=grain), con, sql, ordered=True)


def test_list_sales_first_page(spark, con):
    sql = _sql("list_sales").replace("LIMIT 100 OFFSET 100", "LIMIT 100")
    assert_same_rows(reads.list_sales(spark, tables_dir("sf0.01"), skip=0), con, sql, ordered=True)


def test_bad_arguments_raise(spark):
    with pytest.raises(ValueError):
        reads.top_products(spark, tables_dir("sf0.001"), sort_by="colour")
    with pytest.raises(ValueError):
        reads.list_sales(spark, tables_dir("sf0.001"), limit=0)
    with pytest.raises(ValueError):
        reads.sales_by_period(spark, tables_dir("sf0.001"), grain="hourly")


def test_results_do_not_depend_on_session_time_zone(spark):
    from compare import spark_rows
    before = spark_rows(reads.list_sales(spark, tables_dir("sf0.01"), skip=0))
    late_before = spark_rows(reads.late_arrivals_report(spark, tables_dir("sf0.01")))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = spark_rows(reads.list_sales(spark, tables_dir("sf0.01"), skip=0))
        late_after = spark_rows(reads.late_arrivals_report(spark, tables_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
    assert sorted(late_before, key=str) == sorted(late_after, key=str)
