"""Time measures in a filter context, the drift report, and tables judged or read once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.operators import dimensions, measures, rollups
from tillroll.operators.ranking import position_desc
from tillroll.plans import reads
from tillroll.sources.tables import Tables

from conftest import tables_dir

BY = ("category", "region_id")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def rollup(spark, request):
    t = Tables(spark, tables_dir(request.param))
    return measures.with_category(t.daily, t.products, t.categories).persist()


def test_side_by_side_measures_equal_the_single_ones(spark, rollup):
    together = measures.time_measures(rollup, BY).persist()
    growth = measures.revenue_mom_growth(rollup, BY)
    assert _rows(together.select(*BY, "month", "revenue", "prev_month_revenue", "mom_growth_pct")) == _rows(growth)
    yearly = measures.revenue_yoy_growth(rollup, BY)
    assert _rows(together.select(*BY, "month", "revenue", "revenue_last_year", "yoy_growth_pct")) == _rows(yearly)
    latest = rollup.agg(F.max("metric_date")).first()[0]
    for name in ("revenue_ytd", "revenue_7d_avg", "revenue_30d_avg"):
        at_end = getattr(measures, name)(rollup, BY).where(
            (F.col("date") == F.last_day("date")) | (F.col("date") == F.lit(latest)))
        assert _rows(together.select(*BY, "month", name)) == _rows(
            at_end.select(*BY, month_start(F.col("date")).alias("month"), name))


def test_groups_add_up_to_the_company_and_filters_hide_rows_only(spark, rollup):
    together = measures.time_measures(rollup, BY)
    assert _rows(together.groupBy("month").agg(F.sum("revenue").cast("decimal(18,2)"))) == _rows(
        measures.monthly_revenue(rollup).select("month", "revenue"))
    months = [r[0] for r in together.select("month").distinct().orderBy("month").collect()]
    wanted = {"month": months[-1], "region_id": [1, None]}
    expected = together.where((F.col("month") == months[-1]) & (F.coalesce("region_id", F.lit(1)) == 1))
    assert _rows(measures.time_measures(rollup, BY, wanted)) == _rows(expected)
    with pytest.raises(ValueError, match="no filter on date"):
        measures.revenue_prev_month(rollup, (), {"date": months[0]})


def test_drift_counts_each_kind_of_difference(spark):
    schema = "product_id long, region_id long, metric_date date, total_revenue decimal(12,2), total_units_sold int, " \
             "total_orders int, avg_order_value decimal(12,2), avg_discount_pct decimal(5,2), " \
             "gross_profit decimal(12,2), profit_margin decimal(5,2)"

    def row(product, region, day, revenue, units=1):
        amount = None if revenue is None else Decimal(revenue)
        return product, region, dt.date(2025, 1, day), amount, units, 1, amount, Decimal(0), Decimal(1), Decimal(1)

    stored = [row(1, 1, 1, 10), row(1, None, 2, 20), row(1, 1, 3, 30), row(1, 1, 3, 31), row(2, 1, 4, None), row(3, 1, 5, 5)]
    computed = [row(1, 1, 1, 10), row(1, None, 2, 20), row(1, 1, 3, 30), row(2, 1, 4, 40), row(4, 1, 6, 7)]
    report = rollups.rollup_drift(spark.createDataFrame(stored, schema), spark.createDataFrame(computed, schema))
    assert _rows(report) == [(dt.date(2025, 1, 1), 6, 5, 1, 1, 2, Decimal("96.00"), Decimal("107.00"))]


def test_equal_rollups_show_no_drift(spark):
    rebuilt = reads.daily_metrics(spark, tables_dir("sf0.001"))
    report = rollups.rollup_drift(rebuilt, rebuilt).agg(
        F.sum("only_stored"), F.sum("only_computed"), F.sum("differing"), F.sum("stored_rows")).first()
    assert tuple(report)[:3] == (0, 0, 0) and report[3] == rebuilt.count()


def test_an_overwritten_table_is_judged_afresh(spark, tmp_path):
    path = str(tmp_path / "a table")
    spark.range(10).write.parquet(path)
    size = 20_000
    assert dimensions.files_within(spark.read.parquet(path), size)
    spark.range(100_000).write.mode("overwrite").parquet(path)
    assert not dimensions.files_within(spark.read.parquet(path), size)


def test_positions_put_nulls_last(spark):
    rows = spark.createDataFrame([(i, None if i % 5 == 0 else i % 7) for i in range(50)], "id int, v int")
    ranked = position_desc(rows, "v", ["id"], "position").orderBy("position").collect()
    assert [r["position"] for r in ranked] == list(range(1, 51))
    expected = sorted(ranked, key=lambda r: (r["v"] is None, -(r["v"] or 0), r["id"]))
    assert ranked == expected


@pytest.mark.parametrize("name", ["segment_mix", "cleaning_report"])
def test_sales_are_read_once(spark, name):
    df = getattr(reads, name)(spark, tables_dir("sf0.01"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert name != "cleaning_report" or final.count("sales_transactions.parquet") == 1
    assert name != "segment_mix" or "ReusedExchange" in final or final.count("sales_transactions.parquet") == 1
