"""Hand-worked answers on the made-up fixture store."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, extract, measures, rollups
from tillroll.plans import reads
from tillroll.sources import schemas
from tillroll.sources.tables import Tables

from conftest import tables_dir as tables_dir_for
from fixture_tables import write_fixture


@pytest.fixture(scope="module")
def store_dir(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-fixture-")
    write_fixture(spark, folder)
    return folder


@pytest.fixture(scope="module")
def daily_dir(spark, store_dir):
    """The fixture with its stored daily table set to the freshly computed rollup."""
    folder = tempfile.mkdtemp(prefix="tillroll-fixture-daily-")
    rows = [
        (i + 1, *r, None) for i, r in enumerate(
            reads.daily_metrics(spark, store_dir).orderBy("metric_date", "product_id").collect())
    ]
    write_fixture(spark, folder, daily_rows=[_landed_daily(r) for r in rows])
    return folder


def _landed_daily(r):
    return (r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9], r[10], dt.datetime(2025, 5, 1))


def test_daily_metrics_worked_rows(spark, store_dir):
    got = [tuple(r) for r in reads.daily_metrics(spark, store_dir).orderBy("metric_date", "product_id").collect()]
    assert got == [
        (1, 1, dt.date(2025, 1, 5), D("290.00"), 3, 2, D("145.00"), D("5.00"), D("170.00"), D("58.62")),
        (2, 2, dt.date(2025, 1, 31), D("100.00"), 5, 1, D("100.00"), D("1.00"), D("25.00"), D("25.00")),
        (1, 2, dt.date(2025, 2, 10), D("100.00"), 1, 1, D("100.00"), D("0.00"), D("60.00"), D("60.00")),
        (2, 1, dt.date(2025, 2, 27), D("0.00"), 1, 1, D("0.00"), D("100.00"), D("-15.00"), D("0.00")),
        (1, 1, dt.date(2025, 4, 1), D("300.00"), 3, 1, D("300.00"), D("0.00"), D("180.00"), D("60.00")),
    ]


def test_cleaning_report_counts(spark, store_dir):
    row = reads.cleaning_report(spark, store_dir).collect()[0]
    assert tuple(row) == (9, 6, 3, 2)


def test_discount_bands(spark, store_dir):
    got = {r.discount_bin: r.order_count for r in reads.discount_impact(spark, store_dir).collect()}
    assert got == {"0%": 5, "1-5%": 2, "5-10%": 1, "20%+": 2}


def test_display_names_follow_title_case(spark, store_dir):
    got = {r.id: r.display_name for r in reads.normalize_categories(spark, store_dir).collect()}
    assert got == {1: "Home & Kitchen", 2: "E-Books", 3: "Empty"}


def test_display_names_match_python_rules(spark):
    # Made-up names with tabs, no-break spaces, digits and accented letters.
    names = ["\thome & KITCHEN ", "e-books", "café supplies", "1st choice", "o'neil ", " a b ",
             "x​Y", "ÉCOLE-élève", ""]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id long, name string")
    got = [r.display_name for r in cleaning.normalize_categories(df.withColumn("description", F.lit(None)))
           .orderBy("id").collect()]
    assert got == [n.strip().title() for n in names]


def test_overview_means_of_daily_values(spark, daily_dir):
    row = reads.overview(spark, daily_dir).collect()[0]
    assert tuple(row) == (D("790.00"), 6, 13, D("129.00"), D("420.00"), D("40.72"), 3, 3)


def test_unsold_product_and_idle_region_show_zeros(spark, daily_dir):
    perf = {r.product_id: r for r in reads.product_performance(spark, daily_dir).collect()}
    assert perf[3].lifetime_revenue == D("0.00") and perf[3].lifetime_orders == 0
    regions = {r.region_id: r for r in reads.regional_performance(spark, daily_dir).collect()}
    assert regions[3].total_revenue == D("0.00")
    cats = {r.category: r.product_count for r in reads.category_performance(spark, daily_dir).collect()}
    assert cats == {" home & kitchen ": 2, "e-books": 1}


def test_monthly_kpis_and_changes(spark, daily_dir):
    t = Tables(spark, daily_dir)
    kpis = rollups.monthly_kpis(t.daily)
    revenue = {r.period_start: r.kpi_value for r in kpis.where("kpi_name = 'total_revenue'").collect()}
    assert revenue == {dt.date(2025, 1, 1): D("390.0000"), dt.date(2025, 2, 1): D("100.0000"),
                       dt.date(2025, 4, 1): D("300.0000")}
    aov = {r.period_start: r.kpi_value for r in kpis.where("kpi_name = 'avg_order_value'").collect()}
    assert aov[dt.date(2025, 1, 1)] == D("130.0000") and aov[dt.date(2025, 2, 1)] == D("50.0000")
    boot = rollups.monthly_kpis_bootstrap(t.daily).where("kpi_name = 'avg_order_value'")
    assert {r.period_start: r.kpi_value for r in boot.collect()}[dt.date(2025, 1, 1)] == D("122.5000")
    with_history = kpis.withColumn("previous_value", F.lit(None)).withColumn("change_pct", F.lit(None))
    changes = {r.period_start: r.change_pct for r in rollups.kpi_changes(with_history)
               .where("kpi_name = 'total_revenue'").collect()}
    assert changes == {dt.date(2025, 1, 1): None, dt.date(2025, 2, 1): D("-74.36"), dt.date(2025, 4, 1): None}


def test_month_over_month_growth_and_rolling_mean(spark, daily_dir):
    growth = {r.month: r.growth_pct for r in reads.revenue_mom_growth(spark, daily_dir).collect()}
    assert growth[dt.date(2025, 2, 1)] == D("-74.3590")
    assert growth[dt.date(2025, 3, 1)] == D("-100.0000")
    assert growth[dt.date(2025, 4, 1)] is None
    avg30 = {r.date: r.revenue_30d_avg for r in reads.revenue_30d_avg(spark, daily_dir).collect()}
    assert avg30[dt.date(2025, 1, 31)] == D("195.0000")


def test_weighted_ratios(spark, daily_dir):
    t = Tables(spark, daily_dir)
    whole = t.daily.withColumn("region_id", F.lit(0).cast("long")).withColumn(
        "metric_date", F.lit(dt.date(2025, 1, 1)))
    row = measures.measure_ratios(whole).collect()[0]
    assert row.profit_margin_pct == D("53.1646")
    assert row.avg_order_value == D("131.6667")


def test_bare_date_bound_means_midnight(spark, store_dir):
    page = reads.list_sales(spark, store_dir, region_id=None, channel=None, date_from="2025-01-05",
                            date_to="2025-01-05", skip=0, limit=100)
    assert page.count() == 0


def test_empty_input_keeps_schema(spark, store_dir):
    t = Tables(spark, store_dir)
    empty = t.sales.limit(0)
    lines = extract.extract_sales(empty, t.products, t.categories, t.regions)
    out = rollups.daily_metrics(cleaning.transform_sales(lines))
    assert out.count() == 0
    assert [f.name for f in out.schema.fields] == [f.name for f in schemas.DAILY_STORE.fields]


def test_measures_follow_their_context(spark, daily_dir):
    t = Tables(spark, daily_dir)
    by_region = {r.region_id: r.total_revenue for r in measures.measure_totals(t.daily, by=("region_id",)).collect()}
    assert by_region == {1: D("590.00"), 2: D("200.00")}
    february = measures.measure_totals(t.daily, by=(), filters={"month": dt.date(2025, 2, 1)}).collect()
    assert february[0].total_revenue == D("100.00")
    mtd = {(r.region_id, r.date): r.revenue_mtd for r in measures.revenue_mtd(t.daily, by=("region_id",)).collect()}
    assert mtd[(2, dt.date(2025, 1, 31))] == D("100.00") and mtd[(1, dt.date(2025, 1, 31))] == D("290.00")
    assert mtd[(2, dt.date(2025, 2, 1))] is None
    growth = {(r.region_id, r.month): r.growth_pct
              for r in measures.revenue_mom_growth(t.daily, by=("region_id",)).collect()}
    assert growth[(1, dt.date(2025, 2, 1))] == D("-100.0000")
    with pytest.raises(ValueError):
        measures.measure_totals(t.daily, by=("colour",))


def test_bucketed_ranks_equal_plain_windows(spark):
    from pyspark.sql import Window

    from tillroll.operators.ranking import dense_rank_desc, position_desc
    # Made-up values with many ties, a negative and a zero.
    rows = [(i, D(v)) for i, v in enumerate(["5", "5", "3", "-1", "0", "7", "3", "3", "9", "9", "1", "2"] * 5)]
    df = spark.createDataFrame(rows, "k long, v decimal(18,2)")
    dense = {r.k: r.rk for r in dense_rank_desc(df, "v", "rk", buckets=4).collect()}
    plain = {r.k: r.rk for r in df.withColumn("rk", F.dense_rank().over(Window.orderBy(F.col("v").desc()))).collect()}
    assert dense == plain
    pos = {r.k: r.p for r in position_desc(df, "v", ["k"], "p", buckets=4).collect()}
    plain_pos = {r.k: r.p for r in df.withColumn(
        "p", F.row_number().over(Window.orderBy(F.col("v").desc(), F.col("k")))).collect()}
    assert pos == plain_pos


def test_daily_year_ago_maps_leap_day(spark):
    # Made-up rollup rows on a leap day and the days around it a year later.
    rows = [(1, 1, dt.date(2024, 2, 28), D("10.00")), (2, 1, dt.date(2024, 2, 29), D("20.00")),
            (3, 1, dt.date(2025, 2, 28), D("30.00")), (4, 1, dt.date(2025, 3, 1), D("40.00"))]
    daily = spark.createDataFrame(rows, "product_id long, region_id long, metric_date date, total_revenue decimal(14,2)")
    got = {r.date: (r.revenue, r.revenue_last_year, r.growth_pct)
           for r in measures.revenue_yoy_growth(daily, grain="daily").collect()}
    assert got[dt.date(2025, 2, 28)] == (D("30.00"), D("10.00"), D("200.0000"))
    assert got[dt.date(2025, 3, 1)] == (D("40.00"), None, None)
    assert got[dt.date(2024, 2, 29)][1] is None


def test_display_names_per_category_equal_per_line(spark):
    from tillroll.sources.tables import Tables as T
    t = T(spark, tables_dir_for("sf0.01"))
    lines = extract.extract_sales(t.sales, t.products, t.categories, t.regions)
    per_line = cleaning.transform_sales(lines)
    per_category = cleaning.transform_sales(lines, t.categories)
    key = ["id", "transaction_id"]
    a = sorted(map(tuple, per_line.select(*key, "category_name", "channel").collect()), key=str)
    b = sorted(map(tuple, per_category.select(*key, "category_name", "channel").collect()), key=str)
    assert a == b
