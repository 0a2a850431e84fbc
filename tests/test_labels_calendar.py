"""Score-card labels and the calendar table against brute-force Python."""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from tillroll.plans import reads

from conftest import tables_dir


def _places(v: Decimal, n: int) -> Decimal:
    return v.quantize(Decimal(1).scaleb(-n), rounding=ROUND_HALF_UP)


def short(v: Decimal, small_places: int) -> str:
    if v >= 1_000_000:
        return f"{_places(v / 1_000_000, 1):,.1f}M"
    if v >= 1_000:
        return f"{_places(v / 1_000, 1):,.1f}K"
    return f"{_places(v, small_places):,.{small_places}f}"


def test_product_scorecard_labels(spark):
    for r in reads.product_scorecard(spark, tables_dir("sf0.01")).collect():
        assert r.revenue_label == "$" + short(r.revenue, 2)
        assert r.units_label == short(Decimal(r.units), 0)
        assert r.orders_label == short(Decimal(r.orders), 0)
        assert r.margin_label == f"{_places(r.margin, 1)}%"


def test_overview_cards(spark):
    overview = reads.overview(spark, tables_dir("sf0.01")).collect()[0]
    cards = {r.label: r.display for r in reads.overview_scorecard(spark, tables_dir("sf0.01")).collect()}
    assert cards["Total Revenue"] == "$" + short(overview.total_revenue, 2)
    assert cards["Total Orders"] == short(Decimal(overview.total_orders), 0)
    assert cards["Units Sold"] == short(Decimal(overview.total_units_sold), 0)
    assert cards["Avg Order Value"] == f"${_places(overview.avg_order_value, 2):,.2f}"
    assert cards["Gross Profit"] == "$" + short(overview.gross_profit, 2)
    assert cards["Profit Margin"] == f"{_places(overview.avg_profit_margin, 1)}%"
    assert cards["Products"] == str(overview.total_products)


def test_labels_on_edges(spark):
    from pyspark.sql import functions as F

    from tillroll.functions.labels import count_label, money_label
    values = ["999.994", "999.995", "999949.99", "999950", "1234567.89", "-12.5", "0", "-1500"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "v decimal(18,3)")
    got = [(r.m, r.c) for r in df.select(money_label(F.col("v")).alias("m"), count_label(F.col("v")).alias("c")).collect()]
    assert got == [("$" + short(Decimal(v), 2), short(Decimal(v), 0)) for v in values]


def test_calendar_table(spark):
    rows = reads.date_dimension(spark, tables_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        d = r.date
        jan1 = dt.date(d.year, 1, 1)
        sunday_based_jan1 = (jan1.weekday() + 1) % 7  # 0 for Sunday
        assert r.week_number == (d.timetuple().tm_yday - 1 + sunday_based_jan1) // 7 + 1
        assert r.weekday == (d.weekday() + 1) % 7 + 1
        assert r.month_name == calendar.month_name[d.month]
        assert r.day_name == calendar.day_name[d.weekday()]
        assert r.quarter == f"Q{(d.month - 1) // 3 + 1}"
        assert r.year_month == f"{d.year:04d}-{d.month:02d}"
        assert r.is_weekend == (d.weekday() >= 5)
