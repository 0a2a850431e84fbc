"""Pages: continuing after the last row seen, and page views whose panels share one pass over each table."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tillroll.operators import endpoints, reports
from tillroll.plans import reads
from tillroll.sources.tables import Tables

from conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pages_after_the_last_row_equal_pages_by_offset(spark, scale):
    t = Tables(spark, tables_dir(scale))
    # Every row twice, so that equal keys cross the ends of pages.
    some = {"sales": t.sales.where(F.col("id") % 97 == 0), "daily": t.daily.where(F.col("id") % 61 == 0)}
    some = {name: df.unionByName(df).persist() for name, df in some.items()}
    listings = [
        (endpoints.PRODUCT_PAGE_KEY, lambda **page: endpoints.list_products(t.products, t.categories, search="a", **page)),
        (endpoints.SALES_PAGE_KEY, lambda **page: endpoints.list_sales(some["sales"], **page)),
        (endpoints.DAILY_PAGE_KEY, lambda **page: endpoints.list_daily_metrics(some["daily"], **page)),
    ]
    for key, page in listings:
        whole, after, shown = page(limit=35).collect(), None, []
        for size in itertools.cycle((3, 11, 8)):
            rows = page(limit=size, after=after).collect()
            shown += rows
            if len(rows) < size or len(shown) >= len(whole):
                break
            after = endpoints.after_last(rows, key, after)
        names = [name for name, _ in key]
        assert [[r[n] for n in names] for r in shown[: len(whole)]] == [[r[n] for n in names] for r in whole]
        if scale != "odd":  # there, different rows share an id, so their order is open
            assert shown[: len(whole)] == whole
        with pytest.raises(ValueError):
            page(skip=3, after=after or (1,) * (len(key) + 1))


def test_a_later_page_filters_the_scan(spark):
    sales = Tables(spark, tables_dir("sf0.001")).sales
    page = endpoints.list_sales(sales, after=("2025-03-01 10:00:00", 5, 1))
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(transaction_date,2025-03-01T10:00" in plan


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_panels_equal_their_own_queries(spark, scale):
    folder = tables_dir(scale)
    t = Tables(spark, folder)
    overview = reads.overview_dashboard(spark, folder)
    detail = reads.product_detail_view(spark, folder, product_id=1)
    assert not any("sales_transactions" in f or "daily_product_metrics" in f for f in overview.inputFiles())
    assert not any("sales_transactions" in f for f in detail.inputFiles())
    cards = F.array_position(F.array(*[F.lit(c) for c in reports.OVERVIEW_CARDS]), F.col("label"))
    expected = reports.stack_panels({
        "cards": (reports.overview_scorecard(t.daily, t.products, t.regions), [cards]),
        "revenue_trend": (endpoints.revenue_trends(t.daily, grain="monthly"), ["period"]),
        "top_products": (endpoints.top_products(t.daily, t.products, t.categories), ["rank"]),
        "categories": (reports.category_margin_bands(t.daily, t.products, t.categories), [F.desc("total_revenue"), "category"]),
        "regions": (endpoints.regional_ranking(t.daily, t.regions), ["rank"]),
        "scorecard": (reports.product_scorecard(t.daily, t.products, t.categories, 1), ["product_id"]),
        "monthly_sales": (endpoints.sales_by_period(t.sales, "monthly", product_id=1), ["period"]),
        "channel_shares": (reports.channel_share(t.sales, 1), [F.desc("revenue"), F.asc_nulls_first("channel")]),
        "discount_ladder": (reports.discount_ladder(t.sales, 1), ["bin_order"]),
    }).collect()
    found = overview.collect() + detail.collect()
    assert overview.schema == detail.schema and len(found) > 30
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected))
