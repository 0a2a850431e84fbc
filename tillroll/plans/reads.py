"""Ready-to-run read queries over a folder of landed tables.

Each function takes a Spark session and the folder holding the tables, reads only
what it needs, and returns a lazy DataFrame. Parameters default to the dashboard's
saved request for that query and can be overridden by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, endpoints, extract, measures, reports, rollups, views
from tillroll.sources import payloads
from tillroll.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _lines(t: Tables) -> DataFrame:
    return extract.extract_sales(t.sales, t.products, t.categories, t.regions)


# Extracts and cleaning ---------------------------------------------------------

def extract_sales(spark, tables_dir) -> DataFrame:
    return _lines(_t(spark, tables_dir))


def extract_products(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return extract.extract_products(t.products, t.categories)


def extract_daily_metrics(spark, tables_dir, date_from="2025-01-01", date_to="2025-12-31") -> DataFrame:
    return extract.extract_daily_metrics(_t(spark, tables_dir).daily, date_from, date_to)


def dedup_transactions(spark, tables_dir) -> DataFrame:
    return cleaning.dedup_transactions(_lines(_t(spark, tables_dir)))


def reconcile_amounts(spark, tables_dir) -> DataFrame:
    return cleaning.amount_check(_lines(_t(spark, tables_dir)))


def clean_sales(spark, tables_dir) -> DataFrame:
    return cleaning.clean_sales(_lines(_t(spark, tables_dir)))


def cleaning_report(spark, tables_dir) -> DataFrame:
    return cleaning.cleaning_report(_lines(_t(spark, tables_dir)))


def normalize_categories(spark, tables_dir) -> DataFrame:
    return cleaning.normalize_categories(_t(spark, tables_dir).categories)


def normalize_channels(spark, tables_dir) -> DataFrame:
    return cleaning.normalize_channels(_t(spark, tables_dir).sales)


def time_features(spark, tables_dir) -> DataFrame:
    sales = _t(spark, tables_dir).sales.select("id", "transaction_date")
    return cleaning.time_features(sales)


def transaction_profit(spark, tables_dir) -> DataFrame:
    cleaned = cleaning.clean_sales(_lines(_t(spark, tables_dir)))
    return cleaning.transaction_profit(cleaned).select(
        "id", "transaction_id", "total_amount", "cost_of_goods", "gross_profit", "profit_margin"
    )


def transform_sales(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return cleaning.transform_sales(_lines(t), t.categories)


# Rollups and KPIs ----------------------------------------------------------------

def daily_metrics(spark, tables_dir) -> DataFrame:
    return rollups.daily_metrics(cleaning.transform_sales(_lines(_t(spark, tables_dir))))


def daily_metrics_raw(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return rollups.daily_metrics_raw(t.sales, t.products)


def rollup_drift_report(spark, tables_dir) -> DataFrame:
    computed = daily_metrics(spark, tables_dir)
    return rollups.rollup_drift(_t(spark, tables_dir).daily, computed)


def monthly_kpis(spark, tables_dir) -> DataFrame:
    return rollups.monthly_kpis(_t(spark, tables_dir).daily)


def monthly_kpis_bootstrap(spark, tables_dir) -> DataFrame:
    return rollups.monthly_kpis_bootstrap(_t(spark, tables_dir).daily)


def category_kpis(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return rollups.category_kpis(t.daily, t.products, t.categories)


def kpi_changes(spark, tables_dir) -> DataFrame:
    return rollups.kpi_changes(_t(spark, tables_dir).kpis)


# Views ---------------------------------------------------------------------------

def product_performance(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return views.product_performance(t.daily, t.products, t.categories)


def regional_performance(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return views.regional_performance(t.daily, t.regions)


def monthly_trends(spark, tables_dir) -> DataFrame:
    return views.monthly_trends(_t(spark, tables_dir).daily)


# API queries ---------------------------------------------------------------------

def list_products(spark, tables_dir, category="home", is_active=None, min_price="10.00",
                  max_price="100.00", search="kettle", skip=0, limit=50) -> DataFrame:
    t = _t(spark, tables_dir)
    return endpoints.list_products(t.products, t.categories, category, is_active, min_price,
                                   max_price, search, skip, limit)


def get_product(spark, tables_dir, product_id=1) -> DataFrame:
    t = _t(spark, tables_dir)
    return endpoints.get_product(t.products, t.categories, product_id)


def list_sales(spark, tables_dir, product_id=None, region_id=1, channel="online",
               customer_segment=None, date_from="2025-06-01", date_to="2025-06-30",
               skip=100, limit=100) -> DataFrame:
    return endpoints.list_sales(_t(spark, tables_dir).sales, product_id, region_id, channel,
                                customer_segment, date_from, date_to, skip, limit)


def sales_by_period(spark, tables_dir, grain="monthly", product_id=None, region_id=None,
                    date_from=None, date_to=None) -> DataFrame:
    return endpoints.sales_by_period(_t(spark, tables_dir).sales, grain, product_id, region_id, date_from, date_to)


def distinct_channels(spark, tables_dir) -> DataFrame:
    return endpoints.distinct_channels(_t(spark, tables_dir).sales)


def distinct_segments(spark, tables_dir) -> DataFrame:
    return endpoints.distinct_segments(_t(spark, tables_dir).sales)


def overview(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return endpoints.overview(t.daily, t.products, t.regions)


def revenue_trends(spark, tables_dir, grain="weekly", date_from="2025-01-01",
                   date_to="2025-12-31") -> DataFrame:
    return endpoints.revenue_trends(_t(spark, tables_dir).daily, grain, date_from, date_to)


def top_products(spark, tables_dir, limit=10, sort_by="revenue") -> DataFrame:
    t = _t(spark, tables_dir)
    return endpoints.top_products(t.daily, t.products, t.categories, limit, sort_by)


def category_performance(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return endpoints.category_performance(t.daily, t.products, t.categories)


def regional_ranking(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return endpoints.regional_ranking(t.daily, t.regions)


def list_kpis(spark, tables_dir, kpi_name="category_revenue", period_type="monthly",
              dimension_type=None) -> DataFrame:
    return endpoints.list_kpis(_t(spark, tables_dir).kpis, kpi_name, period_type, dimension_type)


def list_daily_metrics(spark, tables_dir, product_id=1, region_id=None, date_from="2025-01-01",
                       date_to="2025-03-31", skip=0, limit=100) -> DataFrame:
    return endpoints.list_daily_metrics(_t(spark, tables_dir).daily, product_id, region_id,
                                        date_from, date_to, skip, limit)


def channel_distribution(spark, tables_dir, product_id=None) -> DataFrame:
    return endpoints.channel_distribution(_t(spark, tables_dir).sales, product_id)


def discount_impact(spark, tables_dir, product_id=None) -> DataFrame:
    return endpoints.discount_impact(_t(spark, tables_dir).sales, product_id)


# Dashboard analyses ----------------------------------------------------------------

def category_margin_bands(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.category_margin_bands(t.daily, t.products, t.categories)


def product_scorecard(spark, tables_dir, product_id=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.product_scorecard(t.daily, t.products, t.categories, product_id)


def overview_scorecard(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.overview_scorecard(t.daily, t.products, t.regions)


def product_comparison(spark, tables_dir, sort_by="revenue", category="Electronics") -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.product_comparison(t.daily, t.products, t.categories, sort_by, category)


def channel_share(spark, tables_dir, product_id=None) -> DataFrame:
    return reports.channel_share(_t(spark, tables_dir).sales, product_id)


def discount_ladder(spark, tables_dir, product_id=None) -> DataFrame:
    return reports.discount_ladder(_t(spark, tables_dir).sales, product_id)


def drilldown_options(spark, tables_dir, category="Electronics") -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.drilldown_options(t.daily, t.products, t.categories, category)


def price_vs_volume(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.price_vs_volume(t.daily, t.products, t.categories)


def regional_growth(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.regional_growth(t.daily, t.regions)


def channel_mix_by_region(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.channel_mix_by_region(t.sales, t.regions)


def segment_mix(spark, tables_dir) -> DataFrame:
    return reports.segment_mix(_t(spark, tables_dir).sales)


def region_category_matrix(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.region_category_matrix(t.daily, t.products, t.categories, t.regions)


def payload_quality_report(spark, tables_dir) -> DataFrame:
    return payloads.payload_quality_report(_t(spark, tables_dir).payloads)


def revenue_bridge(spark, tables_dir) -> DataFrame:
    return reports.revenue_bridge(clean_sales(spark, tables_dir))


def late_arrivals_report(spark, tables_dir) -> DataFrame:
    return reports.late_arrivals_report(_t(spark, tables_dir).sales)


def overview_dashboard(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.stack_panels(reports.overview_dashboard(t.daily, t.products, t.categories, t.regions))


def product_detail_view(spark, tables_dir, product_id=1) -> DataFrame:
    t = _t(spark, tables_dir)
    panels = reports.product_detail_view(t.sales, t.daily, t.products, t.categories, product_id)
    return reports.stack_panels(panels)


# BI measures -----------------------------------------------------------------------

def measure_totals(spark, tables_dir) -> DataFrame:
    return measures.measure_totals(_t(spark, tables_dir).daily)


def measure_ratios(spark, tables_dir) -> DataFrame:
    return measures.measure_ratios(_t(spark, tables_dir).daily)


def revenue_mtd(spark, tables_dir) -> DataFrame:
    return measures.revenue_mtd(_t(spark, tables_dir).daily)


def revenue_ytd(spark, tables_dir) -> DataFrame:
    return measures.revenue_ytd(_t(spark, tables_dir).daily)


def revenue_prev_month(spark, tables_dir) -> DataFrame:
    return measures.revenue_prev_month(_t(spark, tables_dir).daily)


def revenue_mom_growth(spark, tables_dir) -> DataFrame:
    return measures.revenue_mom_growth(_t(spark, tables_dir).daily)


def product_count(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return measures.product_count(t.products, t.categories)


def product_revenue_rank(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return measures.product_revenue_rank(t.daily, t.products)


def top_n_revenue(spark, tables_dir, n=10) -> DataFrame:
    t = _t(spark, tables_dir)
    return measures.top_n_revenue(t.daily, t.products, n)


def product_revenue_share(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return measures.product_revenue_share(t.daily, t.products, t.regions)


def category_revenue(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return measures.category_revenue(t.daily, t.products, t.categories, t.regions)


def category_share(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return measures.category_share(t.daily, t.products, t.categories)


def revenue_7d_avg(spark, tables_dir) -> DataFrame:
    return measures.revenue_7d_avg(_t(spark, tables_dir).daily)


def revenue_30d_avg(spark, tables_dir) -> DataFrame:
    return measures.revenue_30d_avg(_t(spark, tables_dir).daily)


def revenue_last_year(spark, tables_dir) -> DataFrame:
    return measures.revenue_last_year(_t(spark, tables_dir).daily)


def revenue_yoy_growth(spark, tables_dir) -> DataFrame:
    return measures.revenue_yoy_growth(_t(spark, tables_dir).daily)


def time_measures_by_category(spark, tables_dir, filters=None) -> DataFrame:
    t = _t(spark, tables_dir)
    daily = measures.with_category(t.daily, t.products, t.categories)
    return measures.time_measures(daily, ("category", "region_id"), filters)


def discount_revenue_impact(spark, tables_dir) -> DataFrame:
    return measures.discount_revenue_impact(_t(spark, tables_dir).sales)


def date_dimension(spark, tables_dir) -> DataFrame:
    return measures.rollup_calendar(_t(spark, tables_dir).daily)
